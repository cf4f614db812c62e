WITH @stored_results
SELECT * FROM discourses WHERE pos NOT IN (SELECT pos FROM stored WHERE is_current)
