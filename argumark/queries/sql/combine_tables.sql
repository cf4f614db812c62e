WITH @combined
SELECT * FROM combined
