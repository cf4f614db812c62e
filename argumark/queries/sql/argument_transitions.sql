WITH chains AS (
    SELECT essay_id, list(@type_group ORDER BY pos) AS types
    FROM discourses WHERE essay_id IS NOT NULL GROUP BY essay_id
)
SELECT from_type, to_type, count(*) AS n_pairs, count(DISTINCT essay_id) AS n_essays,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM (SELECT essay_id, unnest(['Start'] || types) AS from_type, unnest(types || ['End']) AS to_type FROM chains)
GROUP BY from_type, to_type
