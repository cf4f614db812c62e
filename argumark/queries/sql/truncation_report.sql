WITH @lengths
SELECT type_group, count(*) AS n_rows,
       count(*) FILTER (t > 510) AS n_truncated,
       count(*) FILTER (d > 510) AS n_discourse_cut,
       count(*) FILTER (e > 0 AND d >= 509) AS n_essay_lost,
       sum(t)::BIGINT AS tokens_total,
       sum(greatest(t - 510, 0))::BIGINT AS tokens_lost,
       sum(greatest(510 - t, 0))::BIGINT AS padding_positions
FROM lengths
GROUP BY type_group
