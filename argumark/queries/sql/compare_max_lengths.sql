WITH @rated,
model_inputs AS (
    SELECT pos || ':' || max_length AS item,
           pos, label, max_length, len(whole) AS n_tokens, whole[1:max_length - 2] AS tokens
    FROM (SELECT pos, label, regexp_extract_all(model_text, @token) AS whole,
                 unnest([64, 128, 256, 512]) AS max_length FROM rated)
),
@pooled,
@classified,
outcomes AS (
    SELECT *, arg_max(top_class, max_length) OVER (PARTITION BY pos) AS longest_class,
           [ineffective, adequate, effective][list_position(@classes, label)] AS label_score
    FROM model_inputs JOIN first_fold USING (item)
)
SELECT max_length, count(*) FILTER (n_tokens > len(tokens)) AS n_truncated, sum(len(tokens) + 2)::BIGINT AS n_positions,
       count(*) FILTER (top_class <> longest_class) AS n_changed,
       avg(-ln(greatest(label_score, 1e-15))) AS log_loss, avg((top_class = label)::INT) AS accuracy
FROM outcomes
GROUP BY max_length
