-- From pooled(item, fold, dim, pooled) to each fold's logits and scores.
head AS (
    SELECT fold, class_no, bias[class_no + 1]::DOUBLE AS bias,
           generate_subscripts(vector, 1) - 1 AS dim, unnest(vector)::DOUBLE AS weight
    FROM (SELECT fold, bias, generate_subscripts(weights, 1) - 1 AS class_no,
                 unnest(weights) AS vector FROM model_heads)
),
logits AS (
    SELECT item, fold, class_no, sum(pooled * weight) + any_value(bias) AS logit
    FROM pooled JOIN head USING (fold, dim)
    GROUP BY item, fold, class_no
),
probabilities AS (
    SELECT item, fold, class_no, power / sum(power) OVER (PARTITION BY item, fold) AS probability
    FROM (SELECT *, exp(logit - max(logit) OVER (PARTITION BY item, fold)) AS power FROM logits)
),
fold_scores AS (
    SELECT item, fold,
           max(probability) FILTER (class_no = 2) AS ineffective,
           max(probability) FILTER (class_no = 0) AS adequate,
           max(probability) FILTER (class_no = 1) AS effective
    FROM probabilities
    GROUP BY item, fold
),
first_fold AS (
    SELECT item, ineffective, adequate, effective, @top_class AS top_class FROM fold_scores WHERE fold = 0
)
