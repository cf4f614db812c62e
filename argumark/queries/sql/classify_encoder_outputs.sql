WITH @pooled_outputs, @classified,
listed AS (SELECT item, list(logit ORDER BY class_no) AS logits FROM logits GROUP BY item)
SELECT output_id, logits[1] AS logit_0, logits[2] AS logit_1, logits[3] AS logit_2,
       ineffective, adequate, effective, top_class
FROM encoder_outputs LEFT JOIN (listed JOIN first_fold USING (item)) ON item = output_id
