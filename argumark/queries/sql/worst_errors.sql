WITH @predictions
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY round(label_score, 9), pos))::INT AS error_rank,
       pos, essay_id, discourse_text, predicted, label_score
FROM predictions
WHERE model = 'ensemble' AND predicted <> label
QUALIFY error_rank <= 25
