WITH @corpus_scores, @ensemble,
opinions AS (
    SELECT item, list(@top_class ORDER BY fold) AS classes,
           greatest(max(ineffective) - min(ineffective), max(adequate) - min(adequate), max(effective) - min(effective))
               AS spread
    FROM fold_scores
    GROUP BY item
)
SELECT pos, essay_id, classes[1] AS class_0, classes[2] AS class_1, classes[3] AS class_2,
       top_class AS ensemble_class, spread
FROM opinions JOIN ensemble USING (item) JOIN scorable ON item = pos
WHERE list_unique(classes) > 1
