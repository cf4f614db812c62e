WITH @scorable, @assembled,
model_texts AS (
    SELECT pos || context_kind AS item, pos, context_kind, discourse_text || ' [SEP] ' || context AS model_text
    FROM (
        SELECT pos, discourse_text, unnest(['file', 'assembled', 'none']) AS context_kind,
               unnest([essay_text, text_terminated, '']) AS context
        FROM scorable JOIN assembled USING (essay_id)
    )
),
@scores
SELECT pos, context_kind, ineffective, adequate, effective, top_class,
       top_class <> max(top_class) FILTER (context_kind = 'file') OVER (PARTITION BY pos) AS class_changed
FROM model_texts JOIN first_fold USING (item)
