WITH RECURSIVE @scorable,
words AS (
    SELECT pos, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word
    FROM (SELECT pos, regexp_extract_all(model_text, @token) AS tokens FROM scorable)
),
steps(word, rest, ids) AS (
    SELECT DISTINCT word, word, []::BIGINT[] FROM words
    UNION ALL
    SELECT word, '##' || rest[max(size) + 1:], list_append(ids, arg_max(token_id, size))
    FROM (SELECT *, unnest(range(CASE WHEN len(ids) = 0 THEN 1 ELSE 3 END, length(rest) + 1)) AS size FROM steps)
    JOIN model_tokens ON piece = rest[:size]
    GROUP BY word, rest, ids
),
splits AS (
    SELECT pos, place, coalesce(ids, [(SELECT token_id FROM model_tokens WHERE piece = '[UNK]')]) AS pieces,
           ids IS NULL AS is_unknown
    FROM words LEFT JOIN (SELECT word, ids FROM steps WHERE rest = '##') USING (word)
)
SELECT pos,
       [(SELECT token_id FROM model_tokens WHERE piece = '[CLS]')]
           || flatten(list(pieces ORDER BY place))[1:510]
           || [(SELECT token_id FROM model_tokens WHERE piece = '[SEP]')] AS ids,
       sum(len(pieces))::BIGINT AS n_pieces,
       count(*) FILTER (is_unknown) AS n_unknown
FROM splits
GROUP BY pos
