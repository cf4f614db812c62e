WITH @scorable,
inputs AS (
    SELECT pos, regexp_extract_all(model_text, @token) AS tokens, ['[CLS]'] || tokens[1:510] || ['[SEP]'] AS used
    FROM scorable
),
positions AS (
    SELECT pos, len(tokens) AS n_tokens, unnest(range(512)) AS place, unnest(used) AS token FROM inputs
)
SELECT pos,
       list(coalesce(token_id, (SELECT token_id FROM model_tokens WHERE piece = '[UNK]')) ORDER BY place) AS ids,
       list((token IS NOT NULL)::BIGINT ORDER BY place) AS attention_mask,
       n_tokens
FROM positions LEFT JOIN model_tokens ON piece = coalesce(token, '[PAD]')
GROUP BY pos, n_tokens
