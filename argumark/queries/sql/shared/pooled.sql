-- From model_inputs(item, tokens) to each fold's states and pooled vector.
piece_counts AS (
    SELECT item, coalesce(piece, '[UNK]') AS piece, count(*) / any_value(n_positions) AS share
    FROM (SELECT item, len(tokens) + 2 AS n_positions,
                 unnest(['[CLS]'] || tokens || ['[SEP]']) AS token FROM model_inputs)
    LEFT JOIN model_tokens ON token = piece
    GROUP BY 1, 2
),
embedding AS (
    SELECT piece, fold, generate_subscripts(vector, 1) - 1 AS dim, unnest(vector)::DOUBLE AS e
    FROM (SELECT piece, generate_subscripts(embeddings, 1) - 1 AS fold, unnest(embeddings) AS vector FROM model_tokens)
),
states AS (
    SELECT item, fold, dim, piece, share, tanh(e + sum(e * share) OVER (PARTITION BY item, fold, dim)) AS state
    FROM piece_counts JOIN embedding USING (piece)
),
pooled AS (
    SELECT item, fold, dim, sum(state * share) AS pooled FROM states GROUP BY item, fold, dim
)
