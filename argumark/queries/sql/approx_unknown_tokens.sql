WITH @essays
SELECT token, count(*) AS est_count, (sum(count(*)) OVER ())::BIGINT AS total_unknown
FROM (SELECT unnest(regexp_extract_all(essay_text, @token)) AS token FROM essays)
ANTI JOIN model_tokens ON token = piece
GROUP BY token
QUALIFY est_count * 500 >= total_unknown
