WITH @scorable,
tidied AS (
    SELECT pos, essay_id,
           trim(regexp_replace(discourse_text, '[ \t\r\n]+', ' ', 'g'), ' ') AS passage,
           nullif(instr(trim(regexp_replace(essay_text, '[ \t\r\n]+', ' ', 'g'), ' '), nullif(passage, '')), 0)
               AS start_char
    FROM scorable
)
SELECT pos, essay_id, start_char IS NOT NULL AS found, start_char, start_char + length(passage) - 1 AS end_char
FROM tidied
