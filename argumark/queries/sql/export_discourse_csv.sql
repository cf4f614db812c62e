SELECT row_number() OVER (ORDER BY pos) AS row_no,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (pos)), '\r\n?', chr(10), 'g'), '')
FROM rated_discourses
