-- Every non-empty field of the accepted lines, as text and as a number.
SELECT *, if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number
FROM (
    SELECT file_id, line_no, unnest(names) AS name, nullif(unnest(fields), '') AS text
    FROM $delivered_lines
    WHERE accepted
)
