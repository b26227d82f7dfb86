-- The UTC time in the column fetch_timestamp.
CASE WHEN regexp_full_match(fetch_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)')
        AND fetch_timestamp[:4] <> '0000' AND fetch_timestamp[12:13] < '24'
    THEN try_cast(regexp_extract(fetch_timestamp, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) END
