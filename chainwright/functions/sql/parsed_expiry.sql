-- The date in the column expiration.
CASE WHEN regexp_full_match(expiration, '\d{4}-\d{1,2}-\d{1,2}') AND expiration[:4] <> '0000'
    THEN try_cast(expiration AS DATE) END
