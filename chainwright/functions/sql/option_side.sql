-- 1 for a call and -1 for a put.
CASE WHEN option_type[1] IN ('c', 'C') THEN 1 WHEN option_type IS NOT NULL THEN -1 END
