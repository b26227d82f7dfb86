-- Every non-empty line of the raw files, with its fields and those of its file's header.
WITH files AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM landing_files
    WHERE ends_with(file_name, '_options_raw.csv')
),
lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
),
fielded AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: if(field[1] = '"',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)) AS fields
    FROM lines
)
SELECT body.*, header.fields AS names,
       ['ask', 'bid', 'contract_symbol', 'expiration', 'fetch_timestamp', 'last_price',
        'open_interest', 'option_type', 'spot_price', 'strike', 'ticker', 'volume',
        'yf_implied_volatility'] AS raw_names,
       list_sort(list_filter(header.fields, lambda name: name IN raw_names)) = raw_names
           AS readable,
       readable AND body.line <> header.line AND len(body.fields) = len(header.fields) AS accepted
FROM fielded body JOIN fielded header ON header.file_id = body.file_id AND header.line_no = 1
