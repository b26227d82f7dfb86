-- Each attempted pull once, with its times in UTC.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(finished_at)) AS finished_at
)
FROM fetch_log
