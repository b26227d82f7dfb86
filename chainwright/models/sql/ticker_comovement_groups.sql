WITH RECURSIVE returns AS $daily_returns,
links AS (
    SELECT a.ticker, b.ticker AS partner
    FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(a.log_return + b.log_return) >= 20
       AND corr(a.log_return, b.log_return) BETWEEN 0.7 AND 2
),
reach AS (
    SELECT ticker, ticker AS member FROM returns
    UNION
    SELECT reach.ticker, partner FROM reach JOIN links ON links.ticker = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
FROM reach
GROUP BY ticker
