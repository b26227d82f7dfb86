WITH scoped AS (SELECT *, 0 AS scope FROM $history_backfill),
scopes AS (SELECT 0 AS scope)
SELECT check_no, check_name,
       ['Nobody bids for the contract, so its mid price and spread say little',
        'The bid is above the ask, which points to a fault in the feed',
        'No volatility fits the mid price; normal for up to 20% of quotes',
        'The day''s volume is over 10 times the open interest; never fails',
        'The days to expiration are negative, which enrichment never produces'
       ][check_no] AS description,
       severity, failed_count, total_count, failure_rate, passed,
       format('[{:5}] {}: {:,}/{:,} rows flagged ({:.1f}%)', if(passed, 'PASS', severity),
              check_name, failed_count, total_count, round(100 * failure_rate, 1)) AS summary
FROM $check_results
