-- For each check, whether it flags the row.
{
    null_zero_bid: bid IS NULL OR bid <= 0,
    bid_ask_inversion: bid > ask,
    iv_null_rate: implied_volatility IS NULL,
    volume_oi_outlier: open_interest > 0 AND volume > 10 * open_interest,
    negative_dte: dte < 0
}
