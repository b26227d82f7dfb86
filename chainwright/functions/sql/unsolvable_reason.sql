-- Why the column price has no volatility at the column rate, if it has none.
CASE
    WHEN option_type IS NULL OR spot_price IS NULL OR strike IS NULL OR dte IS NULL
        OR price IS NULL THEN 'missing_input'
    WHEN dte = 0 THEN 'expired'
    WHEN price <= 0 OR spot_price <= 0 OR strike <= 0 THEN 'not_positive'
    WHEN price <= $option_side * (spot_price - strike * exp(-rate * (dte / 365)))
        THEN 'below_intrinsic'
    WHEN price > list_transform([5e0], lambda vol: $model_price)[1] THEN 'above_cap'
END
