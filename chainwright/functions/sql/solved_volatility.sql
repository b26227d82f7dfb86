-- The volatility of the column price at the column rate, by bisection.
CASE WHEN $unsolvable_reason IS NULL THEN
    round(list_reduce(
        list_transform(range(1, 48), lambda halvings: 5e0 / 2 ** halvings),
        lambda low, width:
            list_transform([low + width], lambda vol: if($model_price < price, vol, low))[1],
        0e0), 6)
END
