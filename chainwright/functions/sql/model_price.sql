-- The row's Black-Scholes price at the columns rate and vol.
CASE WHEN spot_price > 0 AND strike > 0 AND dte > 0 AND vol > 0 THEN
    $option_side * list_sum(list_transform([1, -1], lambda leg:
        if(leg = 1, spot_price, -strike * exp(-rate * (dte / 365))) * list_transform(
            [$option_side * (ln(spot_price / strike) + (rate + leg * vol * vol / 2) * (dte / 365))
                / (vol * sqrt(dte / 365))],
            lambda x: $normal_cdf)[1]))
END
