-- The standard normal distribution at x, by Hart's rational approximation of its tail.
(1 + sign(x)) / 2 - sign(x) * exp(-x * x / 2) * list_transform([least(abs(x), 40)], lambda z:
    ((((((3.526249659989109e-2 * z + 7.003830644436881e-1) * z + 6.37396220353165e0) * z
        + 3.3912866078383e1) * z + 1.120792914978709e2) * z + 2.212135961699311e2) * z
        + 2.202068679123761e2)
    / (((((((8.838834764831844e-2 * z + 1.755667163182642e0) * z + 1.606417757920695e1) * z
        + 8.678073220294608e1) * z + 2.965642487796737e2) * z + 6.373336333788311e2) * z
        + 7.938265125199484e2) * z + 4.404137358247522e2))[1]
