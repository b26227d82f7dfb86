"""Test pricing, Greeks and IV solvers against textbook values and scalar reference implementations."""

import itertools
import math

import pytest
from pyspark.sql.functions import col, lit

from chainwright.analytics.pricing import american_put_iv
from chainwright.functions import normal
from chainwright.functions.black_scholes import Option
from chainwright.functions.volatility import implied_volatility, null_reason
from chainwright.operators.volatility import with_volatility
from tests.helpers import (
    black_scholes_price,
    evaluate_expression,
    create_df,
    stated,
    to_pandas,
)

PRICING_INPUT_SCHEMA = "option_type string, spot_price double, strike double, dte int, rate double, x double"
SIDES = {"call": 1, "put": -1}


def option():
    return Option.of_row(col("rate"))


def solve_as_operator(rows):
    return with_volatility(rows, "iv", option(), col("x"))


def solve_as_expression(rows):
    return rows.withColumn("iv", implied_volatility(option(), col("x")))


parametrize_solvers = pytest.mark.parametrize(
    "solve", [solve_as_operator, solve_as_expression]
)


def test_normal_cdf_has_double_precision(spark):
    points = [step / 8 for step in range(-80, 81)] + [-1e9, 1e9]
    values = evaluate_expression(
        spark, normal.normal_cdf(col("x")), [(x,) for x in points], "x double"
    )
    assert values == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], abs=1e-15
    )


def test_prices_match_textbook_values(spark):
    half_year_option = Option(col("side"), lit(42.0), lit(40.0), lit(182.5), 0.10)
    prices = evaluate_expression(
        spark, half_year_option.price(lit(0.2)), [("call",), ("put",)], "side string"
    )
    assert prices == pytest.approx([4.759422, 0.808599], abs=1e-6)


@parametrize_solvers
def test_returns_iv_or_first_null_reason(spark, solve):
    cases = {
        ("call", 500.0, 500.0, 30, 0.05, 10.0): (0.156618, None),
        ("call", 100.0, 110.0, 30, 0.053, 1.1): (0.357326, None),
        (None, 500.0, 500.0, 30, 0.05, 10.0): (None, "missing_input"),
        ("call", None, 500.0, 0, 0.05, 10.0): (None, "missing_input"),
        ("call", 500.0, 500.0, 0, 0.05, 10.0): (None, "expired"),
        ("call", 500.0, 500.0, 30, 0.05, 0.0): (None, "not_positive"),
        ("put", -5.0, -5.0, 30, 0.05, 1.0): (None, "not_positive"),
        ("call", 500.0, 500.0, 30, 0.05, 0.01): (None, "below_intrinsic"),
        ("put", 90.0, 100.0, 30, 0.0, 10.0): (None, "below_intrinsic"),
        ("call", 100.0, 100.0, 365, 0.053, 98.8): (None, "above_cap"),
    }
    solved_df = solve(create_df(spark, cases, PRICING_INPUT_SCHEMA))
    reason = null_reason(option(), col("x"), above_cap=col("iv").isNull())
    assert [tuple(row) for row in solved_df.select("iv", reason).collect()] == list(
        cases.values()
    )


@parametrize_solvers
def test_solver_recovers_volatility_from_prices_with_time_value(spark, solve):
    grid = itertools.product(
        SIDES,
        (5.0, 50.0, 90.0, 99.99, 100.0, 110.0, 200.0, 2000.0),
        (1, 7, 90, 1000),
        (-0.01, 0.0, 0.053),
        (0.001, 0.05, 0.3, 1.5, 4.99),
    )
    rows, expected_ivs = [], []
    for side, strike, dte, rate, volatility in grid:
        price, lower_price = (
            black_scholes_price(
                SIDES[side], 100.0, strike, dte / 365, volatility - shift, rate
            )
            for shift in (0, 1e-7)
        )
        # Skip cases where a double-precision price cannot distinguish nearby volatilities.
        if price > 1e-6 and price - lower_price > 1e-12:
            rows.append((side, 100.0, strike, dte, rate, price))
            expected_ivs.append(volatility)
    assert len(rows) > 500
    actual_ivs = [
        row.iv for row in solve(create_df(spark, rows, PRICING_INPUT_SCHEMA)).collect()
    ]
    assert actual_ivs == pytest.approx(expected_ivs, abs=1.1e-6)


def test_solvers_agree_and_never_raise_on_extreme_input(spark):
    edge_values = (
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        1e-30,
        1e-12,
        0.005,
        99.9999,
        100.0,
        1e9,
        1e30,
    )
    grid = itertools.product(
        SIDES, edge_values, edge_values, (0, 1, 30, 1000), (0.0, 0.053), edge_values
    )
    input_df = create_df(spark, grid, PRICING_INPUT_SCHEMA)
    comparison_df = solve_as_expression(
        solve_as_operator(input_df).withColumnRenamed("iv", "other")
    )
    assert comparison_df.filter("NOT iv <=> other").collect() == []
    assert comparison_df.filter("iv > 0").count() > 100


@pytest.mark.parametrize("side", SIDES)
def test_greeks_match_finite_differences(spark, side):
    params = {
        "spot": 100.0,
        "strike": 105.0,
        "years": 45 / 365,
        "volatility": 0.3,
        "rate": 0.053,
    }

    def bumped_price(name, step):
        return black_scholes_price(SIDES[side], **params | {name: params[name] + step})

    def central_difference(name):
        return (bumped_price(name, 1e-5) - bumped_price(name, -1e-5)) / 2e-5

    greeks = option().greeks(col("x"))
    row = (
        create_df(spark, [(side, 100.0, 105.0, 45, 0.053, 0.3)], PRICING_INPUT_SCHEMA)
        .withColumns(greeks)
        .first()
    )
    expected = {
        "delta": central_difference("spot"),
        "gamma": (
            bumped_price("spot", 0.01)
            - 2 * bumped_price("spot", 0)
            + bumped_price("spot", -0.01)
        )
        / 0.01**2,
        "vega": central_difference("volatility") / 100,
        "theta": -central_difference("years") / 365,
        "rho": central_difference("rate") / 100,
    }
    assert {name: row[name] for name in greeks} == pytest.approx(expected, rel=1e-5)


def binomial_tree_price(spot, strike, dte, volatility, steps=50):
    up_factor = math.exp(volatility * math.sqrt(dte / 365 / steps))
    growth = math.exp(0.053 * dte / 365 / steps)
    up_probability = (growth - 1 / up_factor) / (up_factor - 1 / up_factor)
    values = [0.0] * (steps + 2)
    for depth in range(steps, -1, -1):
        values = [
            max(
                (
                    up_probability * values[up_moves + 1]
                    + (1 - up_probability) * values[up_moves]
                )
                / growth,
                strike - spot * up_factor ** (2 * up_moves - depth),
            )
            for up_moves in range(depth + 1)
        ]
    return values[0]


def test_american_iv_reproduces_price_on_reference_binomial_tree(spark, awkward_dir):
    closes = to_pandas(stated(awkward_dir, "closing_quotes"))
    puts = closes.query(
        "option_type == 'put' and dte > 0 and spot_price > 0 and mid_price > 0"
    )
    solved = to_pandas(american_put_iv(spark, awkward_dir))
    joined = puts.merge(solved, on=["contract_symbol", "trade_date", "mid_price"])
    assert len(joined) == len(puts) == len(solved)
    assert 0 < joined.american_iv.isna().sum() < len(joined) / 2

    for row in joined.itertuples():
        params = (row.spot_price, row.strike, row.dte)
        if (
            binomial_tree_price(*params, 0.05) + 1e-6
            < row.mid_price
            <= binomial_tree_price(*params, 5.0)
        ):
            assert binomial_tree_price(*params, row.american_iv) == pytest.approx(
                row.mid_price, abs=1e-8
            )
        else:
            assert math.isnan(row.american_iv)
    assert (joined.european_iv - joined.american_iv).median() > 0
