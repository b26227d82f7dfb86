"""Tests that the analytics jobs recover the known parameters used to price synthetic quotes."""

import datetime as dt

import numpy as np
import pytest

from chainwright.catalog import JOBS
from tests.awkward_feed import write_tables
from tests.helpers import black_scholes_price, parse_utc_timestamp, make_quote


def make_priced_quote(
    side,
    strike=100.0,
    spot=100.0,
    volatility=0.3,
    rate=0.053,
    day=18,
    dte=73,
    **overrides,
):
    """Build a quote at its exact Black-Scholes price, fetched on the given day of June 2025."""
    price = black_scholes_price(side, spot, strike, dte / 365, volatility, rate)
    fields = {
        "option_type": "call" if side > 0 else "put",
        "expiration": str(dt.date(2025, 6, day) + dt.timedelta(dte)),
        "fetch_timestamp": f"2025-06-{day}T15:00:00Z",
    }
    return make_quote(
        **fields | {"spot_price": spot} | overrides, strike=strike, bid=price, ask=price
    )


def make_spot_tick(time: str, price: float, ticker: str = "AAA") -> dict:
    return {
        "tick_id": round(price),
        "ticker": ticker,
        "tick_time": parse_utc_timestamp(time),
        "price": price,
    }


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def test_recovers_carry_rates_including_extreme_values(job):
    rates = {"AAA": 0.053, "BBB": 0.021, "CCC": -1.75, "DDD": 2.5}
    rows = [
        make_priced_quote(side, strike, rate=rate + error, ticker=ticker)
        for ticker, rate in rates.items()
        for strike, error in ((99.0, 0), (100.0, 0.4), (101.0, 0))
        for side in (1, -1)
    ]
    actual = job("implied_carry_rate", option_quotes=rows)
    assert {row.ticker: row.carry_rate_bp / 10_000 for row in actual} == rates
    assert {row.ticker for row in actual if not row.is_off} == {"AAA"}


def test_straddle_is_priced_from_one_snapshot_and_settled_at_expiry(job):
    legs = [
        make_priced_quote(side, strike, dte=2)
        for strike in (100.5, 102.0)
        for side in (1, -1)
    ]
    later = "2025-06-18T19:00:00Z"
    unpaired_legs = [
        make_priced_quote(1, ticker="BBB"),
        make_priced_quote(-1, ticker="BBB", fetch_timestamp=later),
    ]
    ticks = [
        make_spot_tick("2025-06-20T15:00", 90.0),
        make_spot_tick("2025-06-20T19:59", 107.5),
    ]
    (actual,) = job(
        "expected_move_outcomes", option_quotes=legs + unpaired_legs, spot_ticks=ticks
    )
    assert (actual.ticker, actual.strike) == ("AAA", 100.5)
    assert actual.expected_move == pytest.approx(
        (legs[0]["bid"] + legs[1]["bid"]) / 100
    )
    assert actual.realized_move == pytest.approx(0.07)


def test_spot_price_repair_recovers_implied_volatility(spark, tmp_path):
    spots = {"AAA": 10_000.0, "BBB": None, "CCC": 97.0, "SOUND": 100.0, "SILENT": 97.0}
    rows = [
        make_priced_quote(1, ticker=ticker, spot_price=spot)
        for ticker, spot in spots.items()
    ]
    ticks = [
        make_spot_tick("2025-06-18T14:59", 100.0, ticker)
        for ticker in spots
        if ticker != "SILENT"
    ]
    feed_dir = write_tables(tmp_path / "feed", option_quotes=rows, spot_ticks=ticks)
    JOBS["spot_price_repair"](spark, feed_dir, str(tmp_path))
    repaired = spark.read.parquet(f"{tmp_path}/repaired_quotes").collect()
    assert {
        row.ticker: (row.original_spot, row.implied_volatility) for row in repaired
    } == {ticker: (spots[ticker], 0.3) for ticker in ("AAA", "BBB", "CCC")}


def test_volatility_index_matches_flat_smile_volatility(job):
    strikes = np.arange(70, 140, 0.5).tolist()
    rows = [
        make_priced_quote(side, k, dte=dte)
        for side in (1, -1)
        for k in strikes
        for dte in (9, 23, 37)
    ]
    (actual,) = job("model_free_volatility_index", option_quotes=rows)
    assert (actual.near_dte, actual.far_dte) == (23, 37)
    assert actual.index_value == pytest.approx(30, abs=0.05)


def test_greeks_explain_pnl_for_a_small_move(job):
    rows = [
        make_priced_quote(1),
        make_priced_quote(1, spot=101.0, volatility=0.31, day=20, dte=71),
    ]
    (actual,) = job("daily_pnl_attribution", option_quotes=rows)
    assert actual.theta_pnl < 0 < actual.gamma_pnl < actual.vega_pnl < actual.delta_pnl
    assert abs(actual.unexplained_pnl) < 0.01 * actual.pnl
