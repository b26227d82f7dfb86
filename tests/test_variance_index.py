"""Test that volatility index strips compute forwards in the same shuffle that pairs calls and puts."""

import math
import re

import pytest
from pyspark.sql.functions import nullif

from chainwright.analytics.arbitrage import check_put_call_parity
from chainwright.analytics.variance_index import compute_strip_variances
from chainwright.operators.standardize import one_per_pull
from chainwright.schemas import SMILE_KEY
from chainwright.sources.workspace import materialize
from tests.helpers import assert_same_rows, create_df, get_physical_plan, make_quote

# (call price, put price) by strike. The implied forwards are roughly 95, 98, 101 and 103.
PRICES = {90.0: (6.0, 1.0), 99.0: (3.0, 4.0), 100.0: (3.5, 2.5), 110.0: (0.5, 7.5)}


def make_smile_quotes(**overrides):
    return [
        make_quote(option_type=side, strike=strike, bid=price, ask=price, **overrides)
        for strike, prices in PRICES.items()
        for side, price in zip(("call", "put"), prices)
    ]


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [
        *make_smile_quotes() * 2,
        make_quote(strike=120.0, bid=0.1, ask=0.1),
        make_quote(strike=120.0, option_type="put", bid=None),
        *make_smile_quotes(ticker="CALLS")[::2],
        *make_smile_quotes(ticker="SHORT")[2:6],
        *make_smile_quotes(ticker="NOSPOT", spot_price=None),
        *make_smile_quotes(expiration="2025-06-18"),
        *make_smile_quotes(ticker=None),
        *make_smile_quotes(fetch_timestamp=None),
    ]
    return materialize(one_per_pull(create_df(spark, rows)))


def test_strip_variances_use_one_scan_and_one_column_pruned_shuffle(quotes):
    plan = get_physical_plan(compute_strip_variances(quotes))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 1
        and "Join" not in plan
    )
    post_shuffle_plan = plan.partition("Exchange")[0]
    assert not re.search(
        r"\b(bid|ask|spot_price|implied_volatility)#", post_shuffle_plan
    )


def test_strip_switches_from_puts_to_calls_at_median_forward_and_skips_invalid_smiles(
    quotes,
):
    # The outer pairs each have a side with no solvable IV. The median forward is between 99 and 100.
    strip = {
        90: (9, 1.0),
        99: (5, 4.0),
        100: (5.5, 3.5),
        110: (10, 0.5),
        120: (10, 0.1),
    }
    contributions = (
        width * price / strike**2 for strike, (width, price) in strip.items()
    )
    (result,) = compute_strip_variances(quotes).collect()
    assert (result.ticker, result.dte, result.options) == ("AAA", 30, 5)
    assert result.variance == pytest.approx(
        2 * math.exp(0.053 * 30 / 365) * sum(contributions)
    )
    assert compute_strip_variances(quotes.limit(0)).isEmpty()


@pytest.mark.parametrize("key", SMILE_KEY)
def test_quotes_with_null_key_are_excluded_from_strips(quotes, key):
    assert compute_strip_variances(quotes.withColumn(key, nullif(key, key))).isEmpty()


def test_keep_quotes_attaches_smile_results_to_each_quote(quotes):
    smiles_df = check_put_call_parity(quotes)
    per_quote_df = check_put_call_parity(quotes, keep_quotes=True)
    assert_same_rows(
        per_quote_df.filter("pair_count > 0").select(*smiles_df.columns).distinct(),
        smiles_df,
    )
    unpaired_df = per_quote_df.filter("pair_count = 0").select(
        "ticker", "implied_forward"
    )
    assert unpaired_df.collect() == [("CALLS", None)] * 4
