"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, least, lit, rand

from chainwright.analytics.liquidity import spread_quantiles_approx
from chainwright.analytics.listings import (
    build_daily_sketches,
    distinct_contracts_approx,
    estimate_distinct_contracts,
)
from chainwright.quality.solvability import iv_null_rate_estimate
from tests.awkward_feed import write_tables
from tests.helpers import assert_same_rows, make_quote, stated, to_pandas


def expected_history(data_dir):
    return to_pandas(stated(data_dir, "history_backfill"))


def test_spread_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    quotes = (
        expected_history(data_dir)
        .query("bid > 0 and ask >= bid")
        .fillna({"ticker": ""})
    )
    estimates = to_pandas(spread_quantiles_approx(spark, data_dir)).set_index("ticker")
    assert estimates.quote_count.to_dict() == quotes.groupby("ticker").size().to_dict()
    for ticker, spreads in quotes.groupby("ticker").bid_ask_spread_pct:
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            low, high = np.quantile(
                spreads, [quantile - 0.005, quantile + 0.005], method="inverted_cdf"
            )
            assert low <= estimates.at[ticker, name] <= high


def test_distinct_contracts_are_within_five_percent(spark, data_dir, tmp_path):
    quotes = expected_history(data_dir).dropna(
        subset=["ticker", "trade_date", "contract_symbol"]
    )
    quotes = quotes[quotes.contract_symbol != ""]
    groups = {("all", None, None): quotes}
    groups |= {
        ("ticker", ticker, None): rows for ticker, rows in quotes.groupby("ticker")
    }
    groups |= {
        ("day", *day_key): rows
        for day_key, rows in quotes.groupby(["ticker", "trade_date"])
    }

    estimates = distinct_contracts_approx(spark, data_dir, str(tmp_path))
    actual = {tuple(row[:3]): row for row in estimates.collect()}
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        exact_count = rows.contract_symbol.nunique()
        assert actual[key].row_count == len(rows)
        assert abs(actual[key].contract_estimate - exact_count) <= max(
            0.05 * exact_count, 3
        )

    stored_sketches = spark.read.parquet(f"{tmp_path}/contract_sketches")
    assert_same_rows(estimate_distinct_contracts(stored_sketches), estimates)


def test_distinct_estimates_ignore_row_order_and_duplicates(spark):
    quotes = spark.range(60_000).select(
        least(col("id") % 8, lit(3)).cast("string").alias("ticker"),
        date_from_unix_date((col("id") % 7).cast("int")).alias("trade_date"),
        F.hex("id").alias("contract_symbol"),
    )
    duplicated = quotes.union(quotes.sample(0.5, seed=1)).orderBy(rand(2))
    expected, actual = (
        estimate_distinct_contracts(build_daily_sketches(df))
        for df in (quotes, duplicated)
    )
    assert_same_rows(expected.drop("row_count"), actual.drop("row_count"))


def test_null_rate_estimate_is_accurate_deterministic_and_exact_for_small_tickers(
    spark, data_dir
):
    quotes = expected_history(data_dir).fillna({"ticker": ""})
    null_flags_by_ticker = quotes.implied_volatility.isna().groupby(quotes.ticker)
    estimates = iv_null_rate_estimate(spark, data_dir).toArrow()
    assert estimates.num_rows == len(null_flags_by_ticker)
    for row in estimates.to_pandas().itertuples():
        is_null = null_flags_by_ticker.get_group(row.ticker)
        assert (row.row_count, row.sample_count) == (
            len(is_null),
            min(len(is_null), 2_500),
        )
        assert abs(row.null_rate_estimate - is_null.mean()) <= (
            0.05 if len(is_null) > 2_500 else 1e-12
        )
        assert row.likely_passes == (row.null_rate_estimate <= 0.2)
    assert_same_rows(iv_null_rate_estimate(spark, data_dir), estimates)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [make_quote(bid=None)] * 5_000 + [make_quote()] * 10_000
    estimate = iv_null_rate_estimate(
        spark, write_tables(tmp_path, option_quotes=rows)
    ).first()
    assert abs(estimate.null_rate_estimate - 1 / 3) <= 0.05
