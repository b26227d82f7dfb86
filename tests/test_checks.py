"""Test data quality checks: thresholds, summary lines, failure samples and related estimates."""

import json

import pytest
from pyspark.sql.functions import isnull, lit

from chainwright.operators.enrich import enrich_history
from chainwright.quality.checks import (
    ERROR,
    STANDARD_CHECKS,
    Check,
    CheckSuite,
    standard_checks,
)
from chainwright.quality.report import (
    failure_samples,
    first_samples,
    format_report_lines,
    summarize,
)
from tests.helpers import create_df, make_quote, stated, to_pandas


def get_check_results(spark, rows, checks=STANDARD_CHECKS):
    counts = checks.count(enrich_history(create_df(spark, rows)))
    results = summarize(counts.withColumn("status", checks.status()), checks).collect()
    return {result.check_name: result for result in results}


def test_warnings_and_rates_within_tolerance_do_not_degrade_status(spark):
    rows = [
        make_quote(bid=None),
        make_quote(volume=101.0),
        make_quote(volume=100.0),
        make_quote(bid=3.2),
        make_quote(),
    ]
    results = get_check_results(spark, rows * 1_000)
    assert [result.summary for result in results.values()] == [
        "[WARN ] null_zero_bid: 1,000/5,000 rows flagged (20.0%)",
        "[PASS ] bid_ask_inversion: 0/5,000 rows flagged (0.0%)",
        "[PASS ] iv_null_rate: 1,000/5,000 rows flagged (20.0%)",
        "[PASS ] volume_oi_outlier: 1,000/5,000 rows flagged (20.0%)",
        "[PASS ] negative_dte: 0/5,000 rows flagged (0.0%)",
    ]
    assert results["null_zero_bid"].status == "SUCCESS"


@pytest.mark.parametrize(
    "name, bad",
    [
        ("bid_ask_inversion", make_quote(bid=3.3)),
        ("iv_null_rate", make_quote(spot_price=None)),
    ],
)
def test_failed_error_check_degrades_status(spark, name, bad):
    results = get_check_results(spark, [bad, make_quote(), make_quote(), make_quote()])
    assert [
        check_name for check_name, result in results.items() if not result.passed
    ] == [name]
    assert results[name].summary == f"[ERROR] {name}: 1/4 rows flagged (25.0%)"
    assert results[name].status == "DEGRADED"


def test_flags_negative_dte_from_external_writer(spark):
    df = enrich_history(create_df(spark, [make_quote()])).withColumn("dte", lit(-1))
    counts = STANDARD_CHECKS.count(df, samples=first_samples(STANDARD_CHECKS))
    lines = format_report_lines(counts, counts.first().samples, STANDARD_CHECKS)
    assert lines[-3:] == [
        "[ERROR] negative_dte: 1/1 rows flagged (100.0%)",
        '        for example {"ticker":"AAA","expiration":"2025-07-18","dte":-1}',
        "1 error(s), 0 warning(s)",
    ]


def test_supports_custom_thresholds_and_checks(spark):
    no_trade = Check(
        "no_trade", ERROR, "Never traded", lambda: isnull("last_price"), ("ticker",)
    )
    checks = CheckSuite(
        (*standard_checks(iv_null_tolerance=0.5, volume_oi_multiple=4), no_trade)
    )
    results = get_check_results(
        spark, [make_quote(bid=None), make_quote(last_price=None)], checks
    )
    assert results["iv_null_rate"].passed
    assert results["volume_oi_outlier"].failed_count == 2
    assert (results["no_trade"].check_no, results["no_trade"].status) == (6, "DEGRADED")


def test_failure_samples_are_flagged_rows_and_top_outliers(spark, data_dir):
    quotes = to_pandas(stated(data_dir, "history_backfill"))
    flagged = {
        "null_zero_bid": quotes[~(quotes.bid > 0)],
        "bid_ask_inversion": quotes.query("bid > ask"),
        "iv_null_rate": quotes[quotes.implied_volatility.isna()],
        "volume_oi_outlier": quotes.query(
            "open_interest > 0 and volume > 10 * open_interest"
        ),
    }
    samples = to_pandas(failure_samples(spark, data_dir)).sort_values("sample_no")
    assert set(samples.check_name) == set(flagged)

    for check in STANDARD_CHECKS.checks[:-1]:
        check_samples = samples[samples.check_name == check.name]
        assert list(check_samples.sample_no) == [1, 2, 3]
        for sample in map(json.loads, check_samples.sample_json):
            assert tuple(sample) == check.sample_columns
            rows = flagged[check.name]
            for column in set(sample) & set(rows.columns):
                value = sample[column]
                rows = rows[
                    rows[column].isna() if value is None else rows[column] == value
                ]
            assert len(rows) > 0

    top_ratios = flagged["volume_oi_outlier"].volume_oi_ratio.nlargest(3)
    displayed_ratios = samples.volume_oi_ratio_display.dropna()
    assert list(displayed_ratios) == pytest.approx(list(top_ratios), abs=0.0501)
