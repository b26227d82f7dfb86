"""Test that anomaly scoring shuffles quotes once and that scores do not depend on partitioning."""

import datetime as dt

import pytest

from chainwright.models import anomalies
from tests.awkward_feed import write_tables
from tests.helpers import (
    assert_same_rows,
    parse_utc_timestamp,
    make_quote,
    settings,
    spying_on,
)


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    # Synthetic data: strike 100 is frozen over two nights, and the last fetch has a bad spot price.
    rows = [
        make_quote(
            strike=strike,
            bid=(
                3.0
                if strike == 100 and 10 <= fetch_index < 20
                else 2.5 + fetch_index / 100
            ),
            ask=3.2,
            spot_price=130.0 if fetch_index == 39 else 100 + fetch_index / 10,
            fetch_timestamp=(
                parse_utc_timestamp("2025-06-02") + dt.timedelta(hours=6 * fetch_index)
            ).isoformat(),
        )
        for fetch_index in range(40)
        for strike in (99.0, 100.0, 100.0, 101.0)
    ]
    return write_tables(tmp_path_factory.mktemp("pulls"), option_quotes=rows)


def test_scoring_shuffles_quotes_spot_errors_and_repeats_once_each(spark, feed):
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        spying_on("chainwright.models.anomalies.materialize") as plans,
    ):
        scores = anomalies.quote_anomaly_scores(spark, feed)
    assert plans[-1].count("- Exchange ") == 3 and "SortMergeJoin" not in plans[-1]
    assert (scores.count(), scores.filter("signal = 'frozen'").count()) == (160, 18)


def test_scores_do_not_depend_on_partitioning(spark, feed, monkeypatch):
    expected = anomalies.quote_anomaly_scores(spark, feed)
    monkeypatch.setattr(anomalies, "QUOTES_PER_SHARE", 7)
    assert_same_rows(anomalies.quote_anomaly_scores(spark, feed), expected)
