"""Test that publishing avoids redundant scans of raw quotes and handles edge-case pulls."""

import math

from pyspark.sql.functions import col, lit, udf, when

from chainwright.plans.publish import Publication
from tests.helpers import create_df, make_quote

EARLIER = "2025-06-17T15:00:00Z"
LATER = "2025-06-19T15:00:00Z"


def test_initial_publish_scans_raw_quotes_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_read(symbol):
        rows_read.add(1)
        return symbol

    rows = [make_quote(), make_quote(ticker="BBB"), make_quote(ticker="BBB", bid=3.3)]
    raw_df = create_df(spark, rows).withColumn(
        "contract_symbol", count_read("contract_symbol")
    )
    summary = Publication(spark, str(tmp_path)).publish(raw_df).collect()
    assert {row.ticker: (row.published_rows, row.held_rows) for row in summary} == {
        "AAA": (1, 0),
        "BBB": (0, 2),
    }
    assert rows_read.value == len(rows)


def test_publish_is_lossless_and_idempotent_for_edge_case_pulls(spark, tmp_path):
    rows = [
        *[make_quote(fetch_timestamp=EARLIER, volume=math.nan, last_price=-0.0)] * 2,
        *[make_quote(fetch_timestamp=None)] * 2,
        make_quote(ticker=None, fetch_timestamp=EARLIER),
        make_quote(ticker=None, fetch_timestamp=LATER),
        make_quote(ticker="", fetch_timestamp=LATER, bid=3.3),
    ]
    publication = Publication(spark, str(tmp_path))
    assert publication.publish(create_df(spark, [])).isEmpty()
    assert publication.commits.names() == []

    for _ in range(2):
        assert set(publication.publish(create_df(spark, rows)).collect()) == {
            ("AAA", EARLIER, 2, "", 2, 0),
            ("AAA", None, 2, "iv_null_rate", 0, 2),
            (None, EARLIER, 1, "", 1, 0),
            (None, LATER, 2, "bid_ask_inversion", 0, 2),
        }
    assert len(publication.commits.names()) == 1
    assert publication.publish(create_df(spark, rows[:2])).collect() == [
        ("AAA", EARLIER, 2, "", 2, 0)
    ]


def test_pull_with_invalid_utf8_timestamp_is_held(spark, tmp_path):
    # Deliberately corrupt: the string ends in an invalid UTF-8 byte.
    corrupt_timestamp = lit(b"2025-06-17\xff").cast("string")
    timestamp = when(col("ticker") == "BBB", corrupt_timestamp).otherwise(
        col("fetch_timestamp")
    )
    raw_df = create_df(spark, [make_quote(), make_quote(ticker="BBB")]).withColumn(
        "fetch_timestamp", timestamp
    )
    summary = Publication(spark, str(tmp_path)).publish(raw_df).collect()
    assert {row.ticker: row.held_rows for row in summary} == {"AAA": 0, "BBB": 1}
