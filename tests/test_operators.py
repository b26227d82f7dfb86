"""Tests for the generic operators against brute force, using random rows with ties, nulls and a hot key."""

import datetime as dt
import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from chainwright.functions.times import MINUTE
from chainwright.operators import median
from chainwright.operators.asof import asof_join
from chainwright.operators.components import find_connected_components
from chainwright.operators.interpolate import interpolate
from chainwright.operators.runs import summarize_runs
from chainwright.operators.sampling import sample_per_group
from chainwright.operators.standardize import last_of_day, one_per_pull
from chainwright.operators.tickers import filter_tickers
from tests.helpers import assert_same_rows, create_df, parse_utc_timestamp, make_quote

KEYS = ("hot", "hot", "hot", "a", "b")


def random_timestamp(rng):
    return parse_utc_timestamp("2025-06-18T23:55") + dt.timedelta(
        seconds=rng.randrange(0, 1_200, 20)
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_finds_the_latest_event(spark, inclusive):
    rng = random.Random(1)
    probes = [
        (index, rng.choice((*KEYS, "silent")), random_timestamp(rng))
        for index in range(60)
    ]
    events = [
        (rng.choice(KEYS), random_timestamp(rng), rng.randrange(1_000))
        for _ in range(80)
    ]

    def find_latest_event(key, time):
        key_events = (event[1:] for event in events if event[0] == key)
        candidates = (
            event
            for event in key_events
            if event[0] < time or inclusive and event[0] == time
        )
        return max(candidates, default=(None, None))

    probe_schema = "number int, key string, asked timestamp"
    joined_df = asof_join(
        create_df(spark, probes, probe_schema),
        create_df(
            spark,
            [*events, (None, random_timestamp(rng), 0)],
            "key string, seen timestamp, value int",
        ),
        "key",
        "asked",
        "seen",
        inclusive,
    )
    expected = [(*probe, *find_latest_event(*probe[1:])) for probe in probes]
    assert_same_rows(
        joined_df,
        create_df(spark, expected, f"{probe_schema}, seen timestamp, value int"),
    )


def test_runs_span_time_buckets(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), random_timestamp(rng), n, rng.choice((None, 1, 1, 1, 1)))
        for n in range(300)
    ]

    expected = []
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[3])]
        start_times = [run[0][1] for run in runs] + [None]
        for run_no, run in enumerate(runs, start=1):
            times = (run[0][1], run[-1][1], start_times[run_no])
            expected.append((key, run_no, run[0][3], len(run), *times))

    input_df = create_df(spark, rows, "key string, at timestamp, id int, state int")
    schema = (
        "key string, run_no bigint, state int, row_count bigint, "
        "first_at timestamp, last_at timestamp, next_at timestamp"
    )
    runs = summarize_runs(input_df, "key", ["at", "id"], ["state"], slot_length=MINUTE)
    assert_same_rows(runs, create_df(spark, expected, schema))


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "spread out": [rng.uniform(-500, 5_000) for _ in range(2_000)],
        "tied": [rng.choice((1.0, 2.0, 2.5)) for _ in range(501)],
        "middle in two cells": [0.5, 4_000.25],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    values = create_df(spark, rows, "key string, value double")
    expected = {
        k: (statistics.median(v), statistics.median_low(v)) for k, v in groups.items()
    }

    histogram_df = median.histogram(values, ["key"], "value")
    for ranked_df in (
        median.build_ranked_histogram(values, ["key"], "value"),
        median.find_median_candidates(
            histogram_df, ["key"], "value", widths=(1_000, 10)
        ),
    ):
        medians = ranked_df.groupBy("key").agg(
            median.median("value"), median.lower_median("value")
        )
        assert {row[0]: row[1:] for row in medians.collect()} == expected


def test_interpolation_uses_exact_matches_and_never_extrapolates(spark):
    points = [("a", 1.0, 10.0), ("a", 2.0, 30.0), ("a", 4.0, 20.0), ("b", 2.0, 5.0)]
    targets = {0: 0.5, 1: 1.5, 2: 2.0, 3: 3.5, 4: 4.5}
    input_df = create_df(spark, points, "k string, x double, y double")
    rows = interpolate(input_df, ["k"], "x", "y", "n", targets).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", 1, 20),
        ("a", 2, 30),
        ("a", 3, 22.5),
        ("b", 2, 5),
    ]


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(40), 40)
    pairs = [
        *itertools.pairwise(path_nodes),
        *((500, leaf) for leaf in range(100, 400)),
    ]
    edges = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node int, parent int"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert sorted(map(tuple, find_connected_components(edges).collect())) == sorted(
        expected.items()
    )


def test_group_samples_are_correctly_sized_uniform_and_deterministic(spark):
    input_df = spark.range(50_030).withColumn("key", col("id") < 50_000)
    sample = sample_per_group(input_df, "key", col("id"), 1_000).collect()
    sizes = Counter((row.key, row.row_count) for row in sample)
    assert sizes == {(True, 50_000): 1_000, (False, 30): 30}
    quintile_counts = Counter(row.id // 10_000 for row in sample if row.key)
    assert all(150 < count < 250 for count in quintile_counts.values())
    repartitioned_sample = sample_per_group(
        input_df.repartition(3), "key", col("id"), 1_000
    ).collect()
    assert sorted(repartitioned_sample) == sorted(sample)


def test_deduplication_ranks_quotes_by_volume_then_prices(spark):
    later_time = "2025-06-18T16:00:00Z"
    raw_df = create_df(
        spark,
        [
            make_quote(volume=None, bid=9.0),
            make_quote(volume=50.0, bid=3.05, fetch_timestamp="2025-06-18T15:00:00Z"),
            *[make_quote(volume=50.0, bid=3.0)] * 100,
            make_quote(volume=1.0, bid=None, fetch_timestamp=later_time),
            make_quote(
                volume=99.0,
                contract_symbol="AAA1250718C00100000",
                fetch_timestamp=later_time,
            ),
            make_quote(volume=99.0, fetch_timestamp="NaT"),
        ],
    )
    assert [
        row.bid for row in one_per_pull(raw_df).orderBy("fetched_at").collect()
    ] == [3.05, None]
    assert [row.volume for row in last_of_day(raw_df).collect()] == [1.0]


def test_ticker_filter_is_case_insensitive_and_does_not_trim(spark):
    input_df = create_df(
        spark, [("SPY",), ("spy",), ("QQQ",), ("",), (None,)], "ticker string"
    )
    filtered_df = filter_tickers(input_df, ["Spy", "SPY", "qqq ", "", None])
    assert sorted(row.ticker for row in filtered_df.collect()) == ["SPY", "spy"]
    assert filter_tickers(input_df, []).count() == 0
    assert filter_tickers(input_df, None).count() == 5
