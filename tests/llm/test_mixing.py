"""Test that source targets respect weights and repeat limits, and that rounding preserves them."""

from collections import Counter

import numpy as np
import pytest

from chainwright.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    pivot,
    plan_copies,
)
from tests.helpers import create_df, settings
from tests.llm.corpus import (
    to_multiset,
    documents,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)


def compute_water_filling_targets(
    sizes: dict, weights: dict, total: float, max_repeats: float
) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        level = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if level * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            s: min(level * weights[s], max_repeats * sizes[s])
            for s in capped or remaining
        }
        remaining -= targets.keys()
    return targets


def test_pivotal_sampling_preserves_weighted_sum_and_expectations():
    rng = np.random.default_rng(0)
    probabilities = rng.random(9)
    sizes = rng.integers(1, 100, 9)
    random_draws = rng.integers(2**63, size=(4000, 9)).astype(np.uint64)
    outcomes = np.array([pivot(probabilities, sizes, row) for row in random_draws])
    np.testing.assert_allclose(outcomes @ sizes, probabilities @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(1).max() == 1
    np.testing.assert_allclose(outcomes.mean(0), probabilities, atol=0.03)


def test_weights_cycle_over_sources_in_code_point_order_with_null_last(spark):
    sources = [
        *sorted(["", "Z", "a", "é", "\uffff", "😀", *(f"s{n}" for n in range(40))]),
        None,
    ]
    docs = create_df(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }


def test_each_source_is_within_one_document_of_target(spark):
    docs = documents(spark, [prose(n, n % 90) for n in range(600)])
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    options = {"total_ratio": 1.5, "max_repeats": 2, "fan_in": 8}
    rows = check_and_drop_colliding_columns(
        plan_copies(add_colliding_columns(docs, "size", "copies"), weights, **options)
    )

    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert row["size"] == len(words_of(row["text"]))
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_water_filling_targets(
        sizes, dict(weights.collect()), 1.5 * sizes.total(), 2
    )
    for row in rows:
        source = row["source"]
        rate = row["target"] / row["source_size"] * bool(row["size"])
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(row["copies"] - rate) < 1 and row["copies"] <= 2
        assert abs(sampled_sizes[source] - targets[source]) < max_doc_sizes[source]

    repartitioned_df = add_colliding_columns(docs.repartition(5), "size")
    mixed = check_and_drop_colliding_columns(
        mix_sources(repartitioned_df, weights, **options)
    )
    expected = [row for row in rows for _ in range(row["copies"])]
    assert to_multiset(mixed, *docs.columns) == to_multiset(expected, *docs.columns)
    assert {row["size"] for row in mixed} == {"mine"}


def test_source_with_null_or_missing_weight_gets_zero_copies(spark):
    docs = documents(spark, [prose(n, 10) for n in range(30)], odd=False)
    weights = create_df(
        spark, [("a", 1.0), ("b", None)], "source string, weight double"
    )
    plan = plan_copies(docs, weights, total_ratio=1.0, max_repeats=2)
    assert set(plan.select("source", "copies").collect()) == {
        ("a", 2),
        ("b", 0),
        ("c", 0),
    }
