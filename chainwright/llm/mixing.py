"""Weighted source mixing, with integer copy counts chosen by pivotal sampling (dependent rounding)."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    try_divide,
    when,
    xxhash64,
)

from chainwright.llm.arrays import mix64
from chainwright.llm.documents import (
    DOC_KEY,
    left_join_lookup,
    document_key,
    apply_preserving_columns,
    text_or_empty,
    words,
)
from chainwright.llm.scratch import Materializer, working_tables
from chainwright.sources.workspace import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
ROW_BITS = 33


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(sources.withColumn("id", monotonically_increasing_id()))
    indexed = indexed.withColumn("part", shiftright("id", ROW_BITS))
    row_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        indexed.groupBy("part").count().select("part", row_offset.alias("start"))
    )
    weight_index = (
        (col("start") + col("id") % 2**ROW_BITS) % len(weight_cycle)
    ).cast("int")
    weight = lit([float(weight) for weight in weight_cycle])[weight_index]
    return indexed.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Add ``size`` (word count), per-source ``source_size`` and ``target``, and integer ``copies``.

    A budget of ``total_ratio`` times the total word count is allocated in proportion to ``weights``
    (columns ``source`` and ``weight``). Each target is capped at ``max_repeats`` times the source's
    size, and the excess is redistributed to the other sources. A document's expected copy count,
    target / source_size, is rounded up or down so that each source deviates from its target by less
    than one document.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get zero copies. Rows with the same ID, text and source are rounded as a single unit. The
    result depends on the rows, ``seed`` and ``fan_in``, but not on row order or partitioning.
    """
    join_key = document_key("source")
    doc_sizes = docs.select(
        *(value.alias(name) for name, value in join_key.items()),
        xxhash64("source").alias("pool"),
        size(words(text_or_empty())).cast("long").alias("size"),
    )
    with working_tables(docs.sparkSession) as store:
        units = store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("mass"))
        )
        source_stats = units.groupBy("pool").agg(
            F.sum("mass").alias("source_size"), count("*").alias("width")
        )
        source_weights = weights.groupBy(xxhash64("source").alias("pool")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        source_stats = source_stats.join(source_weights, "pool", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        source_stats = _with_targets(store(source_stats), total_ratio, max_repeats)

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        units = store(units.join(source_stats, "pool").withColumn("rate", rate))
        unit_seed = xxhash64(*DOC_KEY, lit(seed)).alias("lot")
        prob = (units.rate % 1).alias("chance")
        fractional_units = units.select(
            *DOC_KEY, "pool", "width", unit_seed, "mass", prob
        ).filter("chance > 0")
        rounded_up = _sample_extra_copies(fractional_units, fan_in, store).withColumn(
            "extra", lit(1)
        )
        copies = (floor("rate") + coalesce("extra", lit(0))).alias("copies")
        plan = units.join(rounded_up, DOC_KEY, "left").select(
            *DOC_KEY, "size", "source_size", "target", copies
        )
        return left_join_lookup(docs, materialize(plan), join_key)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample the documents, emitting each row unchanged as many times as ``plan_copies`` assigns."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return plan_copies(df, weights, **options).withColumn("copies", copies)

    return apply_preserving_columns(docs, replicate_rows, "source")


def _with_targets(
    source_stats: DataFrame, total_ratio: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The allocation per unit of weight increases until no additional source reaches its cap.
    """
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = total_ratio * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = source_stats.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return source_stats.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_estimate


def _sample_extra_copies(
    units: DataFrame, fan_in: int, store: Materializer
) -> DataFrame:
    """Return the keys of the units selected for an extra copy.

    Runs a tree reduction per source. Each node rounds all but one of about ``fan_in`` units and
    passes the remaining unit to the next level with its updated probability. ``width`` is the
    number of nodes on the source's current level.
    """
    selected_dfs = [units.limit(0)]
    while not units.isEmpty():
        level_units = units.withColumn("width", ceil(col("width") / fan_in))
        nodes = level_units.groupBy("pool", pmod(xxhash64("lot", "width"), "width"))
        sampled = store(nodes.applyInArrow(_pivotal_sample_node, level_units.schema))
        selected_dfs.append(sampled.filter("chance = 1"))
        units = sampled.filter("chance < 1")
    return reduce(DataFrame.union, selected_dfs).select(*DOC_KEY)


def _pivotal_sample_node(units: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node and return the units with nonzero probability.

    At the root, the last fractional unit is resolved by a Bernoulli draw using its own seed.
    """
    units = units.sort_by("lot")
    seeds = units["lot"].to_numpy().view(np.uint64)
    probs = pivot(units["chance"].to_numpy(), units["mass"].to_numpy(), seeds)
    if units["width"][0].as_py() == 1:
        probs = (_hash_to_uniform(seeds) < probs).astype(float)
    col_index = units.schema.get_field_index("chance")
    return units.set_column(col_index, "chance", pa.array(probs)).filter(probs > 0)


def pivot(probs: np.ndarray, masses: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Round all but one probability to 0 or 1, preserving expectations and the mass-weighted sum.

    Uses the pivotal method (Deville and Tillé, 1998). Within each pair, mass is transferred until
    the receiver's probability reaches 1 or the donor's reaches 0. The unit that is still fractional
    is paired again in the next iteration.
    """
    allocated = probs * masses
    active = np.arange(len(probs))
    while len(active) > 1:
        n_pairs = len(active) // 2
        a = active[:n_pairs]
        b = active[n_pairs : 2 * n_pairs]
        unpaired = active[2 * n_pairs :]
        pair_total = allocated[a] + allocated[b]
        lower = np.maximum(pair_total - masses[b], 0)
        upper = np.minimum(pair_total, masses[a])
        a_receives = (
            lower + _hash_to_uniform(mix64(seeds[a]) + seeds[b]) * (upper - lower)
            < allocated[a]
        )
        receiver = np.where(a_receives, a, b)
        donor = np.where(a_receives, b, a)
        allocated[receiver] = np.minimum(pair_total, masses[receiver])
        allocated[donor] = pair_total - allocated[receiver]
        active = np.append(
            np.where(pair_total >= masses[receiver], donor, receiver), unpaired
        )
    return np.minimum(allocated / masses, 1)


def _hash_to_uniform(seeds: np.ndarray) -> np.ndarray:
    return (mix64(seeds) >> 11) * 2.0**-53
