"""Group underlyings by the correlation of their daily returns.

Each pair of tickers is compared over its common dates, so pairs cannot be pruned with an index. To
avoid materializing a row per pair, tickers are hashed into blocks, each block is packed once as a
dense matrix, and each pair of blocks (a tile) is correlated with a few matrix products. A tile
returns at most one row per ticker, even if all of its tickers are linked.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from chainwright.operators.components import find_connected_components
from chainwright.sources.feed import daily_returns
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize, staged

MIN_COMMON_DATES = 20
MIN_CORRELATION = 0.7
BLOCK_TICKERS = 256

BLOCK_SCHEMA = "block int, tickers array<string>, days array<int>, matrix binary"
LINK_SCHEMA = "ticker string, parent string, links bigint"

# A variance this small relative to the sum of squares is rounding error from constant returns.
VARIANCE_EPSILON = 1e-12


def ticker_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stocks connected by strongly correlated returns.

    Positions within a group carry similar risk exposure. Returns one row per ticker, with each
    group identified by its alphabetically first member.
    """
    return group_by_comovement(daily_returns(read_table(spark, data_dir, "spot_ticks")))


def group_by_comovement(
    returns_df: DataFrame, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Return each ticker's link count and its connected component's size and minimum ticker."""
    observation = struct(unix_date("trade_date").alias("day"), "log_return")
    observations = collect_list(when(col("log_return").isNotNull(), observation))
    series = materialize(
        returns_df.groupBy("ticker").agg(
            observations["day"].alias("days"),
            observations["log_return"].alias("returns"),
        )
    )
    links_df = _compute_tile_links(series, block_tickers)
    edges_df = links_df.filter(col("parent") != col("ticker")).select(
        "ticker", "parent"
    )
    parents_df = find_connected_components(edges_df.toDF("node", "parent")).toDF(
        "ticker", "parent"
    )

    members_df = (
        series.select("ticker", col("ticker").alias("parent"), lit(0).alias("links"))
        .unionByName(links_df)
        .unionByName(parents_df, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(F.min("parent").alias("group_ticker"), F.sum("links").alias("link_count"))
    )
    group_sizes_df = members_df.groupBy("group_ticker").agg(
        count("*").alias("group_size")
    )
    return members_df.join(group_sizes_df, "group_ticker").select(
        "ticker", "group_ticker", "group_size", "link_count"
    )


def _compute_tile_links(series: DataFrame, block_tickers: int) -> DataFrame:
    """Return each linked ticker's link count and its component's minimum ticker, per tile."""
    eligible_df = series.filter(size("days") >= MIN_COMMON_DATES)
    num_blocks = max(math.ceil(eligible_df.count() / block_tickers), 1)
    grouped_by_block = eligible_df.groupBy(pmod(F.hash("ticker"), lit(num_blocks)))
    with staged(grouped_by_block.applyInPandas(_pack_block, BLOCK_SCHEMA)) as packed_df:
        blocks_df = packed_df.select(
            "block", struct("tickers", "days", "matrix").alias("left")
        )
        tiles_df = blocks_df.withColumn(
            "partner", explode(sequence("block", lit(num_blocks - 1)))
        )
        tiles_df = tiles_df.join(blocks_df.toDF("partner", "right"), "partner")
        num_tasks = min(
            num_blocks * (num_blocks + 1) // 2,
            series.sparkSession.sparkContext.defaultParallelism,
        )
        repartitioned_df = tiles_df.repartition(
            max(num_tasks, num_blocks), "block", "partner"
        )
        return materialize(repartitioned_df.mapInPandas(_link_tiles, LINK_SCHEMA))


def _pack_block(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    days, col_idx = np.unique(np.concatenate(series.days), return_inverse=True)
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[np.repeat(series.index, series.days.map(len)), col_idx] = np.concatenate(
        series.returns
    )
    return pd.DataFrame([(*key, series.ticker.tolist(), days, matrix.tobytes())])


def _link_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tiles in batches:
        yield from map(_link_tile, tiles.left, tiles.right)


def _link_tile(*blocks: dict) -> pd.DataFrame:
    tickers, days = (
        np.union1d(*(block[name] for block in blocks)) for name in ("tickers", "days")
    )
    ticker_indices = [np.searchsorted(tickers, block["tickers"]) for block in blocks]
    matrices = []
    for block, row_idx in zip(blocks, ticker_indices):
        matrix = np.full((len(row_idx), len(days)), np.nan)
        day_mask = np.isin(days, block["days"])
        matrix[:, day_mask] = np.frombuffer(block["matrix"]).reshape(len(row_idx), -1)
        matrices.append(matrix)
    adjacency = np.zeros((len(tickers), len(tickers)), bool)
    adjacency[np.ix_(*ticker_indices)] = _are_correlated(*matrices)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    parents = tickers[_label_components(adjacency)]
    links_pdf = pd.DataFrame(
        {"ticker": tickers, "parent": parents, "links": adjacency.sum(axis=1)}
    )
    return links_pdf[links_pdf.links > 0]


def _are_correlated(left, right):
    """Flag row pairs whose Pearson correlation over their common dates meets the threshold."""
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    squares_x = n * ((x * x) @ has_y.T)
    squares_y = n * (has_x @ (y * y).T)
    variance_x = squares_x - sum_x * sum_x
    variance_y = squares_y - sum_y * sum_y
    has_variance = (variance_x > VARIANCE_EPSILON * squares_x) & (
        variance_y > VARIANCE_EPSILON * squares_y
    )
    min_cov = MIN_CORRELATION * np.sqrt(np.abs(variance_x * variance_y))
    return (
        (n >= MIN_COMMON_DATES)
        & has_variance
        & (n * (x @ y.T) - sum_x * sum_y >= min_cov)
    )


def _label_components(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
