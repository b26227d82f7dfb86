"""Read the quote history at the three levels of granularity used by the analyses.

A standalone job derives its level from the raw table on the fly. Spark prunes unused columns, so a
job that does not need implied volatility never runs the solver. If a backfill or
``refresh_stored_levels`` has materialized a level in the tables directory, and it is up to date
with the raw files, that table is read instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from chainwright.functions.times import parse_fetch_date
from chainwright.operators.enrich import enrich_history
from chainwright.operators.standardize import last_of_day, one_per_pull
from chainwright.schemas import HISTORY_SCHEMA, RAW_SCHEMA
from chainwright.settings import HISTORY_TABLE, TABLES_SETTING
from chainwright.sources.chain_table import (
    read_chain_table,
    rebuild_table,
    get_retirement_cutoff,
)
from chainwright.sources.commits import CommitLog, with_commit
from chainwright.sources.folders import list_child_names, create_marker
from chainwright.sources.tables import QUOTE_TABLE, checksum, fingerprint, read_quotes
from chainwright.sources.workspace import staged

DAILY_LEVELS = {"standard_quotes": one_per_pull, "closes": last_of_day}

# Manifest of the daily levels: each trade date's raw row checksum and the commit that stores it.
DAY_SCHEMA = "trade_date date, checksum decimal(38,0), stored_in string"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw quotes, including duplicates, each enriched as of its fetch date."""
    path = f"{tables_folder(spark, data_dir)}/{HISTORY_TABLE}"
    if is_current(spark, path, data_dir) and not get_retirement_cutoff(spark, path):
        return read_chain_table(spark, path, HISTORY_SCHEMA)
    return enrich_history(read_quotes(spark, data_dir))


def standard_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quote per standard contract and pull, as the cleaned input for the analyses.

    Adjusted and malformed contracts are excluded because their columns do not describe them
    accurately. Deduplication keeps the quote with the highest volume.
    """
    return _read_daily_level(spark, data_dir, "standard_quotes")


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last quote of each day for every standard contract."""
    return _read_daily_level(spark, data_dir, "closes")


def tables_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the configured directory for materialized levels, or ``<data_dir>/prepared``."""
    return spark.conf.get(TABLES_SETTING, None) or f"{data_dir}/prepared"


def store_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Overwrite ``path`` with the full enriched history and record its source fingerprint."""
    marker = _source_marker(spark, data_dir)
    rebuild_table(read_quotes(spark, data_dir), enrich_history, path, marker=marker)


def is_current(spark: SparkSession, path: str, data_dir: str) -> bool:
    """Return whether the table was built from the current version of all raw quote files."""
    markers = list_child_names(spark, path, f"_from-{QUOTE_TABLE}-*")
    return bool(markers) and _source_marker(spark, data_dir) in markers


def refresh_stored_levels(spark: SparkSession, data_dir: str) -> None:
    """Refresh materialized levels, recomputing daily ones only for dates whose raw rows changed."""
    path = f"{tables_folder(spark, data_dir)}/{HISTORY_TABLE}"
    if not is_current(spark, path, data_dir):
        store_history(spark, data_dir, path)
    commits = _daily_commits(spark, data_dir)
    marker = _source_marker(spark, data_dir)
    if _has_current_days(commits, data_dir):
        return

    raw_df = read_quotes(spark, data_dir)
    dated_df = raw_df.withColumn("trade_date", parse_fetch_date(col("fetch_timestamp")))
    manifest_df = (
        dated_df.dropna(subset="trade_date")
        .groupBy("trade_date")
        .agg(checksum(RAW_SCHEMA.names))
    )
    manifest_df = manifest_df.join(
        _stored_days(commits), ["trade_date", "checksum"], "left"
    )
    with commits.attempt() as commit_name, staged(
        manifest_df.fillna({"stored_in": commit_name})
    ) as manifest_df:
        changed_dates_df = manifest_df.filter(col("stored_in") == commit_name)
        affected_df = dated_df.join(changed_dates_df, "trade_date", "left_semi")
        for level, transform in DAILY_LEVELS.items():
            level_df = transform(affected_df.select(*RAW_SCHEMA.names)).hint(
                "rebalance", "trade_date"
            )
            level_df.write.partitionBy("trade_date").parquet(
                commits.path(level, commit_name)
            )
        manifest_df.write.parquet(commits.path("days", commit_name))
        create_marker(spark, f"{commits.path('days', commit_name)}/{marker}")


def _read_daily_level(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    derived_df = DAILY_LEVELS[level](read_quotes(spark, data_dir))
    commits = _daily_commits(spark, data_dir)
    if not _has_current_days(commits, data_dir):
        return derived_df
    # One row per date is safe to collect, and the list lets Spark prune superseded partitions.
    active_partitions = [
        f"{day.stored_in}/{day.trade_date}" for day in _stored_days(commits).collect()
    ]
    stored_df = commits.read(level, commits.names(), with_commit(derived_df.schema))
    return stored_df.filter(
        concat_ws("/", "commit", "trade_date").isin(active_partitions)
    ).drop("commit")


def _daily_commits(spark: SparkSession, data_dir: str) -> CommitLog:
    return CommitLog(spark, f"{tables_folder(spark, data_dir)}/daily_levels")


def _stored_days(commits: CommitLog) -> DataFrame:
    return commits.read("days", commits.names()[-1:], StructType.fromDDL(DAY_SCHEMA))


def _has_current_days(commits: CommitLog, data_dir: str) -> bool:
    latest_paths = (
        commits.path("days", commit_name) for commit_name in commits.names()[-1:]
    )
    return any(is_current(commits.spark, path, data_dir) for path in latest_paths)


def _source_marker(spark: SparkSession, data_dir: str) -> str:
    return f"_from-{QUOTE_TABLE}-{fingerprint(spark, data_dir, QUOTE_TABLE)}"
