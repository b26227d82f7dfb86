"""The quality log: an append-only table of check results for every refresh run."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chainwright.functions.times import utc_date
from chainwright.operators.enrich import with_metrics, with_pull_time, with_times
from chainwright.quality.checks import STANDARD_CHECKS, CheckSuite
from chainwright.schemas import PULL_KEY, RAW_PULL_KEY
from chainwright.sources.commits import CommitLog
from chainwright.sources.tables import read_quotes, read_table, filter_to_range
from chainwright.sources.workspace import new_temp_path, staged
from chainwright.timeline import LAST_HISTORY_DAY

LOG_TABLE = "quality_log"
LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("check_name", StringType()),
        StructField("severity", StringType()),
        StructField("failed_count", LongType()),
        StructField("total_count", LongType()),
        StructField("failure_rate", DoubleType()),
        StructField("passed", BooleanType()),
        StructField("run_status", StringType()),
    ]
)


def quality_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catch_up_from: dt.date = LAST_HISTORY_DAY,
) -> DataFrame:
    """Append each refresh run's check results to the quality log exactly once.

    Runs started before ``catch_up_from`` are appended first, followed by any remaining runs.
    Returns the log, with one row per run and check, for tracking data quality over time.
    """
    log = QualityLog(spark, f"{output_dir or new_temp_path(spark, 'log')}/{LOG_TABLE}")
    fetch_log = read_table(spark, data_dir, "fetch_log")
    early_pulls = fetch_log.filter(utc_date(col("started_at")) < lit(catch_up_from))
    with (
        staged(log.unlogged(first_run_per_pull(fetch_log))) as pulls,
        staged(
            check_runs(get_quotes_for_pulls(read_quotes(spark, data_dir), pulls), pulls)
        ) as results,
    ):
        log.append(
            results.join(early_pulls.select("run_id").distinct(), "run_id", "left_semi")
        )
        log.append(results)
    return log.read()


def first_run_per_pull(fetch_log: DataFrame) -> DataFrame:
    """Return each logged pull's ticker and fetch time, with the first run that contains it."""
    pulls = fetch_log.groupBy("ticker", col("started_at").alias("fetched_at"))
    return pulls.agg(F.min("run_id").alias("run_id"))


def get_quotes_for_pulls(raw: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return enriched quotes for ``pulls``, pruning files by date and rows before solving IV."""
    fetch_date = utc_date(col("fetched_at"))
    bounds = pulls.select(
        explode(array(fetch_date, fetch_date + 1).cast("array<string>"))
    )
    candidates = filter_to_range(raw, bounds.toDF("fetch_timestamp"), "fetch_timestamp")
    return with_metrics(with_times(candidates).join(pulls, list(PULL_KEY), "left_semi"))


def check_runs(
    quotes: DataFrame, pulls: DataFrame, checks: CheckSuite = STANDARD_CHECKS
) -> DataFrame:
    """Evaluate every check on the enriched quotes of each run from ``first_run_per_pull``."""
    counts = (
        checks.count(quotes, *RAW_PULL_KEY)
        .transform(with_pull_time)
        .join(pulls, list(PULL_KEY))
        .groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in ["row_count", *checks.names]))
    )
    return checks.results(counts.withColumn("run_status", checks.status())).select(
        *LOG_SCHEMA.names
    )


class QualityLog:
    """A directory-backed quality log. Appends are atomic, so a run is never partially logged."""

    def __init__(self, spark: SparkSession, root: str):
        self.commits = CommitLog(spark, root)

    def read(self) -> DataFrame:
        """Return one row per logged run and check."""
        return self.commits.read("results", self.commits.names(), LOG_SCHEMA)

    def unlogged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``run_id`` is not in the log."""
        return df.join(self.read().select("run_id"), "run_id", "left_anti")

    def append(self, results: DataFrame) -> None:
        """Append the output of ``check_runs``, skipping runs that are already logged."""
        new_results = self.unlogged(results)
        if not new_results.isEmpty():
            with self.commits.attempt() as commit_name:
                new_results.hint("rebalance").write.parquet(
                    self.commits.path("results", commit_name)
                )
