"""Data quality reports: check results, sample rows, and failures by partition and by day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    format_string,
    struct,
    to_json,
    when,
    xxhash64,
)

from chainwright.functions.numbers import total
from chainwright.operators.ranking import top_per_group
from chainwright.operators.subtotals import aggregate_by_grain
from chainwright.plans.backfill import history_table_path
from chainwright.quality.checks import ERROR, STANDARD_CHECKS, WARN, Check, CheckSuite
from chainwright.schemas import PARTITION_COLUMNS
from chainwright.sources.chain_table import read_chain_table
from chainwright.sources.quotes import history
from chainwright.sources.workspace import materialize

SAMPLES_PER_CHECK = 3
DISPLAY_RATIO = "volume_oi_ratio_display"

# Alert when the daily failure rate of one of these checks exceeds the ticker's trailing baseline
# by more than the threshold.
DRIFT_CHECKS = ("null_zero_bid", "iv_null_rate")
DRIFT_BASELINE_DAYS = 5
DRIFT_THRESHOLD = 0.10


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five standard checks on the history table.

    Returns one row per check, passed or failed, with its counts, result and a summary for logging.
    Reads the table in ``output_dir``, building it first if it is missing or stale.
    """
    table = read_chain_table(spark, history_table_path(spark, data_dir, output_dir))
    return summarize(STANDARD_CHECKS.count(table))


def failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a few flagged rows per check to help debug failures.

    Each sample is a JSON object of the columns relevant to its check. The volume outlier check
    returns its most extreme rows.
    """
    return sample_failures(history(spark, data_dir))


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up check results by partition, by ticker and over the whole history.

    Quality issues usually trace back to a few partitions. ``grain`` identifies the aggregation
    level, and the counts at each level sum to those of the level above.
    """
    return locate_failures(history(spark, data_dir))


def quality_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a ticker's rate of missing bids or volatilities spikes.

    A fixed threshold misses regressions in a normally clean ticker, so each day's rate is compared
    with that ticker's previous five days. Returns one row per ticker, day and check.
    """
    return detect_drift(history(spark, data_dir))


def summarize(counts: DataFrame, checks: CheckSuite = STANDARD_CHECKS) -> DataFrame:
    """Return the check results with a human-readable ``summary`` column."""
    summary = format_string(
        "[%-5s] %s: %,d/%,d rows flagged (%.1f%%)",
        when(col("passed"), "PASS").otherwise(col("severity")),
        "check_name",
        "failed_count",
        "total_count",
        col("failure_rate") * 100,
    )
    return checks.results(counts).withColumn("summary", summary)


def first_samples(checks: CheckSuite) -> Column:
    """Build a deterministic aggregate of one flagged row per check, as JSON in check order."""

    def build_sample_json(check: Check) -> Column:
        sample_cols = [name for name in check.sample_columns if name != DISPLAY_RATIO]
        first_flagged = F.min(when(check.flags(), struct(*sample_cols)))
        return to_json(first_flagged, {"ignoreNullFields": False})

    return array(*map(build_sample_json, checks))


def format_report_lines(
    counts: DataFrame, samples: Sequence[str], checks: CheckSuite
) -> list[str]:
    """Format a summary per check, a sample per failed check, and the error and warning totals."""
    results = sorted(
        summarize(counts, checks).collect(), key=lambda result: result.check_no
    )
    failures = [result for result in results if not result.passed]
    lines = []
    for result in results:
        lines.append(result.summary)
        if not result.passed:
            lines.append(f"        for example {samples[result.check_no - 1]}")
    severities = [failure.severity for failure in failures]
    return [
        *lines,
        f"{severities.count(ERROR)} error(s), {severities.count(WARN)} warning(s)",
    ]


def sample_failures(
    quotes: DataFrame,
    checks: CheckSuite = STANDARD_CHECKS,
    max_samples: int = SAMPLES_PER_CHECK,
) -> DataFrame:
    """Deterministically select up to ``max_samples`` flagged rows per check in a single scan.

    Checks whose samples include the volume ratio return the rows with the highest ratio.
    """
    check_name = col("check_name")
    failed_checks = array(*(when(check.flags(), check.name) for check in checks))
    includes_ratio = check_name.isin(
        [c.name for c in checks if DISPLAY_RATIO in c.sample_columns]
    )
    flagged = (
        quotes.withColumn("check_name", explode(failed_checks))
        .filter(check_name.isNotNull())
        .withColumn(DISPLAY_RATIO, when(includes_ratio, F.round("volume_oi_ratio", 1)))
    )
    sample_cols = dict.fromkeys(
        column for check in checks for column in check.sample_columns
    )
    order_cols = [desc(DISPLAY_RATIO), xxhash64(*sample_cols)]
    json_exprs = (
        when(
            check_name == c.name,
            to_json(struct(*c.sample_columns), {"ignoreNullFields": False}),
        )
        for c in checks
    )
    return top_per_group(
        flagged, ["check_name"], order_cols, max_samples, "sample_no"
    ).select(
        check_name,
        "sample_no",
        DISPLAY_RATIO,
        coalesce(*json_exprs).alias("sample_json"),
    )


def locate_failures(
    quotes: DataFrame, checks: CheckSuite = STANDARD_CHECKS
) -> DataFrame:
    """Return flagged row counts and status per partition, per ticker and overall."""
    expired_count = count_if(col("expiry") < col("trade_date"))
    partition_counts = materialize(
        checks.count(quotes, *PARTITION_COLUMNS, expired=expired_count)
    )
    grains = {"partition": PARTITION_COLUMNS, "ticker": ["ticker"], "all": []}
    sum_exprs = (
        total(name).alias(name) for name in ["row_count", *checks.names, "expired"]
    )
    return aggregate_by_grain(partition_counts, grains, *sum_exprs).select(
        "grain",
        *PARTITION_COLUMNS,
        *dashboard_counts(),
        "expired",
        checks.status().alias("status"),
    )


def dashboard_counts() -> list:
    """Return the standard checks' count columns under the names used by the dashboards."""
    iv_null = col("iv_null_rate").alias("iv_null")
    return [
        "row_count",
        "null_zero_bid",
        "bid_ask_inversion",
        iv_null,
        "volume_oi_outlier",
    ]


def detect_drift(quotes: DataFrame, checks: CheckSuite = STANDARD_CHECKS) -> DataFrame:
    """Compare a ticker's daily failure rates to its pooled rates over prior days with quotes."""
    group_cols = ["ticker", "trade_date"]
    daily_results = checks.results(
        checks.count(quotes.dropna(subset=group_cols), *group_cols)
    )
    baseline_window = (
        Window.partitionBy("ticker", "check_name")
        .orderBy("trade_date")
        .rowsBetween(-DRIFT_BASELINE_DAYS, -1)
    )
    baseline_rate = F.sum("failed_count").over(baseline_window) / F.sum(
        "total_count"
    ).over(baseline_window)
    # Round so that floating-point error cannot trigger an alert at exactly the threshold.
    rate_increase = F.round(col("failure_rate") - col("baseline_rate"), 9)
    return (
        daily_results.filter(col("check_name").isin(*DRIFT_CHECKS))
        .select(
            *group_cols,
            "check_name",
            "failure_rate",
            baseline_rate.alias("baseline_rate"),
        )
        .withColumn("alert", (rate_increase > DRIFT_THRESHOLD).eqNullSafe(True))
    )
