"""Data quality audits of the feed: failed pulls, missing pulls and stale prices."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    upper,
    when,
)

from chainwright.functions.numbers import rounded, total
from chainwright.functions.times import DAY, seconds_between
from chainwright.operators.asof import asof_join
from chainwright.operators.enrich import with_pull_time
from chainwright.operators.median import histogram, median, find_median_candidates
from chainwright.operators.runs import summarize_runs
from chainwright.plans.ingest import explode_contracts, successful_pulls
from chainwright.schemas import PULL_KEY, RAW_PULL_KEY
from chainwright.sources.feed import priced_ticks, read_pulls
from chainwright.sources.quotes import history
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize
from chainwright.timeline import HISTORY_CUTOFF

# A stored pull is flagged "doubled" above this many rows per contract, and "short" below this
# fraction of the previous pull's contract count.
DUPLICATE_ROWS_PER_CONTRACT = 1.5
INCOMPLETE_PULL_RATIO = 0.5

# A spot price is valid if the latest tick is at most this old and spot / tick is within this band.
MAX_TICK_AGE_SECONDS = 15 * 60
SPOT_BAND = (0.99, 1.01)

HOUR_SECONDS, DAY_SECONDS = 3_600, 86_400


def ingest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each refresh run as complete, partial or aborted, and list its failed tickers.

    Returns one row per run, with its pull counts and duration. A failed ticker does not stop a
    run, so this report is where those failures surface.
    """
    return summarize_refresh_runs(read_pulls(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's consecutive failed pulls into outages.

    Returns one row per outage for reporting to the vendor, with its start time, failed pull count,
    first error message and recovery time.
    """
    return find_outages(read_pulls(spark, data_dir))


def pull_reconcile(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Reconcile the fetch log against the stored quotes for each pull.

    The finding is ``missing``, ``unlogged``, ``doubled``, ``short`` or ``ok``, covering issues that
    row-level checks cannot detect. Pulls at or after ``cutoff`` are not in the history yet, so they
    are never reported as missing.
    """
    fetch_log = read_table(spark, data_dir, "fetch_log").filter(
        col("started_at") < cutoff
    )
    return reconcile_pulls(history(spark, data_dir), fetch_log)


def spot_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pull's spot price against the underlying's latest trade as of the pull.

    An incorrect spot price corrupts moneyness and volatility for the whole chain. Returns one row
    per pull and spot price, with a finding of ``no_spot``, ``no_tick``, ``off_market`` or ``ok``.
    """
    return audit_spot_prices(
        history(spark, data_dir), read_table(spark, data_dir, "spot_ticks")
    )


def last_trade_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of contracts' last trades at pull time, by ticker and option type.

    This shows why last prices are unreliable: many are hours or days old, and some contracts have
    none.
    """
    responses = read_table(spark, data_dir, "vendor_chains")
    return measure_trade_ages(responses, read_table(spark, data_dir, "fetch_log"))


def summarize_refresh_runs(pulls: DataFrame) -> DataFrame:
    """Aggregate deduplicated pulls by run. A run is aborted only if all of its pulls failed."""
    is_failed = ~col("succeeded")
    failed_pull = when(
        is_failed, struct("started_at", "fetch_id", upper("ticker").alias("ticker"))
    )
    failed_count = count_if(is_failed)
    started_at = F.min("started_at")
    outcome = (
        when(failed_count == count("*"), "ABORTED")
        .when(failed_count > 0, "PARTIAL")
        .otherwise("COMPLETE")
    )
    return pulls.groupBy("run_id").agg(
        started_at.alias("run_started_at"),
        count("*").alias("pull_count"),
        failed_count.alias("failed_count"),
        array_join(sort_array(collect_list(failed_pull))["ticker"], ", ").alias(
            "failed_tickers"
        ),
        outcome.alias("outcome"),
        seconds_between(started_at, F.max("finished_at")).alias("elapsed_seconds"),
    )


def find_outages(pulls: DataFrame) -> DataFrame:
    """Return one row per streak of failed pulls for each ticker (case-insensitive)."""
    order_cols = ["started_at", "fetch_id"]
    error_sort_key = when(col("error_message").isNotNull(), struct(*order_cols))
    runs = summarize_runs(
        pulls.withColumn("ticker", upper("ticker")),
        "ticker",
        order_cols,
        ["succeeded"],
        min_by("fetch_id", struct(*order_cols)).alias("first_fetch_id"),
        min_by("error_message", error_sort_key).alias("first_error"),
    )
    return runs.filter(~col("succeeded")).select(
        "ticker",
        "first_fetch_id",
        col("first_at").alias("outage_start"),
        col("row_count").alias("failed_pulls"),
        col("next_at").alias("recovered_at"),
        "first_error",
    )


def reconcile_pulls(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return a reconciliation finding for each pull that is stored or logged as successful."""
    stored_pulls = (
        quotes.dropna(subset=["ticker", "trade_date"])
        .groupBy(*PULL_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("contract_symbol").alias("contract_count"),
        )
    )
    logged_pulls = (
        fetch_log.filter("succeeded")
        .select(
            "ticker", col("started_at").alias("fetched_at"), lit(True).alias("logged")
        )
        .distinct()
    )
    pulls = materialize(
        stored_pulls.join(logged_pulls, list(PULL_KEY), "full").fillna(0)
    )

    row_count = col("row_count")
    contract_count = col("contract_count")
    previous_pulls = pulls.filter(row_count > 0).select(
        "ticker",
        col("fetched_at").alias("previous_at"),
        contract_count.alias("previous_count"),
    )
    joined = asof_join(
        pulls,
        previous_pulls,
        "ticker",
        "fetched_at",
        "previous_at",
        inclusive=False,
        slot_length=DAY,
    )
    finding = (
        when(row_count == 0, "missing")
        .when(col("logged").isNull(), "unlogged")
        .when(row_count > DUPLICATE_ROWS_PER_CONTRACT * contract_count, "doubled")
        .when(contract_count < INCOMPLETE_PULL_RATIO * col("previous_count"), "short")
        .otherwise("ok")
    )
    return joined.select(*PULL_KEY, row_count, contract_count, finding.alias("finding"))


def audit_spot_prices(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each pull's distinct spot prices to the ticker's trades and add a finding."""
    underlying = upper("ticker").alias("underlying")
    spot_prices = materialize(
        with_pull_time(quotes.groupBy(*RAW_PULL_KEY, "spot_price").count())
        .dropna(subset=list(PULL_KEY))
        .groupBy(*PULL_KEY, "spot_price")
        .agg(F.sum("count").alias("row_count"))
        .select("*", underlying)
    )
    trades = priced_ticks(ticks).select(
        underlying, "tick_time", "tick_id", col("price").alias("tick_price")
    )
    spot = col("spot_price")
    price_ratio = rounded(spot / col("tick_price"))
    finding = (
        when(spot.isNull() | (spot <= 0), "no_spot")
        .when(~has_fresh_tick(), "no_tick")
        .when(~price_ratio.between(*SPOT_BAND), "off_market")
        .otherwise("ok")
    )
    return asof_join(
        spot_prices, trades, "underlying", "fetched_at", "tick_time"
    ).select(
        *PULL_KEY,
        spot,
        "row_count",
        "tick_time",
        "tick_price",
        finding.alias("finding"),
    )


def has_fresh_tick() -> Column:
    """Return whether an ``audit_spot_prices`` row has a tick recent enough to validate against."""
    tick_age = seconds_between(col("tick_time"), col("fetched_at"))
    return (tick_age <= MAX_TICK_AGE_SECONDS).eqNullSafe(True)


def measure_trade_ages(responses: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Count untraded and stale contracts, and compute the exact median trade age in seconds."""
    group_cols = ["ticker", "option_type"]
    elapsed = seconds_between(col("entry.lasttradedate"), col("started_at"))
    contracts = explode_contracts(responses, successful_pulls(fetch_log))
    contracts_with_age = contracts.withColumn(
        "age", when(elapsed < 0, 0.0).otherwise(elapsed)
    )
    age_histogram = materialize(histogram(contracts_with_age, group_cols, "age"))

    age, frequency = col("age"), col("frequency")
    counts = age_histogram.groupBy(*group_cols).agg(
        total(frequency).alias("entry_count"),
        total(when(age.isNull(), frequency)).alias("untraded_count"),
        total(when(age > HOUR_SECONDS, frequency)).alias("over_hour_count"),
        total(when(age > DAY_SECONDS, frequency)).alias("over_day_count"),
    )
    candidates = find_median_candidates(
        age_histogram, group_cols, "age", widths=(HOUR_SECONDS, 1)
    )
    return counts.join(
        candidates.groupBy(*group_cols).agg(median("age").alias("median_age")),
        group_cols,
        "left",
    )
