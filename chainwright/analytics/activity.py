"""Trading activity analytics: volume, open interest and their outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from chainwright.functions.metrics import has_unusual_volume
from chainwright.functions.numbers import finite_or_null, positive_or_null, total
from chainwright.functions.times import HOUR, period_start
from chainwright.operators.ranking import top_per_group
from chainwright.schemas import RAW_PULL_KEY
from chainwright.settings import SHARES_PER_CONTRACT
from chainwright.sources.quotes import closes, standard_quotes
from chainwright.sources.tables import read_quotes

SPOT_MONEYNESS_RANGE = (0.8, 1.2)
OUTLIERS_PER_DAY = 3


def put_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the put share of contracts, volume and open interest for each pull.

    About half of listed contracts are puts by design, so only the volume and open interest shares
    indicate sentiment.
    """
    return compute_put_shares(read_quotes(spark, data_dir))


def expiration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume and average implied volatility for strikes near the spot price.

    Returns one row per ticker and expiry. Uses closing quotes to avoid double-counting daily
    volume.
    """
    return aggregate_by_expiration(closes(spark, data_dir))


def volume_oi_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contracts per ticker and day by volume-to-open-interest ratio.

    Only contracts above the outlier threshold qualify, so a day without outliers has no rows.
    """
    return rank_volume_outliers(closes(spark, data_dir))


def unusual_activity_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether unusual volume increased open interest on the next quoted day.

    If it did, positions were opened; unchanged open interest is probably stale. Returns one row
    per outlier.
    """
    return check_outlier_open_interest(closes(spark, data_dir))


def intraday_option_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traded volume and premium for calls and puts.

    The feed only reports cumulative daily volume, so flow is the increase between pulls. Returns
    one row per ticker and UTC hour.
    """
    return compute_hourly_flow(standard_quotes(spark, data_dir))


def max_pain_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settlement price that minimizes the total payout to option holders.

    Returns one row per ticker, day and expiry. Only strikes with open interest at the close are
    considered.
    """
    return find_max_pain(closes(spark, data_dir))


def compute_put_shares(raw_quotes: DataFrame) -> DataFrame:
    """Compute put shares per raw pull. ``option_type`` must be exactly ``put`` to count as one."""
    volume = finite_or_null(col("volume"))
    open_interest = finite_or_null(col("open_interest"))

    def put_share(value: Column) -> Column:
        return _sum_for_side("put", value) / positive_or_null(F.sum(value))

    return raw_quotes.groupBy(*RAW_PULL_KEY).agg(
        count("*").alias("row_count"),
        put_share(lit(1)).alias("put_contract_fraction"),
        total(volume).alias("total_volume"),
        put_share(volume).alias("put_volume_fraction"),
        put_share(open_interest).alias("put_oi_fraction"),
    )


def aggregate_by_expiration(closing_quotes: DataFrame) -> DataFrame:
    """Aggregate closing quotes by ticker and expiry, counting each day's volume once."""
    volatility = col("implied_volatility")
    weight = when(volatility.isNotNull(), positive_or_null(col("volume")))
    return (
        closing_quotes.filter(col("moneyness").between(*SPOT_MONEYNESS_RANGE))
        .groupBy("ticker", "expiry")
        .agg(
            count_distinct("contract_symbol").alias("contract_count"),
            count_distinct("trade_date").alias("day_count"),
            total("volume").alias("total_volume"),
            avg(volatility).alias("avg_iv"),
            (F.sum(volatility * weight) / F.sum(weight)).alias("volume_weighted_iv"),
        )
    )


def rank_volume_outliers(
    closing_quotes: DataFrame, top_n: int = OUTLIERS_PER_DAY
) -> DataFrame:
    """Return the ``top_n`` closing quotes with the most unusual volume per ticker and day."""
    keys = ["ticker", "trade_date"]
    order = [desc("volume_oi_ratio"), "contract_symbol"]
    return top_per_group(
        closing_quotes.filter(has_unusual_volume()), keys, order, top_n, "place"
    ).select(
        *keys, "place", "contract_symbol", "volume", "open_interest", "volume_oi_ratio"
    )


def check_outlier_open_interest(closing_quotes: DataFrame) -> DataFrame:
    """Classify each closing quote with unusual volume by whether it opened new positions."""
    contract_window = Window.partitionBy("contract_symbol").orderBy("trade_date")
    oi_change = col("next_open_interest") - col("open_interest")
    classification = (
        when(oi_change.isNull(), "unknown")
        .when(oi_change == 0, "stale")
        .when(oi_change >= col("volume") / 2, "opened")
        .otherwise("not_opened")
    )
    return (
        closing_quotes.filter(col("open_interest") > 0)
        .select(
            "contract_symbol",
            "trade_date",
            "ticker",
            "volume",
            "open_interest",
            lead("trade_date").over(contract_window).alias("next_date"),
            lead("open_interest").over(contract_window).alias("next_open_interest"),
        )
        .filter(has_unusual_volume())
        .withColumn("verdict", classification)
    )


def compute_hourly_flow(quotes: DataFrame) -> DataFrame:
    """Aggregate volume and premium per ticker, hour and side.

    Only volume above the day's running maximum counts as new, which avoids double-counting when
    the reported value drops and recovers.
    """
    preceding_window = (
        Window.partitionBy("contract_symbol", "trade_date")
        .orderBy("fetched_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_volume = coalesce(F.max("volume").over(preceding_window), lit(0))
    traded_volume = col("traded")
    premium = traded_volume * SHARES_PER_CONTRACT * positive_or_null(col("mid_price"))
    return (
        quotes.filter(col("volume") >= 0)
        .withColumn("traded", greatest(col("volume") - prev_max_volume, lit(0)))
        .groupBy("ticker", period_start(col("fetched_at"), HOUR).alias("hour_start"))
        .agg(
            _sum_for_side("call", traded_volume).alias("call_volume"),
            _sum_for_side("put", traded_volume).alias("put_volume"),
            _sum_for_side("call", premium).alias("call_premium"),
            _sum_for_side("put", premium).alias("put_premium"),
        )
    )


def find_max_pain(closing_quotes: DataFrame) -> DataFrame:
    """Find the minimum-payout strike, using cumulative sums to avoid a self-join on strikes."""
    chain_keys = ["ticker", "trade_date", "expiry"]
    open_interest = col("open_interest")
    payout = SHARES_PER_CONTRACT * (col("call_payout") + col("put_payout"))
    min_payout_row = F.min(struct(F.round(payout, 2), "strike", payout.alias("payout")))
    return (
        closing_quotes.filter(open_interest > 0)
        .transform(
            _with_payout, "call", Window.partitionBy(*chain_keys).orderBy(asc("strike"))
        )
        .transform(
            _with_payout, "put", Window.partitionBy(*chain_keys).orderBy(desc("strike"))
        )
        .groupBy(*chain_keys)
        .agg(
            min_payout_row["strike"].alias("max_pain_strike"),
            min_payout_row["payout"].alias("payout"),
            _sum_for_side("call", open_interest).alias("call_open_interest"),
            _sum_for_side("put", open_interest).alias("put_open_interest"),
        )
    )


def _with_payout(strikes: DataFrame, side: str, into_the_money) -> DataFrame:
    """Add the side's payout: the running sum of strike gap times all preceding open interest."""
    side_oi = when(col("option_type") == side, col("open_interest"))
    preceding_oi = F.sum(side_oi).over(
        into_the_money.rowsBetween(Window.unboundedPreceding, -1)
    )
    strike_gap = F.abs(col("strike") - lag("strike").over(into_the_money))
    cumulative_window = into_the_money.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    increments = strikes.withColumn(
        "growth", coalesce(strike_gap * preceding_oi, lit(0))
    )
    return increments.withColumn(
        f"{side}_payout", F.sum("growth").over(cumulative_window)
    )


def _sum_for_side(side: str, value: Column) -> Column:
    return total(when(col("option_type") == side, value))
