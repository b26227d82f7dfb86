"""Validation of the enrichment step's assumed rate and implied volatility against market data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, struct, when

from chainwright.functions.metrics import is_near_the_money, is_two_sided
from chainwright.functions.numbers import finite_or_null
from chainwright.operators.median import histogram, lower_median, find_median_candidates
from chainwright.schemas import SMILE_KEY
from chainwright.settings import BASIS_POINTS, DAYS_PER_YEAR, RISK_FREE_RATE
from chainwright.sources.feed import daily_closes
from chainwright.sources.quotes import closes, standard_quotes
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize, staged

# At shorter maturities, interest on the strike is negligible relative to the bid-ask spread.
MIN_CARRY_DAYS = 30

# Flag a ticker and day when the implied rate differs from the configured rate by more than this.
RATE_TOLERANCE_BP = 100


def implied_carry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ticker's daily financing rate from put-call parity.

    Enrichment assumes a constant rate; this detects when the market deviates from it. Returns one
    row per ticker and day, with rates in basis points.
    """
    return compare_carry_rates(standard_quotes(spark, data_dir))


def expected_move_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each closing straddle's expected move with the realized move at expiry.

    This backtests implied volatility. Returns one row per ticker, day and expiry that has a
    straddle: a call and a put whose closing quotes share the same pull and spot price. Legs quoted
    at different times would include the intervening stock move in the price.
    """
    stock_closes = daily_closes(read_table(spark, data_dir, "spot_ticks"))
    return compute_straddle_payoffs(closes(spark, data_dir), stock_closes)


def get_near_the_money_pairs(quotes: DataFrame) -> DataFrame:
    """Return two-sided ``call`` and ``put`` mid prices per smile and near-the-money strike."""
    return (
        quotes.filter(is_two_sided() & is_near_the_money() & (col("dte") > 0))
        .groupBy(*SMILE_KEY, "trade_date", "dte", "spot_price", "strike")
        .agg(*(_mid_price_for_side(side) for side in ("call", "put")))
        .dropna(subset=["call", "put"])
    )


def compare_carry_rates(quotes: DataFrame, rate: float = RISK_FREE_RATE) -> DataFrame:
    """Compare ``rate`` with the lower median of the parity-implied rates per ticker and day.

    A gap across all tickers means ``rate`` is out of date. A gap for a single ticker indicates
    dividends or a borrow fee, which bias its call and put volatilities in opposite directions.
    """
    keys = ["ticker", "trade_date"]
    discount = (col("spot_price") - col("call") + col("put")) / col("strike")
    carry_rate = -log(discount) / (col("dte") / DAYS_PER_YEAR)
    pairs = (
        get_near_the_money_pairs(quotes.filter(col("dte") >= MIN_CARRY_DAYS))
        .filter(finite_or_null(discount) > 0)
        .withColumn("rate_bp", floor(carry_rate * BASIS_POINTS + 0.5).cast("int"))
    )
    with staged(histogram(pairs, keys, "rate_bp")) as bins:
        groups = find_median_candidates(
            bins, keys, "rate_bp", widths=[BASIS_POINTS]
        ).groupBy(*keys)
        medians = groups.agg(lower_median("rate_bp").alias("carry_rate_bp"))
        counts = bins.groupBy(*keys).agg(F.sum("frequency").alias("pair_count"))
        daily_rates = materialize(counts.join(medians, keys))
    gap_bp = col("carry_rate_bp") - round(rate * BASIS_POINTS)
    return daily_rates.withColumns(
        {"gap_bp": gap_bp, "is_off": F.abs(gap_bp) > RATE_TOLERANCE_BP}
    )


def compute_straddle_payoffs(
    closing_quotes: DataFrame, stock_closes: DataFrame
) -> DataFrame:
    """Compute the cost and payoff of the straddle nearest spot per ticker, day and expiry.

    Both are fractions of the spot price. The payoff is null unless the stock traded on the expiry
    date.
    """
    spot = col("spot_price")
    strike = col("strike")
    cost = ((col("call") + col("put")) / spot).alias("expected_move")
    straddle = struct(F.abs(strike - spot).alias("distance"), strike, spot, cost)
    settlements = stock_closes.withColumnRenamed("trade_date", "expiry")
    return (
        get_near_the_money_pairs(closing_quotes)
        .groupBy("ticker", "trade_date", "expiry")
        .agg(F.min(straddle).alias("straddle"))
        .select("*", "straddle.*")
        .join(settlements, ["ticker", "expiry"], "left")
        .withColumn("realized_move", F.abs(col("close") - strike) / spot)
        .select(
            "ticker", "trade_date", "expiry", strike, "expected_move", "realized_move"
        )
    )


def _mid_price_for_side(side: str) -> Column:
    return F.max(when(col("option_type") == side, col("mid_price"))).alias(side)
