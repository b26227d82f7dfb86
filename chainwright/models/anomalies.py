"""Anomaly scoring for feed errors that pass rule-based validation.

A strike ten times too large, a call mislabelled as a put or an implausible ask each violate one of
a few relationships between the columns of a valid quote, and a wrong spot price shifts an entire
pull. The baseline range of each relationship is estimated per ticker from quantiles, which are
robust to the errors themselves, and a quote's score measures its deviation from that range. Stale
quotes can only be detected over time, as they stay unchanged while the underlying moves.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from chainwright.functions.black_scholes import Option
from chainwright.functions.metrics import is_two_sided, moneyness, vendor_volatility
from chainwright.functions.numbers import finite_or_null, positive_or_null
from chainwright.operators.columns import with_costly_columns
from chainwright.operators.runs import summarize_runs
from chainwright.schemas import RAW_PULL_KEY
from chainwright.session import SMALL_SPLIT_SETTINGS, lent_settings
from chainwright.settings import DAYS_PER_YEAR
from chainwright.sources.quotes import history
from chainwright.sources.workspace import (
    materialize,
    new_temp_path,
    replace_table,
    staged,
)

QUOTE_SIGNALS = ("spread", "strike_to_spot", "time_value", "vendor_price")
SIGNALS = (*QUOTE_SIGNALS, "spot_error")

# Join keys for quotes that share a spot error and a staleness score, respectively.
SPOT_KEY = (*RAW_PULL_KEY, "spot_price")
REPEAT_KEY = ("contract_symbol", "fetched_at", "bid", "ask")

# Target number of quotes per scoring partition. The partition count grows with the history.
QUOTES_PER_SHARE = 1_000_000

# This prefix of a standard contract symbol covers its root and approximate expiration.
SYMBOL_PREFIX_LENGTH = 10

# Tolerances so that a cent on a cheap option, or half a volatility point, does not trigger an alert.
TICK_SIZE = 0.01
CHEAP_PRICE = 0.25
VENDOR_TOLERANCE = 0.002

# Minimum absolute delta for an option to be informative about the spot price.
MIN_INFORMATIVE_DELTA = 0.3

# The baseline range, and its half-width in standard deviations of a normal distribution.
QUANTILES = (0.05, 0.5, 0.95)
QUANTILE_Z_SCORE = 1.645
QUANTILE_ACCURACY = 1_000
MIN_DEVIATION = 1e-3

# Weight of the market-wide prior in a ticker's baseline, as an equivalent number of its own quotes.
MARKET_WEIGHT = 200

ALERT_SCORE = 5.0


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how anomalous each quote is for its ticker, beyond rule-based validation.

    Returns one row per raw quote, with the score in standard deviations and the signal that
    produced it. Also saves the fitted baselines.
    """
    output_dir = output_dir or new_temp_path(spark, "model")
    priced_quotes = price_quotes(history(spark, data_dir))
    with lent_settings(spark, SMALL_SPLIT_SETTINGS), staged(
        priced_quotes
    ) as priced_quotes:
        parallelism = max(
            spark.sparkContext.defaultParallelism,
            priced_quotes.count() / QUOTES_PER_SHARE,
        )
        num_partitions = math.ceil(parallelism)
        signals = with_quote_signals(priced_quotes).withColumn(
            "share", _share(num_partitions)
        )
        stale_quotes = score_stale_repeats(signals)
        with staged(estimate_spot_errors(signals)) as errors, staged(
            stale_quotes
        ) as stale_quotes:
            baselines = replace_table(
                fit_baselines(signals, errors), f"{output_dir}/anomaly_norms"
            )
            return materialize(
                score_signals(signals, errors, stale_quotes, baselines, num_partitions)
            )


def price_quotes(quotes: DataFrame) -> DataFrame:
    """Return each enriched quote's terms, ``delta`` and ``miss`` (mid minus vendor-implied price).

    Only these two derived columns are worth materializing, as the signals are cheap to recompute
    from them.
    """
    option = Option.of_row()
    residual = when(is_two_sided(), col("mid_price")) - option.price(
        vendor_volatility()
    )
    delta = option.greeks(coalesce(vendor_volatility(), "implied_volatility"))["delta"]
    quote_cols = (*SPOT_KEY, *REPEAT_KEY, "option_type", "strike", "dte")
    return quotes.select(
        *quote_cols,
        finite_or_null(residual).alias("miss"),
        finite_or_null(delta).alias("delta"),
    )


def with_quote_signals(priced_quotes: DataFrame) -> DataFrame:
    """Add the row-level signal columns, which are null where an input is missing."""
    option = Option.of_row()
    bid = when(is_two_sided(), col("bid"))
    mid = (bid + col("ask")) / 2
    spread = col("ask") - bid
    # Time values and their errors scale with the spot price and the square root of time to expiry.
    scale = positive_or_null(option.spot) * sqrt(
        greatest(option.dte, lit(1)) / DAYS_PER_YEAR
    )
    signal_exprs = {
        "spread": spread / (bid + CHEAP_PRICE),
        "strike_to_spot": log(moneyness(option.strike, option.spot)),
        "time_value": option.time_value(mid) / scale,
        "vendor_price": col("miss")
        / (spread / 2 + VENDOR_TOLERANCE * scale + TICK_SIZE),
    }
    return priced_quotes.withColumns(
        {name: finite_or_null(value) for name, value in signal_exprs.items()}
    )


def estimate_spot_errors(signals: DataFrame) -> DataFrame:
    """Estimate the median relative spot error implied by option prices, per pull and spot price.

    Each row also has its ``quote_count`` and, in ``shares``, the ids of those quotes' partitions.
    """
    error = try_divide(col("miss") / col("delta"), positive_or_null(col("spot_price")))
    informative_error = when(F.abs("delta") >= MIN_INFORMATIVE_DELTA, error)
    return (
        signals.dropna(subset=SPOT_KEY)
        .groupBy(*SPOT_KEY)
        .agg(
            percentile_approx(informative_error, 0.5, QUANTILE_ACCURACY).alias(
                "spot_error"
            ),
            F.count("*").alias("quote_count"),
            collect_set("share").alias("shares"),
        )
    )


def score_stale_repeats(signals: DataFrame) -> DataFrame:
    """Return quotes that repeat a contract's previous bid and ask, with their run's ``frozen`` score.

    Each repeat, and each tick of price change implied by the underlying's move, makes a live quote
    about e times less likely. The score is the z-score of an equally unlikely normal variable.
    """
    quote = F.max(struct("bid", "ask", "spot_price", "delta")).alias("quote")
    two_sided = signals.dropna(subset=["contract_symbol", "fetched_at", "spread"])
    deduped_quotes = (
        two_sided.groupBy("contract_symbol", "fetched_at")
        .agg(quote)
        .select("*", "quote.*")
    )
    spot = positive_or_null(col("spot_price"))
    expected_ticks = coalesce(
        (F.max(spot) - F.min(spot)) * F.min(F.abs("delta")) / TICK_SIZE, lit(0)
    )
    runs = summarize_runs(
        deduped_quotes.drop("quote"),
        "contract_symbol",
        ["fetched_at"],
        ["bid", "ask"],
        finite_or_null(sqrt(2 * (F.count("*") - 1 + expected_ticks))).alias("frozen"),
        collect_list("fetched_at").alias("times"),
        repeats_only=True,
    )
    stale_quotes = runs.withColumn("fetched_at", explode("times")).filter(
        "fetched_at > first_at"
    )
    return stale_quotes.select(*REPEAT_KEY, "frozen")


def fit_baselines(signals: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute each signal's ``QUANTILES`` per ticker, plus a market-wide row with a null ticker.

    Spot errors are weighted by their quote count.
    """
    per_quote_errors = _repeated(errors, col("quote_count")).select(
        "ticker", "spot_error"
    )
    quote_signals = signals.select(
        "ticker", *QUOTE_SIGNALS, lit(True).alias("is_quote")
    )
    quantile_aggs = (
        percentile_approx(name, QUANTILES, QUANTILE_ACCURACY).alias(name)
        for name in SIGNALS
    )
    return (
        quote_signals.unionByName(per_quote_errors, allowMissingColumns=True)
        .filter(col("ticker").isNotNull())
        .rollup("ticker")
        .agg(
            F.count("is_quote").alias("quote_count"),
            struct(*quantile_aggs).alias("norms"),
        )
    )


def score_signals(
    signals: DataFrame,
    errors: DataFrame,
    stale_quotes: DataFrame,
    baselines: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return each quote's largest deviation as ``anomaly_score``, with the signal that produced it.

    Quotes are shuffled once, carrying only their largest row-level deviation. Spot errors and stale
    quotes are co-partitioned with them, so neither join needs another shuffle.
    """

    def copartition(df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select("share", *columns).repartitionById(num_partitions, "share")

    standardized = _standardize_signals(signals, baselines, *QUOTE_SIGNALS)
    quote_score = greatest(*QUOTE_SIGNALS)
    signal_idx = array_position(array(*QUOTE_SIGNALS), quote_score).cast("int")
    quotes = copartition(
        standardized,
        *SPOT_KEY,
        *REPEAT_KEY,
        quote_score.alias("own"),
        signal_idx.alias("own_signal"),
    )
    errors = _standardize_signals(errors, baselines, "spot_error").withColumn(
        "share", explode("shares")
    )
    errors = copartition(errors, *SPOT_KEY, "spot_error")
    stale_quotes = copartition(
        stale_quotes.withColumn("share", _share(num_partitions)), *REPEAT_KEY, "frozen"
    )

    quote_signal_name = element_at(lit(list(QUOTE_SIGNALS)), col("own_signal"))
    signal_names = {
        "own": quote_signal_name,
        "spot_error": "spot_error",
        "frozen": "frozen",
    }
    score = greatest(*signal_names, lit(0.0))
    signal = coalesce(
        *(when(col(column) == score, name) for column, name in signal_names.items())
    )
    return (
        quotes.join(errors.hint("shuffle_hash"), ["share", *SPOT_KEY], "left")
        .join(stale_quotes.hint("shuffle_hash"), ["share", *REPEAT_KEY], "left")
        .select(
            "contract_symbol",
            *RAW_PULL_KEY,
            score.alias("anomaly_score"),
            signal.alias("signal"),
            (score > ALERT_SCORE).alias("is_anomaly"),
        )
    )


def _share(num_partitions: int) -> Column:
    """Return a quote's partition id, colocating adjacent contracts in a chain for better compression."""
    symbol_prefix = substring("contract_symbol", 1, SYMBOL_PREFIX_LENGTH)
    return pmod(F.hash("fetched_at", symbol_prefix), lit(num_partitions))


def _repeated(df: DataFrame, count: Column) -> DataFrame:
    """Replicate each row ``count`` times, using two explodes of sqrt(count) to keep arrays small."""
    step = ceil(sqrt(count))
    chunks = df.withColumn("_start", explode(sequence(lit(1), count, step)))
    copy_ids = sequence("_start", least(col("_start") + step - 1, count))
    return chunks.withColumn("_copy", explode(copy_ids)).drop("_start", "_copy")


def _standardize_signals(
    df: DataFrame, baselines: DataFrame, *signal_names: str
) -> DataFrame:
    """Replace the given signals with their deviations from the ticker's baseline.

    Ticker quantiles are shrunk towards the market's, with less shrinkage as the quote count grows.
    """
    ticker_weight = col("quote_count") / (col("quote_count") + MARKET_WEIGHT)

    def shrink_quantiles(name: str) -> Column:
        pairs = (
            (col("norms")[name][i], col("market")[name][i])
            for i in range(len(QUANTILES))
        )
        shrunk = (
            coalesce(prior + ticker_weight * (observed - prior), prior)
            for observed, prior in pairs
        )
        return array(*shrunk).alias(name)

    def standardize(name: str) -> Column:
        return _deviation(
            col(name), *(col("ranges")[name][i] for i in range(len(QUANTILES)))
        )

    market_baseline = baselines.filter(col("ticker").isNull()).select("norms").scalar()
    ranges = baselines.withColumn("market", market_baseline).select(
        "ticker", struct(*map(shrink_quantiles, SIGNALS)).alias("ranges")
    )
    with_ranges = df.join(broadcast(ranges), "ticker", "left")
    with_ranges = with_ranges.withColumn("ranges", coalesce("ranges", market_baseline))
    return with_costly_columns(
        with_ranges, {name: standardize(name) for name in signal_names}
    )


def _deviation(value: Column, low: Column, median: Column, high: Column) -> Column:
    """Return the distance from the median in standard deviations, estimated separately per side."""
    half_width = when(value < median, median - low).otherwise(high - median)
    return F.abs(value - median) / greatest(
        half_width / QUANTILE_Z_SCORE, lit(MIN_DEVIATION)
    )
