"""Closed-form quote metrics and filter predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

from chainwright.functions.numbers import positive_or_null, rounded
from chainwright.settings import VENDOR_IV_UNKNOWN, VOLUME_OI_MULTIPLE

NEAR_THE_MONEY = (0.95, 1.05)


def days_to_expiration(expiry: Column, as_of: Column) -> Column:
    """Return calendar days from ``as_of`` to expiry, or 0 if the contract has expired."""
    days = datediff(expiry, as_of)
    return when(days < 0, 0).otherwise(days)


def moneyness(strike: Column, spot: Column) -> Column:
    """Return strike divided by spot price, which makes strikes comparable across tickers."""
    return rounded(strike / positive_or_null(spot))


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the bid-ask midpoint, which avoids relying on a stale last trade price."""
    return (bid + ask) / 2


def relative_spread(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread as a fraction of the mid price; negative for a crossed quote."""
    return rounded((ask - bid) / positive_or_null(mid_price(bid, ask)))


def volume_oi_ratio(volume: Column, open_interest: Column) -> Column:
    """Return the ratio of daily volume to open interest."""
    return volume / positive_or_null(open_interest)


def put_indicator(option_type: Column) -> Column:
    """Return 1 if the type is exactly ``put``, otherwise 0, so that summing counts the puts."""
    return option_type.eqNullSafe("put").cast("int")


def is_two_sided() -> Column:
    """Check whether the quote has a positive bid and is not crossed, so its mid price is valid."""
    return (col("bid") > 0) & (col("ask") >= col("bid"))


def lacks_bid() -> Column:
    """Check whether the bid is null or non-positive."""
    return col("bid").isNull() | (col("bid") <= 0)


def is_crossed() -> Column:
    """Check whether the bid exceeds the ask, which is never a valid exchange quote."""
    return col("bid") > col("ask")


def is_near_the_money() -> Column:
    """Check whether the strike is within five percent of the spot price."""
    return col("moneyness").between(*NEAR_THE_MONEY)


def is_out_of_the_money() -> Column:
    """Check whether the option is a put below spot or a call at or above it (the liquid side)."""
    return (col("moneyness") < 1) == (col("is_put") == 1)


def has_unusual_volume(multiple: float = VOLUME_OI_MULTIPLE) -> Column:
    """Check whether volume exceeds ``multiple`` times a positive open interest."""
    open_interest = col("open_interest")
    return (open_interest > 0) & (col("volume") > multiple * open_interest)


def vendor_volatility() -> Column:
    """Return the vendor's implied volatility, mapping its "unknown" sentinel to null."""
    vendor_iv = col("yf_implied_volatility")
    return when(vendor_iv > VENDOR_IV_UNKNOWN, vendor_iv)
