"""Standard option symbols: root, expiry as yyMMdd, C or P, and the strike in thousandths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    day,
    floor,
    left,
    length,
    lpad,
    month,
    substring,
    when,
    year,
)

SYMBOL_PATTERN = r"^[A-Z0-9]{1,6}\d{6}[CP]\d{8}\z"
DATE_DIGITS = 6
STRIKE_DIGITS = 8
TERMS_LENGTH = DATE_DIGITS + 1 + STRIKE_DIGITS


def build_symbol_checks() -> dict[str, Column]:
    """Build a check for each part of ``contract_symbol`` that it matches the row's columns.

    Parts are extracted from the right, so the checks are only meaningful for a well-formed symbol.
    """
    symbol = col("contract_symbol")
    parts = {
        "root": left(symbol, length(symbol) - TERMS_LENGTH),
        "expiration": substring(symbol, -TERMS_LENGTH, DATE_DIGITS),
        "type": substring(symbol, -STRIKE_DIGITS - 1, 1),
        "strike": substring(symbol, -STRIKE_DIGITS, STRIKE_DIGITS),
    }
    return {
        name: parts[name].eqNullSafe(expected)
        for name, expected in _parts_from_columns().items()
    }


def standard_symbol() -> Column:
    """Build the symbol from ticker, expiry, type and strike; null if any is missing or invalid."""
    return concat(*_parts_from_columns().values())


def _parts_from_columns() -> dict[str, Column]:
    expiry = col("expiry")
    option_type = col("option_type")
    yymmdd = year(expiry) % 100 * 10_000 + month(expiry) * 100 + day(expiry)
    strike_thousandths = floor(col("strike") * 1000 + 0.5)
    strike_str = strike_thousandths.cast("string")
    return {
        "root": col("ticker"),
        "expiration": lpad(yymmdd.cast("string"), DATE_DIGITS, "0"),
        "type": when(option_type == "call", "C").when(option_type == "put", "P"),
        "strike": when(strike_thousandths >= 10**STRIKE_DIGITS, strike_str).otherwise(
            lpad(strike_str, STRIKE_DIGITS, "0")
        ),
    }
