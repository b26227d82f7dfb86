"""Data quality checks, declared once and evaluated in a single aggregation at any grain."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from chainwright.functions.metrics import has_unusual_volume, is_crossed, lacks_bid
from chainwright.settings import IV_NULL_TOLERANCE, VOLUME_OI_MULTIPLE

# A failed ERROR check marks the data as DEGRADED; a failed WARN check is informational only.
ERROR, WARN = "ERROR", "WARN"
SUCCESS, DEGRADED = "SUCCESS", "DEGRADED"


@dataclass(frozen=True)
class Check:
    """A rule that flags rows and passes if the flagged fraction is at most ``tolerance``."""

    name: str
    severity: str
    description: str
    flags: Callable[[], Column]
    sample_columns: tuple[str, ...]
    tolerance: float = 0.0


@dataclass(frozen=True)
class CheckSuite:
    """Checks in reporting order. Pass/fail results are expressions over the output of ``count``."""

    checks: tuple[Check, ...]

    def __iter__(self) -> Iterator[Check]:
        return iter(self.checks)

    @property
    def names(self) -> list[str]:
        """The names of the checks."""
        return [check.name for check in self]

    def count(
        self, quotes: DataFrame, *keys: Column | str, **extra_aggs: Column
    ) -> DataFrame:
        """Compute ``row_count``, a failure count named for each check, and ``extra_aggs`` by key."""
        failure_counts = {check.name: count_if(check.flags()) for check in self}
        aggregates = {"row_count": F.count("*"), **failure_counts, **extra_aggs}
        return quotes.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def results(self, counts: DataFrame) -> DataFrame:
        """Unpivot each row of counts to one row per check, with its failure rate and pass flag."""
        results = [
            struct(
                lit(check_no).alias("check_no"),
                lit(check.name).alias("check_name"),
                lit(check.description).alias("description"),
                lit(check.severity).alias("severity"),
                col(check.name).alias("failed_count"),
                col("row_count").alias("total_count"),
                _failure_rate(check).alias("failure_rate"),
                _passed(check).alias("passed"),
            )
            for check_no, check in enumerate(self, start=1)
        ]
        return counts.select("*", inline(array(*results))).drop(
            "row_count", *self.names
        )

    def failed(self, severity: str) -> Column:
        """Return the names of the failed checks with the given severity, as an array."""
        matching_checks = (check for check in self if check.severity == severity)
        names = [when(~_passed(check), check.name) for check in matching_checks]
        return array_compact(array(*names).cast("array<string>"))

    def failed_errors(self) -> Column:
        """Return the failed ERROR checks as a comma-separated string, empty if none failed."""
        return array_join(self.failed(ERROR), ", ")

    def status(self) -> Column:
        """Return ``DEGRADED`` if any ERROR check failed, otherwise ``SUCCESS``."""
        return when(size(self.failed(ERROR)) > 0, DEGRADED).otherwise(SUCCESS)


def standard_checks(
    iv_null_tolerance: float = IV_NULL_TOLERANCE,
    volume_oi_multiple: float = VOLUME_OI_MULTIPLE,
) -> CheckSuite:
    """Build the five standard checks for an enriched table."""
    contract_columns = ("ticker", "expiration", "option_type", "strike")
    quote_columns = (*contract_columns, "bid", "ask")
    checks = (
        Check(
            "null_zero_bid",
            WARN,
            "Nobody bids for the contract, so its mid price and spread say little",
            lacks_bid,
            quote_columns,
        ),
        Check(
            "bid_ask_inversion",
            ERROR,
            "The bid is above the ask, which points to a fault in the feed",
            is_crossed,
            quote_columns,
        ),
        Check(
            "iv_null_rate",
            ERROR,
            f"No volatility fits the mid price; normal for up to {iv_null_tolerance:.0%} of quotes",
            lambda: col("implied_volatility").isNull(),
            (*quote_columns, "mid_price", "dte", "spot_price"),
            tolerance=iv_null_tolerance,
        ),
        Check(
            "volume_oi_outlier",
            WARN,
            f"The day's volume is over {volume_oi_multiple:g} times the open interest; never fails",
            partial(has_unusual_volume, volume_oi_multiple),
            (*contract_columns, "volume", "open_interest", "volume_oi_ratio_display"),
            tolerance=1.0,
        ),
        Check(
            "negative_dte",
            ERROR,
            "The days to expiration are negative, which enrichment never produces",
            lambda: col("dte") < 0,
            ("ticker", "expiration", "dte"),
        ),
    )
    return CheckSuite(checks)


def _failure_rate(check: Check) -> Column:
    return col(check.name) / greatest("row_count", lit(1))


def _passed(check: Check) -> Column:
    return _failure_rate(check) <= check.tolerance


STANDARD_CHECKS = standard_checks()
