"""Black-Scholes prices and Greeks for European options on a non-dividend-paying stock."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, sqrt, substring, try_divide

from chainwright.functions import normal
from chainwright.settings import DAYS_PER_YEAR, RISK_FREE_RATE


@dataclass(frozen=True, eq=False)
class Option:
    """Column expressions for an option's pricing inputs, excluding volatility."""

    option_type: Column
    spot: Column
    strike: Column
    dte: Column
    rate: Column | float = RISK_FREE_RATE

    @classmethod
    def of_row(cls, rate: Column | float = RISK_FREE_RATE) -> "Option":
        """Create an option from the standard columns of an enriched table."""
        return cls(
            col("option_type"), col("spot_price"), col("strike"), col("dte"), rate
        )

    @property
    def side(self) -> Column:
        """1 for calls (type starts with c or C); -1 for any other type, priced as a put."""
        return 2.0 * substring(self.option_type, 1, 1).isin("c", "C").cast("int") - 1

    @property
    def years(self) -> Column:
        """The time to expiration in years."""
        return self.dte / DAYS_PER_YEAR

    @property
    def discount(self) -> Column:
        """The discount factor to expiration."""
        return exp(-self.rate * self.years)

    @property
    def present_strike(self) -> Column:
        """The present value of the strike."""
        return self.strike * self.discount

    @property
    def intrinsic_value(self) -> Column:
        """The signed intrinsic value against the discounted strike; negative out of the money."""
        return self.side * (self.spot - self.present_strike)

    def time_value(self, price: Column) -> Column:
        """Return the price minus any positive intrinsic value."""
        intrinsic = self.intrinsic_value
        return price - (intrinsic + F.abs(intrinsic)) / 2

    def price(self, volatility: Column) -> Column:
        """Return the Black-Scholes price at the given volatility."""
        side = self.side
        d1, d2 = self._distances(volatility)
        stock_leg = self.spot * normal.normal_cdf(side * d1)
        cash_leg = self.present_strike * normal.normal_cdf(side * d2)
        return side * stock_leg - side * cash_leg

    def greeks(self, volatility: Column) -> dict[str, Column]:
        """Return delta, gamma, vega per volatility point, theta per day and rho per rate point."""
        side, years = self.side, self.years
        sqrt_years = sqrt(years)
        d1, d2 = self._distances(volatility)
        density = normal.normal_pdf(d1)
        cash_leg = side * self.present_strike * normal.normal_cdf(side * d2)
        decay = try_divide(self.spot * density * volatility, 2 * sqrt_years)
        return {
            "delta": side * normal.normal_cdf(side * d1),
            "gamma": try_divide(density, self.spot * volatility * sqrt_years),
            "vega": self.spot * density * sqrt_years / 100,
            "theta": (-decay - self.rate * cash_leg) / DAYS_PER_YEAR,
            "rho": years * cash_leg / 100,
        }

    def _distances(self, volatility: Column) -> tuple[Column, Column]:
        std_dev = volatility * sqrt(self.years)
        drift = (self.rate + volatility * volatility / 2) * self.years
        d1 = try_divide(log(try_divide(self.spot, self.strike)) + drift, std_dev)
        return d1, d1 - std_dev
