"""A contract screen in plain SQL, written with the registered metric functions."""

from pyspark.sql import DataFrame, SparkSession

from chainwright.functions.sql import register_metric_functions
from chainwright.settings import RISK_FREE_RATE
from chainwright.sources.tables import read_quotes

LIQUID_NEAR_THE_MONEY = """
WITH measured AS (
    SELECT *,
           moneyness(strike, spot_price) AS moneyness,
           bid_ask_spread_pct(bid, ask) AS bid_ask_spread_pct,
           days_to_expiration(expiration, fetch_date(fetch_timestamp)) AS dte
    FROM {quotes}
),
solved AS (
    SELECT contract_symbol, ticker, fetch_timestamp, dte, moneyness, bid_ask_spread_pct,
           implied_volatility(option_type, spot_price, strike, dte, {rate}, (bid + ask) / 2)
               AS implied_volatility
    FROM measured
    WHERE moneyness BETWEEN 0.95 AND 1.05
      AND bid_ask_spread_pct BETWEEN 0 AND 0.10
      AND dte BETWEEN 7 AND 60
)
SELECT * FROM solved WHERE implied_volatility IS NOT NULL
"""


def sql_contract_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select near-the-money contracts with tight spreads from the raw table using Spark SQL.

    The query uses the registered metric functions, which match the enrichment output exactly, and
    serves as a template for other screens.
    """
    return screen_contracts(read_quotes(spark, data_dir))


def screen_contracts(raw_quotes: DataFrame, rate: float = RISK_FREE_RATE) -> DataFrame:
    """Return near-the-money contracts with a tight spread, an implied volatility and 7-60 DTE."""
    register_metric_functions(raw_quotes.sparkSession)
    return raw_quotes.sparkSession.sql(
        LIQUID_NEAR_THE_MONEY, quotes=raw_quotes, rate=float(rate)
    )
