"""Default values and market conventions shared across jobs."""

# Default tickers, paths and table names.
DEFAULT_TICKERS = ("SPY", "QQQ", "AAPL")
DEFAULT_RAW_DIR = "data/raw"
DEFAULT_OUTPUT_DIR = "data/output"
RAW_FILE_SUFFIX = "_options_raw.csv"
CHAIN_TABLE = "options_chain"
HISTORY_TABLE = "options_history"

# Spark config key for the directory from which analyses read stored tables.
TABLES_SETTING = "spark.chainwright.tables"

# Pricing: the continuously compounded annual rate, and the implied volatility above which a price
# is considered invalid.
RISK_FREE_RATE = 0.053
MAX_VOLATILITY = 5.0

# Data quality: the maximum null rate for implied volatility, and the multiple of open interest
# above which daily volume is an outlier.
IV_NULL_TOLERANCE = 0.20
VOLUME_OI_MULTIPLE = 10.0

# Conventions of listed equity options and of the enriched table.
DAYS_PER_YEAR = 365
TRADING_DAYS_PER_YEAR = 252
SHARES_PER_CONTRACT = 100
BASIS_POINTS = 10_000
METRIC_DECIMALS = 6

# The vendor reports an unknown volatility as a positive sentinel at or below this value.
VENDOR_IV_UNKNOWN = 0.001
