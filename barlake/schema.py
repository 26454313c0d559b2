"""Fixed schemas of the bar data model.

Staged files hold eight columns in a fixed order with zone-less microsecond timestamps; the
bar table holds the same names with exact decimal prices and integer volume.
"""

from pyspark.sql import types as T

# The eight columns of a staged bar file, in file order.
FILE_COLUMNS = [
    "TICKER",
    "OHLC_DATE",
    "OPEN_PRICE",
    "HIGH_PRICE",
    "LOW_PRICE",
    "CLOSE_PRICE",
    "TRADING_VOLUME",
    "OHLC_TIMESTAMP",
]

PRICE_COLUMNS = ["OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "CLOSE_PRICE"]
NUMERIC_COLUMNS = PRICE_COLUMNS + ["TRADING_VOLUME"]

# Columns a staged file must carry to be loadable at all; OHLC_TIMESTAMP is optional.
REQUIRED_FILE_COLUMNS = FILE_COLUMNS[:7]

BAR_FILE_SCHEMA = T.StructType(
    [
        T.StructField("TICKER", T.StringType()),
        T.StructField("OHLC_DATE", T.TimestampNTZType()),
        T.StructField("OPEN_PRICE", T.DoubleType()),
        T.StructField("HIGH_PRICE", T.DoubleType()),
        T.StructField("LOW_PRICE", T.DoubleType()),
        T.StructField("CLOSE_PRICE", T.DoubleType()),
        T.StructField("TRADING_VOLUME", T.DoubleType()),
        T.StructField("OHLC_TIMESTAMP", T.TimestampNTZType()),
    ]
)

PRICE_TYPE = T.DecimalType(12, 4)

BAR_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("TICKER", T.StringType()),
        T.StructField("OHLC_DATE", T.TimestampNTZType()),
        T.StructField("OPEN_PRICE", PRICE_TYPE),
        T.StructField("HIGH_PRICE", PRICE_TYPE),
        T.StructField("LOW_PRICE", PRICE_TYPE),
        T.StructField("CLOSE_PRICE", PRICE_TYPE),
        T.StructField("TRADING_VOLUME", T.LongType()),
        T.StructField("OHLC_TIMESTAMP", T.TimestampNTZType()),
    ]
)

# Longest ticker the bar table accepts.
MAX_TICKER_LENGTH = 10

# Target table names used by the load ledger.
BAR_TABLE = "DAILY_BARS"
LOADTEST_TABLE = "DAILY_BARS_LOADTEST"

# Load statuses as the loader reports them.
LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"
LOADED_STATUSES = [LOADED, PARTIALLY_LOADED]

# Check statuses.
PASSED = "PASSED"
WARNING = "WARNING"
PARTIAL = "PARTIAL"
FAILED = "FAILED"

# Payload labels.
OK = "OK"
NO_DATA = "NO_DATA"
ERROR = "ERROR"

LOAD_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_parsed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("errors_seen", T.LongType()),
        T.StructField("first_error", T.StringType()),
        T.StructField("first_error_line", T.LongType()),
    ]
)

EXCHANGE_ZONE = "America/New_York"
