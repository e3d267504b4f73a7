"""Schema definitions for the input tables and stored layers.

Every read uses an explicit schema. Inference would require a scan of the file footers, fail on an
empty directory and parse an all-digit ticker in a partition path as a number.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BAR_KEY = ("ticker", "date")
PRICES = schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE)
FEED_NUMBERS = schema(PRICES, adj_close=DOUBLE, volume=LONG)

FEED_BARS = schema(
    schema(symbol=STRING, date=TIMESTAMP_NTZ), FEED_NUMBERS, bar=FEED_NUMBERS
)
FEED_LINES = schema(file_name=STRING, line_no=LONG, line_text=STRING)
FETCH_ERRORS = schema(symbol=STRING, failed_at=TIMESTAMP_NTZ, message=STRING)
SYMBOL_UNIVERSE = schema(symbol=STRING)
SECTOR_MAP = schema(ticker=STRING, sector=STRING)
CORPORATE_ACTIONS = schema(
    action_id=LONG, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE, note=STRING
)
TICKER_RENAMES = schema(old_ticker=STRING, new_ticker=STRING, effective_date=DATE)
TRADING_DAYS = schema(trade_date=DATE)

RAW_BARS = schema(
    schema(date=TIMESTAMP_NTZ), PRICES, volume=LONG, ticker=STRING, sector=STRING
)
UPDATE_METADATA = schema(update_id=LONG, received_at=TIMESTAMP_NTZ)
BAR_UPDATES = schema(UPDATE_METADATA, RAW_BARS)

BARS = schema(schema(ticker=STRING, date=DATE), PRICES, volume=LONG, sector=STRING)
BRONZE = schema(BARS, _ingested_at=TIMESTAMP, _source=STRING)
# Bronze schema used by the update jobs. The extra columns are null for rows from a full load.
UPDATED_BRONZE = schema(BRONZE, UPDATE_METADATA, action=STRING)
INDICATORS = schema(
    log_return=DOUBLE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    bb_upper=DOUBLE,
    bb_lower=DOUBLE,
    bb_width=DOUBLE,
    rsi_14=DOUBLE,
    volatility_30d=DOUBLE,
)
SILVER = schema(BRONZE, INDICATORS)
