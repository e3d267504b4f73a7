"""Parse end-of-day text files into typed columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnull,
    size,
    split,
    trim,
    when,
)

from candlemill.functions.text import symbol_to_ticker
from candlemill.schemas import PRICES
from candlemill.settings import EXCHANGE_SUFFIX

# Field order and the formats of dates, prices and volumes. A cast alone would also accept values
# such as 1e3 or 2024-1-2, which indicate corruption in these files.
FIELDS = ("symbol", "date", "open", "high", "low", "close", "volume")
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PRICE_PATTERN = r"(-?[0-9]+(\.[0-9]+)?)?"
VOLUME_PATTERN = r"(-?[0-9]{1,18})?"


def _matches_pattern(col_name: str, pattern: str) -> Column:
    return col(col_name).rlike(rf"\A{pattern}\z")


def parse_lines(lines: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Parse each data line into typed fields, or record its first failure in ``reject_reason``.

    Headers and blank lines are skipped. Empty numeric fields become null; ranges are not validated.
    """
    text = col("line_text")
    # Explode a one-element array so a downstream filter does not re-split the line for every field.
    split_once = explode(array(split(text, ",")))
    fields_df = (
        lines.filter((trim(text) != "") & (text != ",".join(FIELDS)))
        .withColumn("parts", split_once)
        .withColumns(
            {name: trim(get("parts", index)) for index, name in enumerate(FIELDS)}
        )
    )
    typed_cols = {
        "ticker": symbol_to_ticker("symbol", suffix),
        "date": col("date").try_cast("date"),
        **{name: col(name).try_cast("double") for name in PRICES.names},
        "volume": col("volume").try_cast("long"),
    }
    reject_reason = (
        when(size("parts") != len(FIELDS), "field_count")
        .when(col("symbol") == "", "symbol")
        .when(
            ~_matches_pattern("date", DATE_PATTERN) | typed_cols["date"].isNull(),
            "date",
        )
        .when(
            ~reduce(
                and_, (_matches_pattern(name, PRICE_PATTERN) for name in PRICES.names)
            ),
            "price",
        )
        .when(~_matches_pattern("volume", VOLUME_PATTERN), "volume")
    )
    is_valid = isnull("reject_reason")
    return fields_df.withColumn("reject_reason", reject_reason).select(
        *lines.columns,
        *(when(is_valid, value).alias(name) for name, value in typed_cols.items()),
        "reject_reason",
    )
