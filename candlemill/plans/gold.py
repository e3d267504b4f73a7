"""The gold layer for dashboards: daily facts with ticker and calendar dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, trunc

from candlemill.functions.clock import date_literal
from candlemill.operators.feed import with_mapped_sector
from candlemill.operators.keys import broadcast_if_small
from candlemill.operators.marts import from_staging, to_staging
from candlemill.operators.ordering import number_rows
from candlemill.operators.quality import filter_usable_bars
from candlemill.plans.serving import STAGING_VIEW
from candlemill.schemas import LONG, STRING, schema
from candlemill.settings import QualityLimits
from candlemill.sources.catalog import publish_table, register_folder
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import KeyedTable

_TICKER_DIM_SCHEMA = schema(ticker_key=LONG, ticker=STRING, sector=STRING)
_MEASURES = (
    "close_price",
    "volume",
    "log_return",
    "sma_20",
    "sma_50",
    "rsi_14",
    "volatility_30d",
)


@dataclass(frozen=True)
class GoldLayer:
    """A star schema of three catalog tables, each stored at ``<root>/<table name>``."""

    spark: SparkSession
    root: str
    tickers: str = "gold_tickers"
    calendar: str = "gold_calendar"
    facts: str = "gold_daily_facts"

    def load(
        self,
        sector_map: DataFrame,
        trading_days: DataFrame,
        limits: QualityLimits,
        view: str = STAGING_VIEW,
    ) -> None:
        """Overwrite the fact table with the staging view's usable rows and refresh the dimensions.

        Surrogate keys are permanent, even while a ticker has no facts. New tickers get the next
        keys in ticker order. The load is idempotent, including after an interrupted run.
        """
        usable_rows = to_staging(
            filter_usable_bars(from_staging(self.spark.table(view)), limits)
        )
        ticker_dim = self._load_tickers(
            usable_rows.select("ticker").distinct(), sector_map
        )
        self._publish(_build_date_dimension(trading_days, limits), self.calendar)
        facts = usable_rows.join(
            broadcast_if_small(ticker_dim.select("ticker", "ticker_key")), "ticker"
        )
        self._publish(facts.select("ticker_key", "trade_date", *_MEASURES), self.facts)

    def read(self) -> DataFrame:
        """Return the fact table joined to the ticker and calendar dimensions."""
        ticker_dim = self.spark.table(self.tickers)
        date_dim = self.spark.table(self.calendar)
        facts = self.spark.table(self.facts)
        with_tickers = facts.join(broadcast_if_small(ticker_dim), "ticker_key")
        joined = with_tickers.join(broadcast(date_dim), "trade_date")
        return joined.select(*_TICKER_DIM_SCHEMA.names, *date_dim.columns, *_MEASURES)

    def _load_tickers(
        self, source_tickers: DataFrame, sector_map: DataFrame
    ) -> DataFrame:
        table = KeyedTable(
            self.spark,
            f"{self.root}/{self.tickers}",
            _TICKER_DIM_SCHEMA,
            key=("ticker",),
        )
        existing = table.create_if_absent().read().drop("sector")
        max_key = existing.agg(F.max("ticker_key")).first()[0] or 0
        new_tickers = materialize(source_tickers.join(existing, "ticker", "left_anti"))
        numbered = number_rows(
            new_tickers.withColumn("all", lit(0)), ["all"], ["ticker"]
        )
        inserts = numbered.select(
            (col("position") + max_key).alias("ticker_key"), "ticker"
        )
        table.upsert(with_mapped_sector(existing.unionByName(inserts), sector_map))
        register_folder(table, self.tickers)
        return table.read()

    def _publish(self, df: DataFrame, table_name: str) -> None:
        publish_table(df, table_name, f"{self.root}/{table_name}")


def _build_date_dimension(trading_days: DataFrame, limits: QualityLimits) -> DataFrame:
    """Build one row per calendar day in the valid date range, flagging trading days."""
    date_range = sequence(date_literal(limits.min_date), date_literal(limits.run_date))
    days = trading_days.sparkSession.range(1).select(
        explode(date_range).alias("trade_date")
    )
    trading_flags = trading_days.select(
        "trade_date", lit(True).alias("is_trading_day")
    ).distinct()
    with_month = days.withColumn("month_start", trunc("trade_date", "month"))
    return with_month.join(trading_flags, "trade_date", "left").fillna(
        False, "is_trading_day"
    )
