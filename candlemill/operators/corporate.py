"""Corporate actions: splits, dividends, ticker renames and sector changes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    log,
    max_by,
    product,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.functions.numeric import log_ratio
from candlemill.functions.series import (
    bar_number,
    log_return,
    run_number,
    repartition_by_ticker,
    ticker_window,
)
from candlemill.operators.graphs import resolve_paths
from candlemill.operators.keys import deduplicate_by_max, deduplicate_by_min
from candlemill.schemas import BAR_KEY
from candlemill.settings import UNKNOWN_SECTOR
from candlemill.sources.scratch import materialize


def get_effective_actions(actions: DataFrame) -> DataFrame:
    """Return each split or dividend's latest amendment if it has an ex-date and positive amount."""
    return (
        actions.filter(col("kind").isin("split", "dividend") & isnotnull("ex_date"))
        .groupBy("ticker", "ex_date", "kind")
        .agg(max_by("amount", "action_id").alias("amount"))
        .filter(col("amount") > 0)
    )


def _build_timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Union closes and actions. ``kind`` is null for bars and ``close`` is null for actions."""
    events = repartition_by_ticker(
        actions.withColumnRenamed("ex_date", "date"), like=bars
    )
    return bars.select(*BAR_KEY, "close").unionByName(events, allowMissingColumns=True)


def _timeline_window() -> WindowSpec:
    """Return a per-ticker window ordered by date, with actions before the same day's bar."""
    return ticker_window().orderBy("date", asc_nulls_last("kind"))


def _count_prior_bars() -> Column:
    """Count the bars preceding each timeline row."""
    return count("close").over(
        _timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def adjust_for_corporate_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each close for subsequent splits and dividends.

    A dividend's factor is ``1 - amount / previous close`` and is ignored unless positive.
    Actions are unioned and sorted with the bars, which avoids a range join.
    """
    reverse_window = ticker_window().orderBy(desc("date"), desc_nulls_first("kind"))
    previous_close = last("close", ignorenulls=True).over(_timeline_window())
    kind, amount = col("kind"), col("amount")
    step = when(kind == "split", 1 / amount).otherwise(
        1 - try_divide(amount, previous_close)
    )
    valid_step = when(col("step") > 0, col("step")).otherwise(1.0)
    return (
        _build_timeline(bars, get_effective_actions(actions))
        .withColumn("step", step)
        .withColumn("factor", product(valid_step).over(reverse_window))
        .filter(kind.isNull())
        .select(*BAR_KEY, "close", "factor")
        .withColumn("adjusted_close", col("close") * col("factor"))
    )


def check_splits_against_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare each announced split ratio with the price ratio observed across its ex-date.

    ``shows_in_prices`` is true if the observed ratio is closer to the announced ratio than to 1 on
    a log scale. Adjusting for a split that fails this check would introduce a false price jump.
    Splits between the same two bars share an observed ratio, which is compared with the product of
    their ratios. ``observed_ratio`` and ``shows_in_prices`` are null unless the split has bars on
    both sides.
    """
    splits = get_effective_actions(actions).filter(col("kind") == "split")
    # Each partition holds the splits since the previous bar and the bar that follows them.
    gap_window = Window.partitionBy("ticker", "bars_before")
    previous_close = last("close", ignorenulls=True).over(_timeline_window())
    observed = col("close_before") / F.max("close").over(gap_window)
    shows_in_prices = F.abs(
        log_ratio(observed, product("amount").over(gap_window))
    ) < F.abs(log(observed))
    return (
        _build_timeline(bars, splits)
        .withColumns(
            {"bars_before": _count_prior_bars(), "close_before": previous_close}
        )
        .withColumns({"observed_ratio": observed, "shows_in_prices": shows_in_prices})
        .filter(isnotnull("kind"))
        .select(*BAR_KEY, "amount", "observed_ratio", "shows_in_prices")
        .withColumnsRenamed({"date": "ex_date", "amount": "announced_ratio"})
    )


def event_study(bars: DataFrame, actions: DataFrame, max_offset: int = 10) -> DataFrame:
    """Compute market-adjusted returns per action kind within ``max_offset`` bars of each event.

    Offset 0 is the first bar on or after the ex-date. Each distinct ticker, ex-date and kind is an
    event, regardless of its amount, provided the ticker has bars on both sides of it.
    """
    closes = bars.select(*BAR_KEY, "close")
    returns = materialize(
        closes.withColumns({"log_return": log_return(), "bar": bar_number()})
    )
    # One row per day, so small enough to broadcast.
    market_returns = broadcast(
        returns.groupBy("date").agg(avg("log_return").alias("market"))
    )
    events = actions.select("ticker", "ex_date", "kind").dropna().distinct()
    bars_before = col("bars_before")
    offset = col("bar_offset")
    event_offsets = (
        _build_timeline(returns, events)
        .withColumns(
            {
                "bars_before": _count_prior_bars(),
                "n_bars": count("close").over(ticker_window()),
            }
        )
        .filter(isnotnull("kind") & (bars_before > 0) & (bars_before < col("n_bars")))
        .withColumn("bar_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .select("ticker", "kind", offset, (bars_before + 1 + offset).alias("bar"))
    )
    abnormal_return = col("log_return") - col("market")
    cumulative_window = Window.partitionBy("kind").orderBy(offset)
    return (
        event_offsets.join(returns.filter(isnotnull("log_return")), ["ticker", "bar"])
        .join(market_returns, "date")
        .groupBy("kind", offset)
        .agg(
            count("*").alias("n_events"),
            avg(abnormal_return).alias("mean_abnormal"),
            stddev_samp(abnormal_return).alias("stddev_abnormal"),
        )
        .withColumn(
            "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
        )
    )


def sector_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's known sectors. ``valid_to`` is exclusive."""
    known_sector_bars = bars.filter(~col("sector").isin("", UNKNOWN_SECTOR))
    periods = (
        known_sector_bars.withColumn("run", run_number("sector"))
        .groupBy("ticker", "run", "sector")
        .agg(F.min("date").alias("valid_from"), count("*").alias("n_bars"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("ticker").orderBy("valid_from")
    )
    return periods.select(
        "ticker", "valid_from", valid_to.alias("valid_to"), "sector", "n_bars"
    )


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Map each former ticker to its current ticker, using the latest rename if it has several."""
    edges = deduplicate_by_max(
        renames, ["old_ticker"], ["effective_date", "new_ticker"]
    )
    return resolve_paths(
        edges.select("old_ticker", "new_ticker").toDF("node", "target")
    ).select(
        col("node").alias("old_ticker"),
        col("end").alias("current_ticker"),
        col("hops").cast("int").alias("n_hops"),
        isnull("end").alias("cyclic"),
    )


def merge_renamed_tickers(bars: DataFrame, renames: DataFrame) -> DataFrame:
    """Merge bars into one series per current ticker and compute returns across renames.

    If several source tickers have a bar on the same day, keep the one with the fewest rename hops.
    """
    chains = resolve_rename_chains(renames).withColumnRenamed("old_ticker", "ticker")
    remapped_df = bars.join(chains, "ticker", "left").select(
        col("ticker").alias("source_ticker"),
        coalesce("current_ticker", "ticker").alias("ticker"),
        coalesce("n_hops", lit(0)).alias("n_hops"),
        "date",
        "close",
    )
    deduped_df = deduplicate_by_min(remapped_df, BAR_KEY, ["n_hops", "source_ticker"])
    return deduped_df.select(
        col("ticker").alias("current_ticker"),
        "date",
        "source_ticker",
        "close",
        log_return().alias("log_return"),
    )
