"""A small synthetic market dataset with each kind of data quality issue, plus test row builders."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.queries.dataset import TABLES
from candlemill.schemas import BARS, FEED_NUMBERS, PRICES
from candlemill.settings import QualityLimits

LIMITS = QualityLimits(date(2024, 12, 31))
WEEKDAYS = np.busday_offset("2023-03-01", np.arange(480)).tolist()
HISTORY = WEEKDAYS[:290]
REQUESTED_FEED_SYMBOLS = [
    "ZEVQOR.AX",
    " 007.AX",
    "A/B.AX",
    "A/B.AX.AX",
    ".AX",
    "FLAT.AX",
    "C=D.AX",
]


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number)


def at(when: date, hour: int = 0) -> datetime:
    return datetime(when.year, when.month, when.day, hour)


def make_bar(ticker, when, close=10.0, volume=100, **overrides) -> dict:
    """Build a bar row whose other prices default to ``close``."""
    prices = dict.fromkeys(PRICES.names, None if close is None else float(close))
    return {
        "ticker": ticker,
        "date": when,
        **prices,
        "volume": volume,
        "sector": "Ores",
        **overrides,
    }


def update(
    update_id, received_at, ticker, when, close=10.0, volume=100, **overrides
) -> dict:
    return make_bar(
        ticker,
        when,
        close,
        volume,
        update_id=update_id,
        received_at=received_at,
        **overrides,
    )


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_price_series(spark: SparkSession, **closes) -> DataFrame:
    """Build deduplicated bars on consecutive days from a list of closing prices per ticker."""
    rows = [
        make_bar(ticker, day(n), close)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    return make_df(spark, BARS, rows)


def _make_random_walks() -> dict[str, np.ndarray]:
    noise = np.random.default_rng(7).normal(0, 0.02, (8, len(HISTORY)))
    log_returns = {
        "ZEVQOR": noise[0],
        "007": noise[1],
        # Correlation chain: adjacent series are highly correlated, but the first and last are not.
        "A/B": noise[2],
        "C=D": 0.87 * noise[2] + 0.5 * noise[3],
        "TAB\t": 0.5 * noise[2] + 0.87 * noise[3],
        # Identical series, which tie in every ranking.
        "TWIN1": 2 * noise[4],
        "TWIN2": 2 * noise[4],
        "FLAT": 0 * noise[5],
        "HALTED": noise[6] * ((np.arange(len(HISTORY)) // 70) % 2),
        "Éa": noise[7],
    }
    return {
        ticker: np.round(20 * np.exp(np.cumsum(steps)), 3)
        for ticker, steps in log_returns.items()
    }


def _make_raw_bars() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for ticker, closes in _make_random_walks().items():
        for n, (bar_date, close) in enumerate(zip(HISTORY, closes)):
            if ticker == "007" and (100 < n < 150 or n % 31 == 0):
                continue
            sector = ["Ores", "Fuels ", "Unknown", None, "Ores", " ", "ORES"][n // 45]
            rows.append(
                make_bar(
                    ticker,
                    at(bar_date),
                    close,
                    rng.choice(
                        [0, 100, 150, 200, 250, 300, 2000, 2**33, None, -5][: 7 + n % 4]
                    ),
                    open=rng.choice([close * 1.01, close * 0.99, None, 0.0]),
                    high=rng.choice([close * 1.02, close - 0.005, close - 1, None]),
                    low=rng.choice([close * 0.98, close + 0.005, close + 1, None]),
                    sector=sector if ticker in ("007", "Éa") else "Ores",
                )
            )
    conflicting_rows = [
        make_bar(
            " ZEVQOR ",
            at(bar_date, hour),
            rng.choice([19, 21, None]),
            rng.choice([300, None]),
        )
        for bar_date in HISTORY[::9]
        for hour in range(10, 16)
    ]
    bad_closes = [None, 0, -1, -2, 0.001, 5000, 99999, 2000, 0.2]
    bad_close_rows = [
        make_bar("Éa", at(HISTORY[20 + n**2]), close, 2**34)
        for n, close in enumerate(bad_closes)
    ]
    key_edge_cases = [
        make_bar(ticker, bar_date, 10 + n, high=9.0, low=11.0)
        for ticker in (None, "", "  ", "ZEVQOR", "zevqor", "OLD", "OLDER", "LOOP1")
        for n, bar_date in enumerate(
            [
                None,
                datetime(1970, 1, 1),
                datetime(2023, 10, 1, 2, 30),
                datetime(2044, 1, 1),
            ]
        )
    ]
    boundary_rows = [
        make_bar("EDGE", datetime(2019, 12, 31, 23, 59, 59, 999999)),
        make_bar("EDGE", datetime(2020, 1, 1)),
        make_bar("EDGE", datetime(2022, 10, 2, 2, 30, 0, 123456), 11),
        make_bar("EDGE", datetime(2024, 12, 31, 23, 59), 12),
        make_bar("EDGE", datetime(2025, 1, 1), None, high=1.0, low=2.0),
        dict.fromkeys(BARS.names),
    ]
    rows += (
        conflicting_rows
        + bad_close_rows
        + key_edge_cases
        + boundary_rows
        + rows[::50]
        + key_edge_cases[::3]
    )
    rng.shuffle(rows)
    return rows


def _make_bar_updates() -> list[dict]:
    rng = random.Random(2)
    tickers = ["ZEVQOR"] * 6 + [" 007", "007", "A/B", "NEW", "FLAT", "", None]
    rows = []
    for update_id in range(400):
        # DST starts in Sydney on the first of these days, so clocks skip from 2:00 to 3:00.
        arrival_day = date(2024, 10, 6) + timedelta(
            days=rng.choice([0, 1, 2, 9, 10, 25])
        )
        received_at = at(arrival_day, rng.choice([1, 2, 2, 3])) + timedelta(minutes=30)
        bar_date = rng.choice(
            [received_at] * 6 + [at(rng.choice(HISTORY)), at(day(400)), None]
        )
        bad_values = [None, 0] if arrival_day.day % 2 else []
        close = rng.choice([20, 20, 20, 20.6, 21, 19, *bad_values])
        volume = rng.choice([100, 100, 100, 2**35, *bad_values, -1])
        ticker = rng.choice(tickers)
        rows.append(
            update(update_id, received_at, ticker, bar_date, close, volume, open=20.0)
        )
    start = datetime(2024, 10, 1, 9)
    offsets = [timedelta(0), timedelta(hours=168), timedelta(hours=336, seconds=1)]
    rows += [
        update(500 + n, start + offset, "QUIET", None)
        for n, offset in enumerate(offsets)
    ]
    rows.append(update(600, datetime(2024, 11, 20), None, None))
    rows += rows[::7]
    rng.shuffle(rows)
    return rows


def _make_feed_bars() -> list[dict]:
    rng = random.Random(3)
    symbols = [*REQUESTED_FEED_SYMBOLS, "EXTRA.AX"]
    boundary_dates = [
        datetime(2021, 12, 31, 23),
        datetime(2022, 1, 1),
        datetime(2024, 12, 31),
    ]
    rows = []
    for symbol in symbols:
        for bar_date in [*boundary_dates, *map(at, WEEKDAYS[250:320])]:
            values = make_bar(
                None, None, rng.choice([20, 20, 21, 22, 0, None]), high=21.5
            )
            values["adj_close"] = rng.choice([10.0, 20.0, 20.001, None])
            values = {name: values[name] for name in FEED_NUMBERS.names}
            payload = rng.choice(
                [values, {"bar": values}, {"bar": {"open": 1.0}, **values}]
            )
            rows.append({"symbol": symbol, "date": bar_date, **payload})
    return rows + rows[::11]


def _make_feed_lines() -> list[dict]:
    # Synthetic CSV lines, many of them intentionally malformed.
    lines = [
        "symbol,date,open,high,low,close,volume",
        " symbol,date,open,high,low,close,volume",
        None,
        "",
        "   ",
        "\t",
        "A.AX,2024-12-02,1.5,2,1,1.75,100",
        " a.AX.AX , 2024-02-29 , ,,-1.0, 007.50 ,-999999999999999999",
        ".AX,2024-12-02,,,,,",
        *(f"FLAT.AX,{bar_date},,,,20.005,1" for bar_date in WEEKDAYS[310:325]),
        "A.AX,2024-12-02,1,5,2,1,1,100",
        "A.AX,2024-12-02,1",
        " ,never,1,1,1,1,1",
        "A.AX,2023-02-29,N/A,1,1,1,1",
        "A.AX,2024-1-2,1,1,1,1,1",
        "A.AX,0000-01-01,1,1,1,1,1",
        "A.AX,2024-12-02T00:00,1,1,1,1,1",
        "A.AX,2024-12-02,1e3,1,1,1,x",
        "A.AX,2024-12-02,1,1.,1,1,1",
        "A.AX,2024-12-02,1,1,.5,1,1",
        "A.AX,2024-12-02,1,1,1,٣,1",
        "A.AX,2024-12-02,1,1,1,1,1000000000000000000",
        "A.AX,2024-12-02,1,1,1,1,1\n",
        "A.AX,2024-12-02,1,1,1,1,+1",
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name in ("monday.csv", "tuesday.csv")
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_reference_tables() -> dict[str, list[tuple]]:
    actions = [
        ("ZEVQOR", HISTORY[50], "split", 2.0),
        ("ZEVQOR", HISTORY[50], "dividend", 0.5),
        ("ZEVQOR", HISTORY[80], "split", 3.0),
        ("ZEVQOR", HISTORY[80], "split", None),
        ("ZEVQOR", HISTORY[90], "dividend", 0.0),
        ("ZEVQOR", HISTORY[90], "dividend", 0.25),
        ("007", HISTORY[120], "dividend", 1.0),
        ("007", date(2023, 1, 1), "dividend", 1.0),
        ("007", date(2030, 1, 1), "split", 0.1),
        ("007", HISTORY[200], "dividend", 1e6),
        ("007", HISTORY[210], "rights", 2.0),
        ("007", None, "split", 2.0),
        ("NOBARS", HISTORY[5], "split", 2.0),
    ]
    renames = [
        ("OLDER", "OLD"),
        ("OLD", "A/B"),
        ("OLD", "007"),
        ("TWIN2", "007"),
        ("TWIN1", "007"),
    ]
    renames += [
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("INTO", "LOOP1"),
        ("FLAT", "FLAT"),
    ]
    renames += [(f"CODE{n}", f"CODE{n + 1}") for n in range(20)]
    requested_symbols = [*REQUESTED_FEED_SYMBOLS, "NONE.AX"]
    sectors = {
        "Ores": ["ZEVQOR", "A/B", "C=D", "TAB\t", "TWIN1"],
        "Fuels": ["007", "NOBARS"],
    }
    return {
        "corporate_actions": [(n, *action, None) for n, action in enumerate(actions)],
        "ticker_renames": [(*rename, day(5)) for rename in renames + renames[:3]]
        + [("OLD", "Z", day(1))],
        "symbol_universe": [
            (symbol,) for symbol in requested_symbols + requested_symbols[:2]
        ],
        "fetch_errors": [
            (symbol, at(day(365)), None) for symbol in ("C=D.AX", "C=D.AX", "X.AX")
        ],
        "sector_map": [(t, s) for s in sectors for t in sectors[s]]
        + [("FLAT", "Still")],
        "trading_days": [(trading_day,) for trading_day in WEEKDAYS],
    }


def write_market(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to ``output_dir`` as Parquet files."""
    tables = {
        "raw_bars": _make_raw_bars(),
        "bar_updates": _make_bar_updates(),
        "feed_bars": _make_feed_bars(),
        "feed_lines": _make_feed_lines(),
    }
    for name, rows in _make_reference_tables().items():
        tables[name] = [dict(zip(TABLES[name].names, row)) for row in rows]
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
