"""Business defaults, and the parameter objects that override them."""

from dataclasses import dataclass, field
from datetime import date

# Feed and storage layer conventions.
EXCHANGE_SUFFIX = ".AX"
UNKNOWN_SECTOR = "Unknown"
BRONZE_SOURCE = "bronze_ingest_v1"
HISTORY_START = date(2022, 1, 1)
BARS_PER_YEAR = 252


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds for a load. Both close price bounds are exclusive."""

    run_date: date = field(default_factory=date.today)
    min_date: date = date(2020, 1, 1)
    min_close: float = 0.001
    max_close: float = 5000.0
    price_tolerance: float = 0.01
    max_null_rate_close: float = 0.01
    max_null_rate_volume: float = 0.05
    min_rows_per_ticker: int = 200


@dataclass(frozen=True)
class IndicatorPeriods:
    """Lookback periods in bars, and the Bollinger Band half-width in standard deviations."""

    sma: tuple[int, ...] = (20, 50)
    band: int = 20
    band_multiple: float = 2.0
    rsi: int = 14
    volatility: int = 30

    def __post_init__(self) -> None:
        if min(*self.sma, self.band, self.rsi, self.volatility) < 1:
            raise ValueError(f"every period must be at least one bar: {self}")

    @property
    def reach(self) -> int:
        """Maximum lookback in preceding bars, and therefore how many later rows a bar affects."""
        return max(
            *(period - 1 for period in self.sma),
            self.band - 1,
            self.rsi,
            self.volatility,
        )
