"""Definitions shared by all jobs: model inputs, the feature grid, horizons and backtests."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit

# The panel's promotion flags, in schema order.
FLAGS = (
    "onad",
    "frontpg",
    "display",
    "ond5x",
    "onbxg",
    "onmega",
    "onmb",
    "ondc",
    "onffd",
)
COVARIATES = ("retailprc", *FLAGS)
TEXT_INPUTS = ("item", "store", "cat")

PANEL_KEY = ["sku", "sale_date"]
FORECAST_KEY = [*PANEL_KEY, "deployment_id"]

# The first forecast date, and a forecast's declared history requirement in days.
CUTOFF = date(2018, 10, 1)
HISTORY_DAYS = 59

PROJECT_NAME = "sku_forecast"


@dataclass(frozen=True)
class FeatureGrid:
    """Configuration of the lag and rolling mean features for a time series.

    Lags and windows are measured in rows, not days. ``lag_L`` is the target L rows earlier, and
    ``rmean_L_W`` is its mean from L to L+W-1 rows earlier. Rolling means skip missing values unless
    the grid is ``strict``, in which case all W values are required.
    """

    lags: tuple[int, ...] = (3, 7, 14, 28)
    windows: tuple[int, ...] = (3, 7, 14, 28)
    strict: bool = False

    def __post_init__(self) -> None:
        if not self.lags:
            raise ValueError("a feature grid needs at least one lag")
        for sizes in (self.lags, self.windows):
            if any(size < 1 for size in sizes) or len(set(sizes)) < len(sizes):
                raise ValueError(
                    f"lags and windows must be positive and distinct, got {sizes}"
                )

    @property
    def spans(self) -> dict[str, tuple[int, int]]:
        """Feature names mapped to ``(lag, width)``, in column order. A plain lag has width 1."""
        lags = {f"lag_{lag}": (lag, 1) for lag in self.lags}
        rolling_means = {
            f"rmean_{lag}_{width}": (lag, width)
            for width in self.windows
            for lag in self.lags
        }
        return lags | rolling_means

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.spans)

    @property
    def numeric_inputs(self) -> tuple[str, ...]:
        """The numeric input columns available to a model: covariates first, then features."""
        return (*COVARIATES, *self.names)

    @property
    def lookback(self) -> int:
        """The maximum lookback across all features, in rows."""
        return max(lag + width - 1 for lag, width in self.spans.values())


PARTIAL_GRID = FeatureGrid()
STRICT_GRID = FeatureGrid(strict=True)
FEATURES = PARTIAL_GRID.names
NUMERIC_INPUTS = PARTIAL_GRID.numeric_inputs


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon of ``days`` consecutive days, starting on ``cutoff``."""

    cutoff: date = CUTOFF
    days: int = 28

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a horizon needs at least one day, got {self.days}")

    @classmethod
    def spanning(cls, first_day: date, last_day: date) -> "Horizon":
        return cls(first_day, (last_day - first_day).days + 1)

    def day(self, step: int) -> date:
        """Return the date ``step`` days after the cutoff; negative steps give historical dates."""
        return self.cutoff + timedelta(days=step)

    @property
    def last_day(self) -> date:
        return self.day(self.days - 1)

    def covers(self, column: str = "sale_date") -> Column:
        """Return a predicate that checks whether the date in ``column`` is within the horizon."""
        return col(column).between(self.cutoff, self.last_day)

    def step(self, column: str = "sale_date") -> Column:
        """Return the number of days from the cutoff to the date in ``column``."""
        return datediff(column, lit(self.cutoff))


FOUR_WEEKS = Horizon()
ONE_WEEK = Horizon(days=7)
# Out-of-time validation uses the last four weeks before the cutoff.
VALIDATION_START = FOUR_WEEKS.day(-28)


@dataclass(frozen=True)
class Backtests:
    """Out-of-time validation without a holdout.

    Fold 0 validates on a segment's last ``days`` days, fold 1 on the ``days`` days before those,
    and so on. Each fold trains on all data before its validation window.
    """

    folds: int = 2
    days: int = 28

    def __post_init__(self) -> None:
        if self.folds < 1 or self.days < 1:
            raise ValueError("backtests need at least one fold of at least one day")


TWO_BACKTESTS = Backtests()
