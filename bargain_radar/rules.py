"""Business rules shared by all batch and streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta

_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of length `size` that start at every multiple of `slide` since the epoch.

    A pane is the interval between two consecutive window starts.
    """

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if self.slide < _SECOND or self.slide % _SECOND:
            raise ValueError("slide must be a positive number of whole seconds")
        if self.size < self.slide or self.size % self.slide:
            raise ValueError("size must be a positive multiple of slide")

    @property
    def size_seconds(self) -> int:
        return self.size // _SECOND

    @property
    def slide_seconds(self) -> int:
        return self.slide // _SECOND

    @property
    def panes(self) -> int:
        """Number of panes per window, which equals the number of windows containing any timestamp."""
        return self.size // self.slide


@dataclass(frozen=True)
class Currency:
    """A currency identified in notes by `token`; `units` of it equal `chaos` in the base currency."""

    token: str
    chaos: float = 1.0
    units: float = 1.0

    def __post_init__(self) -> None:
        if not self.token or self.token != self.token.lower():
            raise ValueError("a currency token must be lower-case text")
        if self.chaos <= 0 or self.units <= 0:
            raise ValueError("a currency rate must be positive")


# Currencies and their fixed exchange rates. If a note matches several, the first in this list is used.
CURRENCIES = (
    Currency("chaos"),
    Currency("exa", chaos=83),
    Currency("jeweller", units=12),
    Currency("fusing", units=2.9),
    Currency("alchemy", units=2.5),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for offer deduplication, price statistics and bargain detection.

    Attributes:
        league: Case-sensitive substring that a listing's league must contain.
        currencies: Supported currencies in priority order.
        dedup_window: Sliding window for deduplication. An offer is new if it has no earlier
            sighting in any of its windows.
        stats_window: Sliding window for supply counts and price statistics.
        min_price: Exclusive lower bound on prices that trigger alerts.
        max_price: Exclusive upper bound on prices that trigger alerts.
        alert_sigmas: Standard deviations a price must be below the mean to trigger an alert.
        threshold_sigmas: Standard deviations between the mean and the stored low-price threshold.
        min_count: Minimum sample size for running statistics to trigger an alert. Ignored by
            alerts evaluated against the lookup table, which does not store counts.
        lateness: How long streaming jobs retain state for offers, deliveries and superseded
            statistics after most of their input has advanced past them. Rows that arrive even
            later are never dropped.
    """

    league: str = "Standard"
    currencies: tuple[Currency, ...] = CURRENCIES
    dedup_window: SlidingWindow = SlidingWindow(
        timedelta(minutes=20), timedelta(minutes=5)
    )
    stats_window: SlidingWindow = SlidingWindow(timedelta(hours=6), timedelta(hours=1))
    min_price: float = 0.0
    max_price: float = 999.0
    alert_sigmas: float = 1.0
    threshold_sigmas: float = 2.0
    min_count: int = 1
    lateness: timedelta = timedelta(hours=12)

    def __post_init__(self) -> None:
        tokens = [currency.token for currency in self.currencies]
        if not tokens or len(set(tokens)) != len(tokens):
            raise ValueError("currencies must hold at least one token, and none twice")
        if self.min_price >= self.max_price:
            raise ValueError("min_price must lie below max_price")
        if self.lateness < timedelta(0):
            raise ValueError("lateness must not be negative")


DEFAULT_RULES = Rules()
