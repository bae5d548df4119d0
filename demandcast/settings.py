"""Business rule settings shared by all jobs."""

from dataclasses import dataclass

from demandcast import columns

RETURN_MODES = ("drop", "net")
PRICE_MODES = ("item_median", "category_mean")


@dataclass(frozen=True)
class Settings:
    """Configuration for sales validation, history length and forecast bounds.

    Attributes:
        months: Number of months of history, indexed from 0. The following month is the forecast month.
        first_year: The year whose January is month 0.
        lags: Number of monthly unit sales lags to include as features.
        recent_months: Lookback window, in months, for estimating demand effects. A shop-item pair with no sales in
            this window is dormant.
        max_price: Sales at or above this price are outliers.
        max_count: Sales at or above this daily unit count are outliers.
        max_units: Labels and forecasts are clipped to ``[0, max_units]``.
        returns: ``"drop"`` forecasts gross sales; ``"net"`` subtracts returned units.
        price_mode: ``"item_median"`` uses the item's median price and falls back to its category;
            ``"category_mean"`` uses the category mean for every item.
        fit_partitions: Number of partitions for fitting trees on a small panel. Scaled up for large panels based on
            row count and cluster cores. Does not affect the fitted model.
    """

    months: int = 34
    first_year: int = 2021
    lags: int = 6
    max_price: float = 100000.0
    max_count: float = 1000.0
    max_units: float = 20.0
    returns: str = "drop"
    price_mode: str = "item_median"
    recent_months: int = 6
    fit_partitions: int = 8

    def __post_init__(self) -> None:
        if self.months < 2 or self.lags < 1:
            raise ValueError("at least two months of history and one lag are needed")
        if self.recent_months < 1 or self.fit_partitions < 1:
            raise ValueError("recent_months and fit_partitions must be positive")
        if self.returns not in RETURN_MODES:
            raise ValueError(
                f"returns must be one of {RETURN_MODES}, not {self.returns!r}"
            )
        if self.price_mode not in PRICE_MODES:
            raise ValueError(
                f"price_mode must be one of {PRICE_MODES}, not {self.price_mode!r}"
            )

    @property
    def last_month(self) -> int:
        return self.months - 1

    @property
    def forecast_month(self) -> int:
        return self.months

    @property
    def lag_columns(self) -> list[str]:
        return columns.lag_columns(self.lags)

    @property
    def features(self) -> list[str]:
        """The feature columns, in the order in which they are stored and assembled."""
        return [
            *columns.SHOP_ITEM_MONTH_KEYS,
            *columns.SHOP_ITEM_FEATURES,
            *self.lag_columns,
        ]


DEFAULTS = Settings()
