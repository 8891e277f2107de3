"""Load configuration."""

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a single load.

    Attributes:
        ars_per_usd: Exchange rate in pesos per dollar, applied to all peso amounts.
        run_date: Fallback for missing or unparseable publication dates.
        price_tails: Lower and upper percentile bounds for price outliers, per operation type.
        area_tails: Lower and upper percentile bounds for area outliers, across all listings.
        windows_files: Whether landing files may have a byte order mark and CRLF line endings.
    """

    ars_per_usd: Decimal = Decimal(1520)
    run_date: date = field(default_factory=date.today)
    price_tails: tuple[float, float] = (0.05, 0.95)
    area_tails: tuple[float, float] = (0.001, 0.999)
    windows_files: bool = False

    def __post_init__(self) -> None:
        # Coerce the rate to Decimal so that currency conversion avoids floating-point arithmetic.
        object.__setattr__(self, "ars_per_usd", Decimal(str(self.ars_per_usd)))
        if not (self.ars_per_usd.is_finite() and self.ars_per_usd > 0):
            raise ValueError(f"ars_per_usd must be positive, got {self.ars_per_usd}")
        for low, high in (self.price_tails, self.area_tails):
            if not 0 <= low <= high <= 1:
                raise ValueError(
                    f"tails must satisfy 0 <= low <= high <= 1, got {(low, high)}"
                )


# Pin the run date so that the named queries are reproducible.
QUERY_SETTINGS = LoadSettings(run_date=date(2026, 7, 1))
