"""Tariffs and the price of one call.

A call is priced from its three duration fields alone:

* minutes field below the threshold: tier ``per_second``,
  ``(hh * per_second_hour_factor + mm * 60 + ss) * cents_per_second``;
* otherwise, with a positive seconds field: tier ``per_minute``, every started
  minute counts, ``(hh * 60 + mm + 1) * cents_per_minute``;
* otherwise: tier ``per_minute``, ``(hh * 60 + mm) * cents_per_minute``.

The tier reads the minutes field only, not the whole duration, and the
standard tariff counts an hour as 360 seconds in the per-second tier. Fields
are not range checked, so a negative field gives a negative price. These are
the billing rules as they are, kept on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_SECOND = "per_second"
PER_MINUTE = "per_minute"


@dataclass(frozen=True)
class Tariff:
    """Rates of one tariff. The defaults are the standard tariff."""

    cents_per_second: int = 3
    cents_per_minute: int = 150
    threshold_minutes: int = 5
    per_second_hour_factor: int = 360

    def columns(self) -> tuple[Column, Column, Column, Column]:
        return (
            F.lit(self.cents_per_second),
            F.lit(self.cents_per_minute),
            F.lit(self.threshold_minutes),
            F.lit(self.per_second_hour_factor),
        )


STANDARD_TARIFF = Tariff()

# Columns of a tariff table, in the order Tariff holds them.
TARIFF_COLUMNS = ("cents_per_second", "cents_per_minute", "threshold_minutes", "per_second_hour_factor")


def _rates(tariff) -> tuple[Column, Column, Column, Column]:
    """Rates as columns: literals of a ``Tariff``, the rate columns of a joined tariff table when
    None, or four given columns in ``TARIFF_COLUMNS`` order."""
    if tariff is None:
        return tuple(F.col(c) for c in TARIFF_COLUMNS)
    if isinstance(tariff, tuple):
        return tariff
    return tariff.columns()


def call_tier(mm: Column, tariff: Tariff | None = STANDARD_TARIFF) -> Column:
    _, _, threshold, _ = _rates(tariff)
    return F.when(mm < threshold, F.lit(PER_SECOND)).otherwise(F.lit(PER_MINUTE))


def call_cents(hh: Column, mm: Column, ss: Column, tariff: Tariff | None = STANDARD_TARIFF) -> Column:
    """Price of one call in cents, as ``bigint``.

    With ``tariff=None`` the rates are read from the columns of a tariff table
    (``cents_per_second`` and so on), which is how calls are repriced under
    many tariffs at once.
    """
    per_second, per_minute, threshold, hour_factor = _rates(tariff)
    h, m, s = hh.cast("bigint"), mm.cast("bigint"), ss.cast("bigint")
    return (
        F.when(mm < threshold, (h * hour_factor + m * 60 + s) * per_second)
        .when(ss > 0, (h * 60 + m + 1) * per_minute)
        .otherwise((h * 60 + m) * per_minute)
        .cast("bigint")
    )
