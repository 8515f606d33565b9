"""Display labels computed on the JVM side (no Python UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE = 10_000_000
LAKH = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_label(device_type: Column | str = "device_type", os_version: Column | str = "os_version") -> Column:
    """Type and version joined by a space; the type alone when the version is NULL."""
    return F.concat_ws(" ", _col(device_type), _col(os_version))


def inr_label(value: Column | str) -> Column:
    """Rupee label in Indian units, rounded half away from zero.

    From one crore (10,000,000): '₹x.xx Cr'; from one lakh (100,000): '₹x.xx L';
    otherwise whole rupees with a comma every three digits, e.g. '₹99,999'.
    Decimal rounding is HALF_UP, so 112,500 reads '₹1.13 L'. NULL stays NULL.
    """
    # Multiplying by an exact decimal keeps every digit, so the value is rounded once.
    v = _col(value).cast("decimal(24,2)")
    crore = F.round(v * F.lit(1 / Decimal(CRORE)), 2).cast("string")
    lakh = F.round(v * F.lit(1 / Decimal(LAKH)), 2).cast("string")
    rupees = F.format_number(F.round(v, 0), 0)
    return (
        F.when(v >= CRORE, F.concat(F.lit("₹"), crore, F.lit(" Cr")))
        .when(v >= LAKH, F.concat(F.lit("₹"), lakh, F.lit(" L")))
        .when(v.isNotNull(), F.concat(F.lit("₹"), rupees))
    )
