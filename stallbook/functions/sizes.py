"""Human-readable formatting of byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each unit is 1024 times the previous one. Switch to the next unit once the value reaches 10240.
UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
NEXT_UNIT_THRESHOLD = 10240


def format_bytes(size: Column) -> Column:
    """Format a byte count, e.g. ``10239 bytes`` or ``11 kB``, rounding half away from zero."""
    cases = []
    for power in range(len(UNITS) - 1):
        limit = NEXT_UNIT_THRESHOLD * 1024**power - 1024**power // 2
        cases.append(
            F.when((size > -limit) & (size < limit), _format_in_unit(size, power))
        )
    return F.coalesce(*cases, _format_in_unit(size, len(UNITS) - 1))


def _format_in_unit(size: Column, power: int) -> Column:
    half_unit = 1024**power // 2
    adjusted = size.cast("decimal(20,0)") + F.when(size < 0, -half_unit).otherwise(
        half_unit
    )
    rounded = F.call_function("div", adjusted, F.lit(1024**power))
    return F.concat(rounded.cast("string"), F.lit(f" {UNITS[power]}"))
