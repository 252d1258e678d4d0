"""Column expressions shared by the trip jobs.

Everything here returns a `Column` built from built-in Spark functions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Fare band edges: below 15 is band 0, 15 up to below 40 is band 1, 40 and up is band 2.
FARE_BAND_EDGES = (15.0, 40.0)

# Multiplier of the per-person cost formula: (fare + tip) * 1.5 / (passengers + 1).
PER_PERSON_FACTOR = 1.5


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that float columns treat NaN as a missing value."""
    return F.nanvl(as_column(c), F.lit(None).cast("double"))


def missing_safe(df: DataFrame, name: str) -> Column:
    """The named column, with NaN read as NULL when the column is floating point."""
    if is_floating(df.schema[name].dataType):
        return nan_to_null(name)
    return F.col(name)


def is_present(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor (for float columns) NaN."""
    present = F.col(name).isNotNull()
    if is_floating(df.schema[name].dataType):
        present = present & ~F.isnan(F.col(name))
    return present


def per_person_cost(
    fare: str | Column = "fare_amount",
    tip: str | Column = "tip_amount",
    passengers: str | Column = "passenger_count",
    factor: float = PER_PERSON_FACTOR,
) -> Column:
    """(fare + tip) * factor / (passengers + 1).

    Missing or NaN input gives NULL, and a zero divisor (a passenger count of
    -1) gives NULL instead of an ANSI error or an infinity.
    """
    amount = (nan_to_null(fare) + nan_to_null(tip)) * F.lit(factor)
    divisor = nan_to_null(as_column(passengers).cast("double")) + F.lit(1.0)
    return F.try_divide(amount, divisor)


def fare_band(fare: str | Column = "fare_amount", edges: Sequence[float] = FARE_BAND_EDGES) -> Column:
    """Integer band of a fare: 0 below the first edge, k once the fare reaches edge k.

    An edge value belongs to the band it opens (15 is band 1, 40 is band 2).
    A missing fare gives NULL rather than falling through to the top band.
    """
    value = nan_to_null(fare)
    band = F.when(value.isNull(), F.lit(None).cast("int"))
    for k in range(len(edges), 0, -1):
        band = band.when(value >= F.lit(float(edges[k - 1])), F.lit(k))
    return band.otherwise(F.lit(0)).cast("int")


def fare_band_lower_edge(band: str | Column, edges: Sequence[float] = FARE_BAND_EDGES) -> Column:
    """The fare at which a band starts; NULL for band 0, which has no lower edge."""
    expr = F.lit(None).cast("double")
    for k, edge in reversed(list(enumerate(edges, start=1))):
        expr = F.when(as_column(band) == F.lit(k), F.lit(float(edge))).otherwise(expr)
    return expr


def cast_like(c: str | Column, df: DataFrame, name: str) -> Column:
    """Cast a column to the type of `df[name]`; with ANSI mode a bad value raises."""
    return as_column(c).cast(df.schema[name].dataType)


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, constant-folded so that comparisons reach the Parquet scan."""
    return F.lit(text).cast("timestamp_ntz")


def in_calendar_year(ts: str | Column, year: int) -> Column:
    """True for a timestamp within the calendar year, as a pushable range predicate."""
    c = as_column(ts)
    return (c >= ntz(f"{year:04d}-01-01 00:00:00")) & (c < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def micros_since(ts: str | Column, first_day: str) -> Column:
    """Microseconds from the start of `first_day` (YYYY-MM-DD) to a timestamp without time zone, negative before it.

    Put together from the clock's own fields, so no hour is skipped or repeated in any session time zone.
    """
    c = as_column(ts)
    seconds = F.date_diff(F.to_date(c), F.lit(first_day).cast("date")).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in minutes as a double, negative when end is earlier."""
    micros = F.timestamp_diff("MICROSECOND", as_column(start), as_column(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def elapsed_text_seconds(text: str | Column) -> Column:
    """Seconds in an elapsed-time text of the form 'D days HH:MM:SS.ffffff'.

    This is how Python prints a `timedelta` in a pandas CSV. NULL text gives NULL.
    """
    t = F.trim(as_column(text))
    pattern = r"^(-?\d+) days? (\d+):(\d+):(\d+(?:\.\d+)?)$"
    days = F.regexp_extract(t, pattern, 1)
    hours = F.regexp_extract(t, pattern, 2)
    mins = F.regexp_extract(t, pattern, 3)
    secs = F.regexp_extract(t, pattern, 4)
    total = (
        days.try_cast("double") * F.lit(86400.0)
        + hours.try_cast("double") * F.lit(3600.0)
        + mins.try_cast("double") * F.lit(60.0)
        + secs.try_cast("double")
    )
    return F.when(t.rlike(pattern), total)


# Library names as the benchmark logs spell them; hand-edited labels are matched to these.
LIBRARY_NAMES = ("PySpark", "Dask", "Joblib")


def canonical_library(c: str | Column, names: Sequence[str] = LIBRARY_NAMES) -> Column:
    """Trim blanks and match a library label case-insensitively to its canonical name."""
    key = F.lower(F.trim(as_column(c)))
    expr = F.trim(as_column(c))
    for name in reversed(names):
        expr = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr
