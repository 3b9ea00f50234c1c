"""Column expressions that type and fill raw request fields.

Every function here returns a built-in Spark ``Column`` so that parsing stays
inside whole-stage code generation and never fails a job: text that does not
have the expected shape becomes null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestflow.schema import UNKNOWN

# ISO local date-time: date, then 'T' or a space, hours, minutes, seconds and
# an optional fraction.  No zone suffix, and nothing after it, not even a newline.
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# Plain decimal number with an optional sign and exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def parse_timestamp(c: Column | str, dates: bool = False) -> Column:
    """Parse ISO local date-time text to ``timestamp_ntz``, taken as written.

    Spark's own cast is lenient (it accepts a bare year, single-digit fields,
    surrounding blanks and a zone suffix), so the shape is checked first; the
    cast then rejects impossible dates such as ``0000-00-00`` or February 30.
    A bare date stands for its midnight if ``dates`` are accepted, and is
    null otherwise.
    """
    text = _text(c)
    shape = text.rlike(ISO_LOCAL_TIME) | text.rlike(ISO_DATE) if dates else text.rlike(ISO_LOCAL_TIME)
    return F.when(shape, text.try_cast("timestamp_ntz"))


def parse_double(c: Column | str) -> Column:
    """Parse decimal text to a double; empty text and non-numbers become null."""
    text = _text(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def fill_unknown(c: Column | str) -> Column:
    """Render an area code as text, null becoming ``Unknown``; empty text stays."""
    return F.coalesce(_text(c), F.lit(UNKNOWN))


def missing_location(lat: Column, lon: Column) -> Column:
    """True when either parsed coordinate is null; never null itself."""
    return lat.isNull() | lon.isNull()


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: only midnights count."""
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(end), F.to_date(start))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Works on exact integers: the quotient is never formed as a double before
    rounding, so a mean such as 201/200 gives exactly 1.01 at any size.
    """
    factor = 10**scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    top = F.lit(2 * factor) * F.abs(n) + d
    bottom = F.lit(2) * d
    # Exact integer quotient: top - top % bottom divides evenly.
    units = ((top - top % bottom) / bottom).cast("long")
    return (F.signum(n) * units / F.lit(factor)).cast("double")
