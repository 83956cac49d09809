"""Date and time helpers that stay inside Spark's generated code.

Landing files carry order dates as free text. Only ISO-8601 shapes are accepted:
``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS`` with an
optional fraction, and an optional trailing ``Z``. Surrounding blanks are ignored.
Everything is read as UTC, so the session time zone must be UTC (see
``starlayer.config``). Impossible calendar values (month 13, 30 February, hour 24)
give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text shape, checked before parsing so that lenient parser
# behaviour can never let another shape through.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?Z?$"

SECONDS_PER_DAY = 86400


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into a TIMESTAMP, or NULL when it does not parse.

    The pattern check admits only the accepted shapes; Spark's own string-to-timestamp
    cast (several times faster than a pattern-based parser) then validates the
    calendar values, giving NULL for impossible ones. The text is read in the session
    time zone, which must be UTC (a trailing ``Z`` says the same).
    """
    trimmed = F.trim(_as_column(text))
    # The pattern admits one Z, at the end; replacing the letter is faster than a second pattern.
    utc_text = F.replace(trimmed, F.lit("Z"), F.lit(""))
    return F.when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def is_unparsed_date(text: Column | str) -> Column:
    """True when the text is present but is not a readable ISO-8601 date."""
    text = _as_column(text)
    return text.isNotNull() & parse_iso_timestamp(text).isNull()


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact number of microseconds from ``start`` to ``end`` (BIGINT)."""
    return F.unix_micros(_as_column(end)) - F.unix_micros(_as_column(start))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (towards minus infinity)."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(_as_column(ts)), "month")
