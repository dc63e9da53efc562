"""Lenient log-time parsing and UTC hour buckets, as native column expressions.

Log times are wall-clock text ``yyyy-MM-dd HH:mm:ss``. The rule is lenient in the
way the original jobs' date parser was: leading spaces are skipped, every number
may have 1 to 4 digits, anything after the seconds is ignored and out-of-range
parts roll forward (``2019-02-30`` is 2 March, hour 25 is 1 a.m. the next day).
Text that does not fit gives 0, so two unparseable times compare equal.

The value is computed from the six numbers with integer arithmetic on the
proleptic Gregorian calendar in UTC, so it never depends on the session time
zone and never needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading spaces, then year-month-day, one or more spaces and
# hour:minute:second, each a run of 1 to 4 ASCII digits that is not followed by
# another digit.
LENIENT_TIME_PATTERN = (
    r"^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})(?![0-9])"
)

# The usual time text, digits shown as 0, and the (1-based start, length) of its six numbers.
CANONICAL_SHAPE = "0000-00-00 00:00:00"
CANONICAL_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-01 00:00:00 UTC; earlier results count as unparseable.
FIRST_VALID_MS = -62_135_596_800_000


def lenient_epoch_millis(text: str | Column) -> Column:
    """Epoch milliseconds (UTC) of a log time by the lenient rule; 0 when it does not parse.

    Jan 1 of year 1 plus ``(year - 1) * 12 + (month - 1)`` months is the first
    day of the (rolled) month; days, hours, minutes and seconds are then added
    as plain numbers, so every part may overflow into the next.
    """
    s = F.col(text) if isinstance(text, str) else text
    # Fast path: text of exactly the canonical shape takes its six numbers from fixed
    # positions; any other text goes through the lenient pattern. Both feed the same
    # arithmetic, so the result does not depend on the path.
    canonical = F.translate(s, "123456789", "000000000") == CANONICAL_SHAPE
    fixed = F.array(*(F.substring(s, pos, n) for pos, n in CANONICAL_PARTS))
    matched = F.regexp_extract(s, LENIENT_TIME_PATTERN, 0)
    parts = F.when(canonical, fixed).otherwise(F.split(F.ltrim(matched), "[- :]+"))

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("bigint")

    year, month, day, hour, minute, second = (part(i) for i in range(6))
    months_after_year_one = ((year - 1) * 12 + month - 1).cast("int")
    first_of_month = F.add_months(F.lit("0001-01-01").cast("date"), months_after_year_one)
    days = F.unix_date(first_of_month).cast("bigint") + day - 1
    millis = days * MS_PER_DAY + (hour * 3600 + minute * 60 + second) * MS_PER_SECOND
    # Unmatched text gives NULL parts and so NULL millis, which also falls to 0.
    # The coalesce makes the column non-nullable, so the optimizer never adds
    # (and pushes down) not-null filters that would re-evaluate the parse.
    return F.coalesce(F.when(millis >= FIRST_VALID_MS, millis), F.lit(0).cast("bigint"))


def floor_to(ms: str | Column, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` not above ``ms`` (works for negative values)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(unit_ms).cast("bigint"))


def day_text(ms: str | Column) -> Column:
    """UTC day holding ``ms``, as text ``yyyy-MM-dd``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_format(F.date_from_unix_date((floor_to(c, MS_PER_DAY) / MS_PER_DAY).cast("int")), "yyyy-MM-dd")


def hour_start_text(ms: str | Column) -> Column:
    """Start of the UTC hour holding ``ms``, as text ``yyyy-MM-dd HH:00:00``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    start = floor_to(c, MS_PER_HOUR)
    hour = (F.pmod(start, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return F.concat(
        day_text(start), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00")
    )
