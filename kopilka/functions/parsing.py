"""Column expressions that type raw text cells the way the sources write them.

All of them stay inside Spark's native expressions (no Python per row), and
they return NULL instead of raising on bad input, so one broken cell never
fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Windows-1251 is a single-byte code page.  Decoding the bytes as ISO-8859-1
# keeps one character per byte; the upper half is then mapped to the
# Windows-1251 characters.  The mapping comes from Python's codec table.
_LATIN1_HIGH = "".join(chr(b) for b in range(0x80, 0x100))
_CP1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")

# Any Unicode white space, including no-break and digit-group spaces.
WHITESPACE = r"(?U)\s"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_cp1251(binary: str | Column) -> Column:
    """Decode Windows-1251 bytes to a string."""
    return F.translate(F.decode(col(binary), "ISO-8859-1"), _LATIN1_HIGH, _CP1251_HIGH)


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    c = col(c)
    return F.when(c != "", c)


def strip_all_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(col(c), WHITESPACE, "")


def trim_whitespace(c: str | Column) -> Column:
    """Trim leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def digits(c: str | Column) -> Column:
    """All digits of the text, in order."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def decimal_comma(c: str | Column, dtype: str = "decimal(18,6)") -> Column:
    """An optional minus, digits and an optional decimal comma; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(r"^-?[0-9]+(,[0-9]+)?$"),
                  F.regexp_replace(c, ",", ".").try_cast(dtype))


def flexible_decimal(c: str | Column, dtype: str = "decimal(18,6)") -> Column:
    """A whole-cell number with comma or point decimals after removing all white space."""
    c = strip_all_whitespace(c)
    return F.when(c.rlike(r"^-?[0-9]+([.,][0-9]+)?$"),
                  F.regexp_replace(c, ",", ".").try_cast(dtype))


def leading_decimal(c: str | Column, dtype: str = "decimal(18,6)") -> Column:
    """The leading number of a cell ('7,5%' -> 7.5); NULL when it does not start with one."""
    num = F.regexp_extract(col(c), r"^-?[0-9]+(?:[.,][0-9]+)?", 0)
    return F.when(num != "", F.regexp_replace(num, ",", ".").try_cast(dtype))


def strict_int(c: str | Column, dtype: str = "int") -> Column:
    c = col(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast(dtype))


def day_first_date(c: str | Column) -> Column:
    """'dd.MM.yyyy' to a date; impossible dates give NULL."""
    return F.try_to_date(col(c), "dd.MM.yyyy")


def _timestamp_from_groups(c: Column, pattern: str, order: tuple[int, ...]) -> Column:
    parts = [F.regexp_extract(c, pattern, i).try_cast("int") for i in order]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def day_first_timestamp_ntz(c: str | Column) -> Column:
    """'dd.MM.yyyy HH:mm:ss' as wall-clock time; impossible values give NULL."""
    pattern = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    return _timestamp_from_groups(col(c), pattern, (3, 2, 1, 4, 5, 6))


def iso_local_timestamp_ntz(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as wall-clock time; other forms give NULL."""
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    return _timestamp_from_groups(col(c), pattern, (1, 2, 3, 4, 5, 6))


def utc_midnight(d: str | Column) -> Column:
    """The instant 00:00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("bigint") * 86400)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")
