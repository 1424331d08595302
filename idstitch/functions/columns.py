"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the profiling reports treat as white space around a value:
# space, tab, carriage return, line feed and no-break space (U+00A0).
BLANK_CHARS = " \t\r\n\u00a0"
_BLANK_CLASS = "[ \\t\\r\\n\\u00A0]"

# Observation times accepted from uploaded text: yyyy-MM-dd, a separator,
# hour of one or two digits, :mm:ss, then optionally '.' and 1-6 fraction digits.
_TIME_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"
_TIME_SPACE_OR_T = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(*cols: str | Column) -> list[Column]:
    """Ascending sort keys with NULLs after every value (binary, code-point order)."""
    return [col(c).asc_nulls_last() for c in cols]


def nulls_last_struct(*cols: str | Column) -> Column:
    """A struct whose natural ordering sorts each column ascending, NULLs last.

    ``min`` over this struct picks the first row of that order and, unlike a
    window, is a partial aggregate: a hot key is combined map-side.
    """
    parts = []
    for i, c in enumerate(cols):
        c = col(c)
        parts.append(c.isNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_v{i}"))
    return F.struct(*parts)


def parse_pair_time(text: str | Column, *, allow_t: bool = False, strip: bool = False) -> Column:
    """Parse observation time text into ``timestamp_ntz``; NULL when invalid.

    Only the documented layout is accepted; impossible calendar values
    (``2024-02-30``, hour 24, second 60) give NULL instead of rolling over.
    """
    t = col(text)
    if strip:
        t = F.regexp_replace(t, r"^[\s\u00A0]+|[\s\u00A0]+$", "")
    pattern = _TIME_SPACE_OR_T if allow_t else _TIME_SPACE
    ok = t.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    hour, minute, second = part(4).cast("int"), part(5).cast("int"), part(6).cast("int")
    frac = F.when(part(7) == "", F.lit("0")).otherwise(part(7))
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(8,6)")
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, seconds
    )
    return F.when(ok & in_range, ts)


def edge_fingerprint(src: str | Column, dst: str | Column, separator: str = ":") -> Column:
    """Lower-case hex MD5 of the two node numbers written in decimal."""
    return F.md5(F.concat_ws(separator, col(src).cast("string"), col(dst).cast("string")))


def is_blank(value: str | Column) -> Column:
    """Empty, or made only of space, tab, CR, LF or no-break space."""
    return col(value).rlike(f"^{_BLANK_CLASS}*$")


def is_padded(value: str | Column) -> Column:
    """Non-blank and starting or ending with one of the blank characters."""
    v = col(value)
    return ~is_blank(v) & v.rlike(f"^{_BLANK_CLASS}|{_BLANK_CLASS}$")


def strip_blank(value: str | Column) -> Column:
    """Remove the blank characters from both ends."""
    return F.regexp_replace(col(value), f"^{_BLANK_CLASS}+|{_BLANK_CLASS}+$", "")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the divisor is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
