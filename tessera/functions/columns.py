"""Scalar column expressions shared by the jobs.

Every function here returns a native Spark ``Column``: nothing runs as a Python
UDF, so the expressions stay inside whole-stage code generation and are pushed
into scans where Catalyst can.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the music service's local time (UTC+8), in seconds.
LOCAL_OFFSET_SECONDS = 8 * 3600

# Public holidays of 2015 that count as holidays besides weekends:
# Qingming (4-6 April), Labour Day (1-3 May) and Dragon Boat (20-22 June).
HOLIDAYS_2015 = (
    "2015-04-04", "2015-04-05", "2015-04-06",
    "2015-05-01", "2015-05-02", "2015-05-03",
    "2015-06-20", "2015-06-21", "2015-06-22",
)

# Sentinel for a count that does not parse as an integer.
INT_SENTINEL = 9999

# Zodiac signs by inclusive MMdd range, in calendar order; Capricorn wraps the
# year end and is listed with both of its ranges. Labels are the Chinese names.
ZODIAC_RANGES = (
    (120, 219, "水瓶座"),
    (220, 320, "双鱼座"),
    (321, 420, "白羊座"),
    (421, 521, "金牛座"),
    (522, 621, "双子座"),
    (622, 722, "巨蟹座"),
    (723, 823, "狮子座"),
    (824, 923, "处女座"),
    (924, 1023, "天秤座"),
    (1024, 1122, "天蝎座"),
    (1123, 1222, "射手座"),
    (1223, 1231, "摩蝎座"),
    (101, 119, "摩蝎座"),
)
ZODIAC_UNKNOWN = "未知"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to DATE; NULL unless eight digits forming a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL unless it is exactly that shape and a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def strict_int(c: Column | str) -> Column:
    """Text of ASCII digits only (no sign or blanks) to INT; NULL otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def int_or_default(c: Column | str, default: int = INT_SENTINEL) -> Column:
    """Digits-only text to INT, with ``default`` for anything else (blank, NaN, padded, too large)."""
    return F.coalesce(strict_int(c), F.lit(default))


def zodiac_sign(birthday: Column | str) -> Column:
    """Zodiac label of an eight-character birthday, from the integer of its last four characters."""
    b = _col(birthday)
    tail = F.substring(b, 5, 4)
    usable = (F.length(b) == 8) & tail.rlike(r"^[0-9]{4}\z")
    mmdd = tail.try_cast("int")
    expr = None
    for lo, hi, label in ZODIAC_RANGES:
        cond = usable & mmdd.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ZODIAC_UNKNOWN))


def local_seconds(epoch_s: Column | str, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch seconds shifted to a fixed-offset local wall clock (still counted in seconds)."""
    return _col(epoch_s) + F.lit(offset_s)


def local_date(epoch_s: Column | str, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of an epoch-seconds instant in a fixed-offset zone, independent of the session zone."""
    days = F.floor(local_seconds(epoch_s, offset_s) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_hhmm(epoch_s: Column | str, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """``hour * 100 + minute`` of an epoch-seconds instant in a fixed-offset zone."""
    sec_of_day = F.pmod(local_seconds(epoch_s, offset_s), F.lit(86400))
    hour = F.floor(sec_of_day / 3600)
    minute = F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60)
    return (hour * 100 + minute).cast("int")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday or Sunday (Spark's ``dayofweek``: 1 Sunday .. 7 Saturday)."""
    return F.dayofweek(_col(d)).isin(1, 7)


def is_holiday(d: Column | str, holidays: Iterable[str] = HOLIDAYS_2015) -> Column:
    """Weekend or one of the listed ``yyyy-MM-dd`` dates."""
    days = [F.lit(_dt.date.fromisoformat(h)) for h in holidays]
    return is_weekend(d) | _col(d).isin(*days)


def is_rest_time(hhmm: Column | str) -> Column:
    """Lunch break 12:00-14:00 inclusive, or evening from 19:00 on."""
    h = _col(hhmm)
    return h.between(1200, 1400) | (h >= 1900)


def is_night(hhmm: Column | str, until: int = 700) -> Column:
    """From midnight up to ``until`` (as ``HHmm``) inclusive."""
    return _col(hhmm) <= until


def flag(c: Column) -> Column:
    """Boolean to 0/1 integer, for features that feed models."""
    return c.cast("int")


def day_of_month(d: Column | str, shifted: bool = False) -> Column:
    """Day number of a date.

    ``shifted=True`` reproduces a legacy date construction that lands one month
    late, so days past the end of the next month roll over (31 March becomes 1).
    """
    d = _col(d)
    if not shifted:
        return F.dayofmonth(d)
    first_next = F.add_months(F.trunc(d, "month"), 1)
    return F.dayofmonth(F.date_add(first_next, F.dayofmonth(d) - 1))


def month_third(dom: Column | str) -> Column:
    """1 for days 1-10, 2 for 11-20, otherwise 3."""
    dom = _col(dom)
    return F.when(dom <= 10, 1).when(dom <= 20, 2).otherwise(3)


def prev_weekday(w: Column | str) -> Column:
    """Previous weekday on the cycle 1..7 (1 steps back to 7)."""
    return (_col(w) + 5) % 7 + 1


def next_weekday(w: Column | str) -> Column:
    """Next weekday on the cycle 1..7 (7 steps forward to 1)."""
    return _col(w) % 7 + 1


def seeded_uniform(seed: int, key: Column | str) -> Column:
    """Reproducible draw in [0, 1) for a row key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer over 2^32. It depends only on the key, never on partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def fill_default(c: Column | str, value) -> Column:
    """NULL replaced by ``value`` (0 for a missing count, 1 where a missing label
    means one play)."""
    return F.coalesce(_col(c), F.lit(value))


def tokens(line: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, as an array (empty for a blank line)."""
    return F.regexp_extract_all(_col(line), F.lit(r"\S+"), 0)


def contains_any(c: Column | str, needles: Sequence[str]) -> Column:
    """True when the text contains at least one of the literal substrings."""
    c = _col(c)
    expr = F.lit(False)
    for n in needles:
        expr = expr | c.contains(F.lit(n))
    return expr


def packed_id(col: str) -> F.Column:
    """A text id as bytes, half as long if it is lower-case hex. ``unpacked_id`` gives the text
    back; equal ids stay equal, others different."""
    text = F.col(col)
    is_hex = text.rlike(r"\A[0-9a-f]+\z") & (F.length(text) % 2 == 0)
    return F.when(is_hex, F.concat(F.lit(bytearray(b"\0")), F.unhex(text))).otherwise(F.concat(F.lit(bytearray(b"\1")), text.cast("binary")))


def unpacked_id(col: str) -> F.Column:
    """The text that ``packed_id`` made bytes of."""
    rest = F.expr(f"substring({col}, 2)")
    return F.when(F.expr(f"substring({col}, 1, 1)") == F.lit(bytearray(b"\0")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
