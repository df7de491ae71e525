"""Event-time parsing and the date parts used for folder and file names.

Every result is ``TIMESTAMP_NTZ`` arithmetic, so nothing depends on the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_refinery.functions.text import strip_space

_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ISO_LOCAL = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?$"
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _clock(y, mo, d, h, mi, s, frac) -> Column:
    """A wall-clock time from text parts; NULL for impossible dates and times."""
    seconds = F.concat(s, F.coalesce(frac, F.lit(""))).try_cast("decimal(8,6)")
    ok = (h.try_cast("int") < 24) & (mi.try_cast("int") < 60) & (s.try_cast("int") < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
            h.try_cast("int"), mi.try_cast("int"), seconds,
        ),
    )


def parse_event_time(c: Column) -> Column:
    """Event text to a UTC ``TIMESTAMP_NTZ``.

    Accepts ``YYYY-MM-DD[T| ]HH:MM:SS[.f{1,6}][Z|+HH:MM|-HH:MM]`` and ``DD/MM/YYYY HH:MM:SS``,
    ignoring surrounding white space. Text without a zone is already UTC; an offset is
    subtracted. Anything else gives NULL.
    """
    t = strip_space(c)
    iso = t.rlike(_ISO)
    # Spark's cast reads these shapes; spelling out the parts makes code too long for Java to compile
    local = F.regexp_extract(t, r"^.{19}(\.[0-9]+)?", 0).try_cast("timestamp_ntz")
    zone = F.regexp_extract(F.substring(t, 20, 13), r"[Z+-].*$", 0)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    offset_s = F.when(
        F.length(zone) == 6,
        F.when((off_h < 24) & (off_m < 60), sign * (off_h * 3600 + off_m * 60)),
    ).when(F.length(zone) <= 1, F.lit(0))
    iso_utc = F.timestamp_add("SECOND", -offset_s, local)
    dmy = t.rlike(_DAY_FIRST)
    day = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    day_first = F.concat(day, F.substring(t, 11, 9)).try_cast("timestamp_ntz")
    return F.when(iso, iso_utc).when(dmy, day_first)


def strict_local_time(c: Column) -> Column:
    """Event text read as local time only when exactly ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]``."""
    frac = F.nullif(_part(c, _ISO_LOCAL, 7), F.lit(""))
    return F.when(c.rlike(_ISO_LOCAL), _clock(*(_part(c, _ISO_LOCAL, i) for i in range(1, 7)), frac))


def epoch_seconds(ntz: Column) -> Column:
    """Whole seconds from 1970-01-01T00:00:00 to a wall-clock time on the same clock."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ntz) / F.lit(1_000_000)).cast("bigint")


def epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01T00:00:00 on the same clock."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ntz)


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """Wall-clock time that lies the given seconds after 1970-01-01T00:00:00."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def with_date_parts(df: DataFrame, time_col: str, prefix: str = "") -> DataFrame:
    """Append zero-padded ``ano``, ``mes``, ``dia`` text and ``epoch`` seconds of a wall-clock time."""
    ts = F.col(time_col)
    return df.withColumns(
        {
            f"{prefix}ano": F.date_format(ts, "yyyy"),
            f"{prefix}mes": F.date_format(ts, "MM"),
            f"{prefix}dia": F.date_format(ts, "dd"),
            f"{prefix}epoch": epoch_seconds(ts),
        }
    )
