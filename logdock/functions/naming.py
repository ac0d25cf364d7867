"""Column expressions for the naming conventions of device archives and logs.

Archive objects are named ``h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-{YYMMDD}-{suffix}.zip``
(the serial must agree in all three places, the match is case-sensitive and
not anchored at the end, so ``...zip.bak`` still counts). The main log of an
archive is stored as ``{YYYY-MM-DD}_combined_h19{sn}.txt``. All functions
return JVM-side column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive name convention. (?d) makes '.' stop only at '\n', as in Python and RE2.
ARCHIVE_PATTERN = r"(?d)^h19([0-9]+)/AllLogs-H19\1-NDS-WKS-SN\1-([0-9]{6})-.*\.zip"
# First calendar-looking date inside a member path.
MEMBER_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The device fleet: four-digit serials 2001..7000 inclusive.
FLEET_FIRST_SN = 2001
FLEET_LAST_SN = 7000
FLEET_SIZE = FLEET_LAST_SN - FLEET_FIRST_SN + 1
# Marker and extension of a main-log candidate member (both case-sensitive).
MAIN_LOG_MARKER = "Combined"
MAIN_LOG_EXTENSION = ".txt"
# Infix of stored log names and the default look-back of a search, in days.
LOG_NAME_INFIX = "_combined_"
DEFAULT_LOOKBACK_DAYS = 30


# The fleet serials 2001..7000 as a regular expression (exactly four digits).
FLEET_SERIAL_PATTERN = "200[1-9]|20[1-9][0-9]|2[1-9][0-9]{2}|[3-6][0-9]{3}|7000"


def archive_pattern(sn: str | None = None, day: str | None = None, fleet: bool = True) -> str:
    """The archive convention narrowed to one serial text or the fleet, and one day.

    One pattern decides membership, so a filter costs a single match per object.
    """
    import re

    if sn is not None:
        # A serial of other characters names no device; (?!) matches nothing.
        serial = sn if re.fullmatch("[0-9]+", sn) else "(?!)"
    elif fleet:
        serial = f"(?:{FLEET_SERIAL_PATTERN})"
    else:
        serial = "[0-9]+"
    days = re.escape(day) if day is not None else "[0-9]{6}"
    return rf"(?d)^h19({serial})/AllLogs-H19\1-NDS-WKS-SN\1-({days})-.*\.zip"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_serial(blob_name: Column | str) -> Column:
    """Serial of an archive name, or NULL when the name breaks the convention."""
    sn = F.regexp_extract(_col(blob_name), ARCHIVE_PATTERN, 1)
    return F.when(sn != "", sn)


def archive_day(blob_name: Column | str) -> Column:
    """``YYMMDD`` text of an archive name, or NULL when it breaks the convention."""
    day = F.regexp_extract(_col(blob_name), ARCHIVE_PATTERN, 2)
    return F.when(day != "", day)


def is_fleet_serial(sn: Column | str) -> Column:
    """Serial text of exactly four ASCII digits within the fleet range."""
    s = _col(sn)
    return (
        s.isNotNull()
        & (F.length(s) == 4)
        & s.rlike("^[0-9]{4}$")
        & s.between(str(FLEET_FIRST_SN), str(FLEET_LAST_SN))
    )


def is_main_log_candidate(member_name: Column | str, file_size: Column | str) -> Column:
    """Member that may be the main log: marker in the path, ``.txt`` end, not empty."""
    name = _col(member_name)
    return (
        name.contains(MAIN_LOG_MARKER)
        & name.endswith(MAIN_LOG_EXTENSION)
        & (_col(file_size) > 0)
    )


def member_date(member_name: Column | str) -> Column:
    """First ``YYYY-MM-DD`` in a member path, NULL when there is none."""
    return F.regexp_substr(_col(member_name), F.lit(MEMBER_DATE_PATTERN))


def device_folder(blob_name: Column | str) -> Column:
    """First path segment of an object name, such as ``h192001``."""
    return F.substring_index(_col(blob_name), "/", 1)


def log_name(log_date: Column | str, blob_name: Column | str) -> Column:
    """Stored name of a main log: ``{date}_combined_{device folder}.txt``."""
    return F.concat(
        _col(log_date), F.lit(LOG_NAME_INFIX), device_folder(blob_name), F.lit(MAIN_LOG_EXTENSION)
    )


def archive_prefix(sn: Column | str, day: Column | str) -> Column:
    """Object-name prefix under which a device's archives of one day are listed."""
    s = _col(sn)
    return F.concat(
        F.lit("h19"), s, F.lit("/AllLogs-H19"), s, F.lit("-NDS-WKS-SN"), s, F.lit("-"), _col(day)
    )


def default_day(day: Column | str, as_of: str) -> Column:
    """A NULL or empty day becomes ``as_of`` minus the look-back, as ``YYMMDD``."""
    fallback = F.date_format(
        F.date_sub(F.to_date(F.lit(as_of)), DEFAULT_LOOKBACK_DAYS), "yyMMdd"
    )
    return F.coalesce(F.nullif(_col(day), F.lit("")), fallback)


def resolve_day(day: str | None, as_of: str) -> str:
    """Python form of ``default_day`` for a single typed day."""
    import datetime as dt

    if day:
        return day
    back = dt.date.fromisoformat(as_of) - dt.timedelta(days=DEFAULT_LOOKBACK_DAYS)
    return back.strftime("%y%m%d")


def day_as_date(day: Column | str) -> Column:
    """``YYMMDD`` read as the date ``20YY-MM-DD``; NULL when not on the calendar."""
    return F.try_to_date(F.concat(F.lit("20"), _col(day)), "yyyyMMdd")


def day_as_iso(day: Column | str) -> Column:
    """``YYMMDD`` written as ``20YY-MM-DD`` text, without a calendar check."""
    d = _col(day)
    return F.concat(
        F.lit("20"), F.substring(d, 1, 2), F.lit("-"), F.substring(d, 3, 2), F.lit("-"),
        F.substring(d, 5, 2),
    )


def file_extension(member_name: Column | str) -> Column:
    """Text after the last '.' of the final path segment, '' when it has none."""
    segment = F.substring_index(_col(member_name), "/", -1)
    return F.when(segment.contains("."), F.substring_index(segment, ".", -1)).otherwise(F.lit(""))


def final_segment(name: Column | str) -> Column:
    """Final '/'-separated segment of an object name."""
    return F.substring_index(_col(name), "/", -1)


def is_hidden(name: Column | str) -> Column:
    """Object whose final segment starts with '.' or '_' (hidden to Spark readers)."""
    seg = final_segment(name)
    return seg.startswith(".") | seg.startswith("_")
