"""Column expressions that validate typed harvest requests.

Requests carry what an operator typed: a serial, a ``YYMMDD`` day and a cap,
all as text. Checks run in order (serial, day, cap) and the first failure is
the reject reason. Nothing is trimmed; only ASCII digits count as digits.
``\\z`` anchors at the true end, since ``$`` in Java also accepts a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logdock.functions import naming as N

INVALID_SERIAL = "invalid_serial"
INVALID_DAY = "invalid_day"
INVALID_CAP = "invalid_cap"

_DIGITS = r"^[0-9]+\z"
_SIX_DIGITS = r"^[0-9]{6}\z"


def serial_ok(sn: Column) -> Column:
    """NULL, or ASCII digits whose value lies within the fleet range."""
    stripped = F.regexp_replace(sn, r"^0+", "")
    in_range = (F.length(stripped) <= 4) & F.coalesce(
        F.when(stripped == "", F.lit(False)).otherwise(
            stripped.try_cast("int").between(N.FLEET_FIRST_SN, N.FLEET_LAST_SN)
        ),
        F.lit(False),
    )
    return sn.isNull() | (sn.rlike(_DIGITS) & in_range)


def day_ok(day: Column) -> Column:
    """NULL, empty, or exactly six ASCII digits (no calendar check)."""
    return day.isNull() | (day == "") | day.rlike(_SIX_DIGITS)


def cap_value(cap: Column) -> Column:
    """Integer value of an all-digit cap below 2^63, else NULL."""
    stripped = F.regexp_replace(cap, r"^0+", "")
    return F.when(
        cap.rlike(_DIGITS),
        F.when(stripped == "", F.lit(0).cast("bigint")).otherwise(
            F.when(F.length(stripped) <= 19, stripped.try_cast("bigint"))
        ),
    )


def cap_ok(cap: Column) -> Column:
    """NULL, or ASCII digits whose value is below 2^63."""
    return cap.isNull() | cap_value(cap).isNotNull()


def reject_reason(sn: Column, day: Column, cap: Column) -> Column:
    """First failed check, or NULL for a valid request."""
    return (
        F.when(~serial_ok(sn), F.lit(INVALID_SERIAL))
        .when(~day_ok(day), F.lit(INVALID_DAY))
        .when(~cap_ok(cap), F.lit(INVALID_CAP))
    )
