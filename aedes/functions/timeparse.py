"""ISO-8601 text to local wall-clock ``timestamp_ntz``.

Offset-bearing times are converted to the local zone (Singapore, UTC+8, which
has no daylight saving); times without an offset are taken as local already.
The arithmetic is done on the text itself, so the result never depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MINUTES = 8 * 60

# An offset only follows a time of day, so the day of a plain date is not taken for one.
_OFFSET = r"(?<=[T ][0-9:.]{2,18})(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)$"


def parse_iso_local(text: Column, fallback: Column, local_offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Parse ISO text to local time; null, empty or unparseable text gives ``fallback``."""
    suffix = F.regexp_extract(text, _OFFSET, 1)
    has_offset = suffix != F.lit("")
    base = F.regexp_replace(text, _OFFSET, "")
    # The compact form 20260501T080000 becomes the one with separators.
    base = F.regexp_replace(base, r"^([0-9]{4})([0-9]{2})([0-9]{2})(?=T|$)", "$1-$2-$3")
    base = F.regexp_replace(base, r"(?<=T)([0-9]{2})([0-9]{2})(?=$|[0-9])", "$1:$2")
    base = F.regexp_replace(base, r"(?<=T[0-9]{2}:[0-9]{2})([0-9]{2})", ":$1")
    local = F.when(base.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)?$"),
                   base.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(suffix, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(suffix, r"[^0-9]", "")
    off_h = F.coalesce(F.substring(digits, 1, 2).try_cast("int"), F.lit(0))
    off_m = F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).try_cast("int"), F.lit(0))
    offset_minutes = sign * (off_h * 60 + off_m)
    shift = F.make_dt_interval(mins=F.lit(local_offset_minutes) - offset_minutes)
    parsed = F.when(has_offset, local + shift).otherwise(local)
    return F.coalesce(parsed, fallback)
