"""Coercions from JSON text leaves to typed values.

Messages are parsed with text leaves, so a JSON number arrives as its own text
and a JSON string arrives unquoted.  These column expressions turn that text into
typed values by explicit rules, all JVM-side built-ins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"


def absent_message(value: Column) -> Column:
    """True for a message that carries nothing: SQL null, empty text or ``null``."""
    return value.isNull() | (value == F.lit("")) | (value == F.lit("null"))


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """A JSON integer or integer text within the range of ``type_name``, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def truncated_long(text: Column) -> Column:
    """A JSON number or numeric text truncated toward zero to bigint.

    Goes through ``decimal(38,18)`` so that ``"12.7"`` gives 12, ``"5e3"`` gives
    5000 and integers above 2^53 stay exact.  ``NaN``, booleans, junk and values
    beyond 64 bits give null.
    """
    return text.try_cast("decimal(38,18)").try_cast("bigint")


# Date-time text accepted as a sample time: ``yyyy-MM-dd HH:mm:ss`` or ISO-8601
# with a ``T``, optional fraction and optional zone (``Z`` or an offset).
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
HAS_ZONE = r":[0-9.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def utc_timestamp(text: Column) -> Column:
    """Parse sample-time text; zone-less text is read as UTC, a given zone is honoured.

    The result does not depend on the session time zone: a missing zone is made
    explicit before the cast.
    """
    text = F.regexp_replace(text, "T([0-9]{2}:[0-9]{2})(?![0-9:])", "T$1:00")
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATETIME_TEXT), zoned.try_cast("timestamp"))


def millis_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; times outside the years 1 to 9999 become the nearest second within them."""
    return F.timestamp_millis(F.greatest(F.lit(-62135596800000), F.least(F.lit(253402300799000), ms)))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating microseconds)."""
    return F.unix_millis(ts)
