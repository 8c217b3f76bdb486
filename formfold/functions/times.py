"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """The UTC wall time of an instant, as ``timestamp_ntz``.

    ``cast(ts as timestamp_ntz)`` renders in the session zone; converting
    from the session zone to UTC makes the result the same in every session.
    """
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
