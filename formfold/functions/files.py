"""Names of stored upload files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_extension(name: Column) -> Column:
    """Text after the last '.', case kept; '' when there is no dot."""
    return F.coalesce(F.regexp_extract(name, r"\.([^.]*)\z", 1), F.lit(""))


def sanitize_file_name(raw: Column) -> Column:
    """Whitespace runs to '-', drop characters outside ``[A-Za-z0-9._-]``,
    then trim '.', '-' and '_' from both ends."""
    dashed = F.regexp_replace(raw, r"\s+", "-")
    kept = F.regexp_replace(dashed, r"[^A-Za-z0-9._-]", "")
    return F.regexp_replace(kept, r"\A[._-]+|[._-]+\z", "")
