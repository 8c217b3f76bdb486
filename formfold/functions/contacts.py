"""E-mail check of the basic form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML standard's "valid e-mail address" pattern, anchored to the whole text.
_LABEL = r"[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
EMAIL_PATTERN = r"\A[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@" + _LABEL + r"(?:\." + _LABEL + r")*\z"
# ASCII whitespace as the HTML standard strips it: tab, LF, FF, CR, space.
_EDGE_SPACE = r"\A[\t\n\f\r ]+|[\t\n\f\r ]+\z"


def email_valid(c: Column) -> Column:
    """True iff the trimmed value is non-empty and a valid e-mail address."""
    trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.coalesce((F.length(trimmed) > 0) & trimmed.rlike(EMAIL_PATTERN), F.lit(False))
