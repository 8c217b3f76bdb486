"""Column expressions: the per-value rules of the forms and the intake server.

Every function takes and returns a ``Column`` built from Spark's own
functions, so the rules run inside whole-stage code generation and can be
used in ``select``/``withColumn`` on tables of any size.
"""

from formfold.functions.keys import clean_key
from formfold.functions.contacts import email_valid
from formfold.functions.files import file_extension, sanitize_file_name
from formfold.functions.times import utc_wall

__all__ = [
    "clean_key",
    "email_valid",
    "file_extension",
    "sanitize_file_name",
    "utc_wall",
]
