"""formfold: a Spark engine for multi-step application forms.

It turns raw form posts, uploaded files and back-office accept requests into
one current application row per key (last write wins per column), with
cleansing, validation, exports and streaming upkeep, all as DataFrame jobs.
"""

__version__ = "0.1.0"
