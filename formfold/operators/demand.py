"""Where demand for funding comes from, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.text import trimmed
from formfold.operators.ranking import dense_positions
from formfold.schema import ACCEPTED, STATE_CODES

DIMENSIONS = ["month", "industry", "state"]


def state_code(c: Column) -> Column:
    """A state in upper case, full names as their two-letter codes; '' for NULL."""
    name = F.upper(trimmed(c))
    codes = F.create_map(*(F.lit(x) for state, code in STATE_CODES.items() for x in (state.upper(), code)))
    return F.coalesce(F.try_element_at(codes, name), name)


def amount(c: Column) -> Column:
    """A typed amount without '$', commas and white space; NULL if it is no plain number."""
    text = F.regexp_replace(c, r"(?U)[$,\s]", "")
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.cast("double"))


def _same_cell(a: DataFrame, b: DataFrame) -> list[Column]:
    return [a[d].eqNullSafe(b[d]) for d in DIMENSIONS]


def _medians(cells: DataFrame) -> DataFrame:
    """The exact median deposit of each cell.

    All values are put in one global order, cell by cell; the middle of a cell is then
    found by its position. So no task holds a whole cell, not even the grand total.
    """
    values = cells.where("deposits IS NOT NULL").select(*DIMENSIONS, "deposits", "submission_id")
    ranked = dense_positions(values, [*DIMENSIONS, "deposits", "submission_id"], "position")
    spans = ranked.groupBy(*DIMENSIONS).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    middle = F.expr("explode(array(first + (n - 1) div 2, first + n div 2))")
    return (
        spans.select(*DIMENSIONS, middle.alias("position"))
        .join(ranked.select("position", "deposits"), "position")
        .groupBy(*DIMENSIONS)
        .agg(F.avg("deposits").alias("median_deposits"))
    )


def funding_demand(apps: DataFrame) -> DataFrame:
    """``(month, industry, state, n_applications, n_accepted, median_deposits)`` for every
    combination of the three that occurs, and for every combination of any two, one or none.

    Columns that a row sums over are NULL; unknown industries and states are ''. Deposits
    that are no plain amount are left out of the median, which is NULL where none is left.
    """
    rows = apps.select(
        "submission_id",
        F.to_date(F.date_trunc("month", "created_at")).alias("_month"),
        F.lower(trimmed(F.col("basic_industry_parent"))).alias("_industry"),
        state_code(F.col("business_state")).alias("_state"),
        F.coalesce(F.col("status") == ACCEPTED, F.lit(False)).cast("bigint").alias("accepted"),
        amount(F.col("basic_last_3_months_avg_deposit_volume")).alias("deposits"),
    )
    levels = [
        F.struct(*((F.col(f"_{d}") if kept else F.lit(None)).alias(d) for d, kept in zip(DIMENSIONS, level, strict=True)))
        for level in product((True, False), repeat=len(DIMENSIONS))
    ]
    cells = rows.select("submission_id", "accepted", "deposits", F.inline(F.array(*levels)))
    counts = cells.groupBy(*DIMENSIONS).agg(F.count("*").alias("n_applications"), F.sum("accepted").alias("n_accepted"))
    medians = _medians(cells)
    return counts.join(medians, _same_cell(counts, medians), "left").select(
        *(counts[d] for d in DIMENSIONS), "n_applications", "n_accepted", "median_deposits"
    )
