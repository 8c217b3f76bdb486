"""How likely unfinished applicants are to finish, from their answers to the first form."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.text import trimmed
from formfold.operators.accept import pending_applications
from formfold.sources.storage import materialize

ANSWERS = (
    "basic_purpose_of_funding",
    "basic_desired_amount",
    "basic_years_in_business",
    "basic_business_type",
    "basic_industry_parent",
    "basic_credit_score",
    "basic_how_soon",
)
MIN_AGE_DAYS = 7
PENALTY = 0.005  # times the sum of squared weights


def score_leads(apps: DataFrame, as_of: Column) -> DataFrame:
    """``(submission_id, score)``: the probability of finishing for each pending application that has not.

    A logistic regression with one indicator per answer is fitted to all applications
    created a week or more before ``as_of`` (a UTC wall time), as younger ones may still
    finish. Finished means that the last step's file is there. Applications with equal
    answers are counted first and weighted by their number. Answers that the fit never saw
    add nothing. If all fitted applications are finished the score is 1, if none is 0, and
    NULL if there are none.
    """
    answers = F.array(*(F.concat(F.lit(f"{c}="), F.lower(trimmed(F.col(c)))) for c in ANSWERS))
    finished = F.coalesce(F.col("voided_check") != "", F.lit(False)).cast("double")
    rows = apps.select("submission_id", "status", "created_at", answers.alias("answers"), finished.alias("finished"))
    old = rows.where(F.col("created_at") <= as_of - F.make_dt_interval(F.lit(MIN_AGE_DAYS)))
    counted = materialize(old.groupBy("answers", "finished").agg(F.count("*").cast("double").alias("n")), "answers")
    leads = pending_applications(rows).where("finished = 0")

    outcomes = [r.finished for r in counted.select("finished").distinct().collect()]
    if len(outcomes) < 2:
        return leads.select("submission_id", F.lit(outcomes[0] if outcomes else None).cast("double").alias("score"))
    n_answers = counted.select(F.explode("answers")).distinct().count()
    indicators = CountVectorizer(inputCol="answers", outputCol="indicators", binary=True, vocabSize=n_answers).fit(counted)
    # Spark halves the penalty on the squared weights.
    regression = LogisticRegression(
        featuresCol="indicators", labelCol="finished", weightCol="n", regParam=2 * PENALTY,
        standardization=False, tol=1e-10, maxIter=1000,
    )
    scored = regression.fit(indicators.transform(counted)).transform(indicators.transform(leads))
    return scored.select("submission_id", vector_to_array("probability")[1].alias("score"))
