"""Browser-key sessions that last a fixed time from when the key was minted.

Rule: per browser, in ``(ts, tie)`` order, the first event starts a session;
an event at least ``hours`` after the current session's start starts the
next one. Reuse does not extend a session. This is neither a gap session
nor a tumbling window, and each start depends on the one before it.

The job stays distributed even when one browser holds a large share of all
events:

1. ``next(x)``: the first event at least ``hours`` after event ``x``. Found
   inside hour buckets with a running window (each bucket is one partition
   group), falling back to the first event of the first later non-empty
   bucket from a per-browser table of buckets (bounded by the time span, not
   by the event count).
2. Session starts are the chain ``s0, next(s0), next(next(s0)), ...``. The
   chain is collected by pointer doubling: jump tables ``next^(2^j)`` are
   self-joins on the event id, and the set of starts doubles each round, so
   ``log2(sessions per browser)`` rounds suffice; that count is bounded
   from each browser's time span before the first round. Each round is written to
   the shared checkpoint folder, which cuts the lineage.
3. Every event belongs to the latest start at or before it. Starts are at
   least ``hours`` apart, so at most one start falls in each ``hours``-long
   bucket, and an event's start lies in its own bucket or the one before:
   an equi-join on ``(browser, bucket)`` finds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.sources.storage import materialize

_US_PER_HOUR = 3600 * 1_000_000


def _next_events(keyed: DataFrame, hours: int) -> DataFrame:
    """``(_s, _next struct<t, s>)``: each event's successor ``hours`` later."""
    ttl = hours * _US_PER_HOUR
    queries = keyed.select(
        "_k",
        (F.col("_b") + hours).alias("_bucket"),
        (F.col("_us") + ttl).alias("_time"),
        F.lit(0).alias("_kind"),
        F.col("_s").alias("_src"),
        F.lit(None).cast("struct<t:bigint,s:bigint>").alias("_cand"),
    )
    points = keyed.select(
        "_k",
        F.col("_b").alias("_bucket"),
        F.col("_us").alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_src"),
        F.struct(F.col("_us").alias("t"), F.col("_s").alias("s")).alias("_cand"),
    )
    # Descending order: the events at or after a query time precede it, and
    # a running minimum over them is computed incrementally.
    w = (
        Window.partitionBy("_k", "_bucket")
        .orderBy(F.desc("_time"), F.desc("_kind"), F.desc("_cand"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = (
        queries.unionByName(points)
        .withColumn("_within", F.min("_cand").over(w))
        .where(F.col("_kind") == 0)
        .select(F.col("_src").alias("_s"), "_within")
    )
    buckets = keyed.groupBy("_k", "_b").agg(
        F.min(F.struct(F.col("_us").alias("t"), F.col("_s").alias("s"))).alias("_first")
    )
    later_w = (
        Window.partitionBy("_k").orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, -(hours + 1))
    )
    later = buckets.withColumn("_later", F.min("_first").over(later_w)).select("_k", "_b", "_later")
    return (
        keyed.select("_k", "_b", "_s")
        .join(within, "_s", "left")
        .join(later, ["_k", "_b"], "left")
        .select("_s", F.coalesce("_within", "_later").alias("_next"))
    )


def doubling_rounds(keyed: DataFrame, hours: int) -> int:
    """Rounds of pointer doubling that reach every start of every browser.

    Starts are at least ``hours`` apart, so a browser whose events span
    ``d`` has at most ``floor(d / hours) + 1`` sessions, and ``r`` rounds
    reach the first ``2**r`` starts of each chain. One number through the
    driver, from one aggregate.
    """
    ttl = hours * _US_PER_HOUR
    longest = (
        keyed.groupBy("_k")
        .agg((F.floor((F.max("_us") - F.min("_us")) / ttl) + 1).alias("_n"))
        .agg(F.max("_n"))
        .first()[0]
    )
    return (int(longest) - 1).bit_length() if longest else 0


def session_starts(keyed: DataFrame, hours: int) -> DataFrame:
    """``(_k, _s, _us)`` of every session start, by pointer doubling.

    The number of rounds is bounded up front (``doubling_rounds``), so no
    round needs a count to see whether the set of starts still grows.
    """
    rounds = doubling_rounds(keyed, hours)
    jump = materialize(_next_events(keyed, hours).select("_s", F.col("_next.s").alias("_to")), "session-jumps")
    starts = keyed.groupBy("_k").agg(
        F.min(F.struct(F.col("_us").alias("t"), F.col("_s").alias("s"))).alias("_f")
    ).select(F.col("_f.s").alias("_s"))
    for done in range(1, rounds + 1):
        reached = starts.join(jump, "_s").where(F.col("_to").isNotNull()).select(F.col("_to").alias("_s"))
        starts = materialize(starts.unionByName(reached), "session-starts")
        if done < rounds:
            nxt = jump.select(F.col("_s").alias("_mid"), F.col("_to").alias("_to2"))
            jump = materialize(
                jump.join(nxt, jump["_to"] == nxt["_mid"], "left").select("_s", F.col("_to2").alias("_to")),
                "session-jumps",
            )
    return keyed.join(starts, "_s").select("_k", "_s", "_us")


def sessionize(df: DataFrame, key: str, ts: str, tie: str, hours: int = 24) -> DataFrame:
    """Add ``session_no`` (from 1 per key), ``session_start`` and
    ``session_start_id`` (the ``tie`` value of the session's first event).

    ``tie`` must be unique per row. Rows with a NULL key are sessions of one.
    """
    bucket_us = hours * _US_PER_HOUR
    base = df.withColumn("_k", F.col(key)).withColumn("_s", F.col(tie)).withColumn("_us", F.unix_micros(ts))
    keyed = materialize(
        base.where(F.col("_k").isNotNull()).select(
            "_k", "_s", "_us", F.floor(F.col("_us") / _US_PER_HOUR).alias("_b")
        ),
        "session-events",
    )
    starts = session_starts(keyed, hours)
    numbered = starts.withColumn(
        "session_no", F.row_number().over(Window.partitionBy("_k").orderBy("_us", "_s"))
    ).withColumn("_d", F.floor(F.col("_us") / bucket_us))
    # At most one start per bucket: an event's start is its own bucket's
    # start (if not after the event) or else the previous bucket's.
    st = F.struct(F.col("_us").alias("t"), F.col("_s").alias("s"), F.col("session_no").alias("n"))
    cur = numbered.select("_k", "_d", st.alias("_cur"))
    prev = numbered.select("_k", (F.col("_d") + 1).alias("_d"), st.alias("_prev"))
    rows = base.where(F.col("_k").isNotNull()).withColumn("_d", F.floor(F.col("_us") / bucket_us))
    own = F.struct(F.col("_us").alias("t"), F.col("_s").alias("s"))
    cur_applies = F.col("_cur").isNotNull() & (F.struct(F.col("_cur.t"), F.col("_cur.s")) <= own)
    chosen = F.when(cur_applies, F.col("_cur")).otherwise(F.col("_prev"))
    keyed_out = (
        rows.join(cur, ["_k", "_d"], "left")
        .join(prev, ["_k", "_d"], "left")
        .withColumn("_st", chosen)
        .select(
            *df.columns,
            F.col("_st.n").cast("int").alias("session_no"),
            F.timestamp_micros(F.col("_st.t")).alias("session_start"),
            F.col("_st.s").alias("session_start_id"),
        )
    )
    single = base.where(F.col("_k").isNull()).select(
        *df.columns,
        F.lit(1).alias("session_no"),
        F.col(ts).cast("timestamp").alias("session_start"),
        F.col(tie).alias("session_start_id"),
    )
    return keyed_out.unionByName(single)
