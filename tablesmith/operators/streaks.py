"""Runs of consecutive failures per rule, without gathering a rule in one task.

"Longest run of consecutive FAILED results" needs each rule's results in time
order. A window partitioned by rule would sort a busy rule's entire history in
one task. Instead the log is range-partitioned on (rule, time, id), so a busy
rule is spread over many partitions in order, and each partition is summarised
per rule in one pass:

    n        results in the segment
    prefix   FAILED results before the first other result
    suffix   FAILED results after the last other result
    best     longest FAILED run inside the segment

Segment summaries combine associatively, left to right:

    prefix = A.prefix           if A is not all FAILED else A.n + B.prefix
    suffix = B.suffix           if B is not all FAILED else B.n + A.suffix
    best   = max(A.best, B.best, A.suffix + B.prefix)

so per rule the (at most one per partition) summaries are collected, sorted by
partition and folded with Spark's ``aggregate`` function. Repeated deliveries
of a result share their sort key, land in the same partition next to each
other, and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "check_id STRING, part INT, n LONG, prefix LONG, suffix LONG, best LONG"


def _summaries(batches):
    """Per partition: one summary per rule segment (rows arrive sorted)."""
    import numpy as np
    import pandas as pd

    state = None  # [check_id, part, n, prefix, suffix, best, last_result_id]

    def emit(s):
        return (s[0], s[1], s[2], s[3], s[4], s[5])

    out = []
    for pdf in batches:
        if pdf.empty:
            continue
        for check_id, g in pdf.groupby("check_id", sort=False):
            ids = g["result_id"].to_numpy()
            failed = (g["status"].to_numpy() == "FAILED")
            keep = np.ones(len(ids), dtype=bool)
            keep[1:] = ids[1:] != ids[:-1]
            if state is not None and state[0] == check_id and len(ids) and ids[0] == state[6]:
                keep[0] = False
            failed = failed[keep]
            part = int(g["part"].iloc[0])
            last_id = ids[-1] if len(ids) else None
            n = len(failed)
            if n:
                not_failed = np.flatnonzero(~failed)
                prefix = n if not len(not_failed) else int(not_failed[0])
                suffix = n if not len(not_failed) else int(n - 1 - not_failed[-1])
                edges = np.diff(np.concatenate(([0], failed.astype(np.int8), [0])))
                starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                best = int((ends - starts).max()) if len(starts) else 0
            else:
                prefix = suffix = best = 0
            if state is not None and state[0] == check_id:
                a_all = state[3] == state[2]
                b_all = prefix == n
                state = [check_id, part, state[2] + n,
                         state[3] + prefix if a_all else state[3],
                         suffix + state[4] if b_all else suffix,
                         max(state[5], best, state[4] + prefix), last_id]
            else:
                if state is not None:
                    out.append(emit(state))
                state = [check_id, part, n, prefix, suffix, best, last_id]
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=["check_id", "part", "n", "prefix", "suffix", "best"])
            out = []
    if state is not None:
        out.append(emit(state))
    if out:
        yield pd.DataFrame(out, columns=["check_id", "part", "n", "prefix", "suffix", "best"])


def failure_streaks(results: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per rule with timed results: results (each once), the longest run of
    consecutive FAILED results, and the run still open at its latest result."""
    timed = (results.where(F.col("execution_time").isNotNull())
             .select("check_id", "execution_time", "result_id", "status"))
    n = partitions or int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (timed.repartitionByRange(n, "check_id", "execution_time", "result_id")
               .sortWithinPartitions("check_id", "execution_time", "result_id")
               .withColumn("part", F.spark_partition_id()))
    segments = ordered.mapInPandas(_summaries, SEGMENT_SCHEMA)

    def combine(acc, seg):
        a_all = acc["prefix"] == acc["n"]
        b_all = seg["prefix"] == seg["n"]
        return F.struct(
            (acc["n"] + seg["n"]).alias("n"),
            F.when(a_all, acc["n"] + seg["prefix"]).otherwise(acc["prefix"]).alias("prefix"),
            F.when(b_all, seg["n"] + acc["suffix"]).otherwise(seg["suffix"]).alias("suffix"),
            F.greatest(acc["best"], seg["best"], acc["suffix"] + seg["prefix"]).alias("best"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("prefix"),
                    F.lit(0).cast("long").alias("suffix"), F.lit(0).cast("long").alias("best"))
    folded = (segments.groupBy("check_id")
              .agg(F.sort_array(F.collect_list(F.struct("part", "n", "prefix", "suffix", "best"))).alias("segs"))
              .select("check_id", F.aggregate("segs", zero, combine).alias("t")))
    return folded.select("check_id", F.col("t.n").alias("result_count"),
                         F.col("t.best").alias("longest_failed_streak"),
                         F.col("t.suffix").alias("current_failed_streak"))


def rule_failure_streaks(rules: DataFrame, results: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every stored rule with its failure streaks (zeros for rules without results)."""
    streaks = failure_streaks(results, partitions)
    return (rules.select("check_id", "check_name", "table_name")
            .join(streaks, "check_id", "left")
            .select("check_id", "check_name", "table_name",
                    F.coalesce("result_count", F.lit(0)).alias("result_count"),
                    F.coalesce("longest_failed_streak", F.lit(0)).alias("longest_failed_streak"),
                    F.coalesce("current_failed_streak", F.lit(0)).alias("current_failed_streak")))
