"""Reading the quality-result log and the job run log.

*Result log.* Rows repeating a ``result_id`` are copies of one result, so each
report counts a result once. Deduplication is a hash aggregate on
``result_id`` (each id has at most a handful of copies, so no key is hot).

*Run log.* The run log holds snapshots: a RUNNING row when a run starts and a
SUCCESS or FAILED row with the same ``execution_id`` when it ends, possibly
delivered twice. The state of a run is its end snapshot if it has one, else its
start snapshot. Folding is a grouped ``max`` over the row keyed by ``execution_id`` with
map-side partial aggregation; no sort and no window are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.latest import greatest_per_group

RUN_COLUMNS = [
    "execution_id", "job_id", "started_at", "completed_at", "status", "rows_processed",
    "rows_affected", "error_message", "execution_time_seconds",
]
JOINED_RESULT_COLUMNS = [
    "result_id", "check_name", "table_name", "column_name", "check_type", "status",
    "records_checked", "records_failed", "failure_rate", "execution_time", "severity",
]
HISTORY_COLUMNS = [
    "execution_id", "job_name", "started_at", "completed_at", "status", "rows_processed",
    "rows_affected", "execution_time_seconds", "error_message",
]


def distinct_results(results: DataFrame) -> DataFrame:
    """The result log with each ``result_id`` once."""
    return results.dropDuplicates(["result_id"])


def joined_results(results: DataFrame, rules: DataFrame, distinct: bool = True) -> DataFrame:
    """Results (each once, unless ``distinct`` is False) with their rule's fields;
    results of deleted rules drop out.

    Copies of a result are equal rows, so they are removed from the columns in use, and
    filters on these reach the scan. Spark broadcasts the rules while they are small,
    and splits busy rules otherwise.
    """
    rule_side = rules.select("check_id", "check_name", "table_name", "column_name", "check_type",
                             "severity")
    if distinct:
        results = results.select("check_id", *[c for c in JOINED_RESULT_COLUMNS if c in results.columns]).distinct()
    return results.join(rule_side, "check_id", "inner")


def snapshot_priority(status: Column) -> Column:
    """End snapshots outrank start snapshots."""
    return F.when(status.isin("SUCCESS", "FAILED"), F.lit(1)).otherwise(F.lit(0))


FOLD_COLUMNS = ["execution_id", "status", "completed_at"]


def run_state(runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``execution_id``: its end snapshot if any, else its start snapshot.

    Ties between snapshots of equal rank are broken on the snapshot's own values,
    so the fold is deterministic and can be applied again to its own output.
    With ``columns``, only those columns (plus the ones the fold needs) are
    carried through the shuffle, e.g. to leave long error texts behind.
    """
    if columns is not None:
        runs = runs.select(*FOLD_COLUMNS, *[c for c in columns if c not in FOLD_COLUMNS])
    order = [snapshot_priority(F.col("status")), F.col("completed_at"), F.col("status")]
    return greatest_per_group(runs, ["execution_id"], order)


def joined_runs(runs: DataFrame, jobs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Folded runs with their job's name; runs of deleted jobs drop out.

    Runs of unknown jobs are dropped before the fold (a semi-join against the
    job ids), so the shuffle carries only runs that can appear.
    """
    job_side = jobs.select("job_id", "job_name")
    known = runs.join(job_side.select("job_id"), "job_id", "left_semi")
    keep = None if columns is None else list(dict.fromkeys(["job_id", *columns]))
    return run_state(known, keep).join(job_side, "job_id", "inner")
