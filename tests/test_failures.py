"""Jobs survive tasks that fail part-way (as when an executor is lost)."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys, tempfile
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import functions as F
    from tablesmith.session import build_session
    from tablesmith.plans import cleaning_jobs
    from tablesmith.sources.tables import TableStore

    # local mode with up to three attempts per task
    spark = build_session("local[4,3]", shuffle_partitions=4)
    spark.sparkContext.setLogLevel("OFF")
    work = sys.argv[2]
    src = os.path.join(work, "src")
    spark.range(0, 20000, numPartitions=8).select(
        (F.col("id") % 1000).alias("k"), F.col("id").alias("v")).write.parquet(os.path.join(src, "events.parquet"))

    def flaky(batches):
        ctx = TaskContext.get()
        for pdf in batches:
            if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
                open(os.path.join(work, f"failed-{ctx.stageId()}-{ctx.partitionId()}"), "w").close()
                raise RuntimeError("simulated loss of the task's executor")
            yield pdf

    store = TableStore(spark, [src], write_dir=os.path.join(work, "out"))
    flaky_events = store.read("events").mapInPandas(flaky, "k LONG, v LONG")
    store.replace(flaky_events, "events_flaky")
    out = cleaning_jobs.deduplicate_table(store, "events_flaky", "events_flaky", ["k"])
    table = store.read("events_flaky")
    print("RESULT", out.rows_before, out.rows_after, table.count(), table.select("k").distinct().count())
''')


def test_jobs_survive_failed_task_attempts(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, scratch], capture_output=True, text=True,
                          timeout=600)
    lines = [ln for ln in done.stdout.splitlines() if ln.startswith("RESULT")]
    assert lines, done.stderr[-3000:]
    assert lines[0].split()[1:] == ["20000", "1000", "1000", "1000"]
    assert [f for f in os.listdir(scratch) if f.startswith("failed-")], "no task attempt failed"
