"""tablesmith: profiling, data-quality checks and table cleaning on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and executors run it; the only data that
reaches the Python driver is small control data (rule and job definitions, one
aggregate row of statistics).

Subpackages:

* ``sources``   - reading and replacing tables, append-only logs, CSV export,
                  table inventory, and loading rule and job definitions.
* ``functions`` - reusable Column expressions (percentages, strict parsers,
                  text forms of values, type selection).
* ``operators`` - column profiling, profile-store findings, quality checks,
                  cleaning transformations, run-log folding and reports.
* ``plans``     - end-to-end jobs that read, transform, write and log.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
