"""Ready-made queries over a folder holding the workload's tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<name>.parquet`` and returns a DataFrame. They fix the parameters
of the everyday reports (which table, which columns, the reporting time) and
delegate all work to the operators and jobs, so they double as usage examples.

Jobs that write (profile, check, clean, load, export) put their outputs in a
fresh run folder under ``<spark.checkpoint.dir>/tablesmith/``, the cluster's
shared folder, and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import select_by_type as _select_by_type
from tablesmith.operators import checks, cleaning, formats, profile_store, profiling, references, reports, streaks, suggestions
from tablesmith.operators.run_log import (
    HISTORY_COLUMNS, JOINED_RESULT_COLUMNS, joined_results, joined_runs, run_state,
)
from tablesmith.plans import cleaning_jobs, custom_sql, customers, order_history, orders, profile_jobs, publishing, quality_jobs
from tablesmith.session import shared_folder
from tablesmith.sources import definitions, export, inventory
from tablesmith.sources.tables import TableStore, local_rows

# Reporting time of the trailing-window reports (last day, last seven days).
REPORT_AS_OF = _dt.datetime(2025, 7, 1, 0, 0, 0)

# The workload's own tables.
WORKLOAD_TABLES = ["customer_records", "product_catalog", "raw_orders", "check_rules",
                   "check_results", "cleaning_jobs", "job_runs", "profile_store"]

# Stored cleaning jobs that share the cluster: small ones leave most of it idle.
JOBS_AT_ONCE = 8

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def run_folder(spark: SparkSession) -> str:
    """A new folder for one run's outputs, under the cluster's shared folder."""
    return f"{shared_folder(spark)}/tablesmith/run-{uuid.uuid4().hex}"


def _run_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, str]:
    folder = run_folder(spark)
    return TableStore(spark, [data_dir], write_dir=f"{folder}/tables"), folder


# -- profiling of a table ------------------------------------------------------

def profile_nulls(spark, data_dir):
    """Rows, NULL rows and NULL share of every column of the raw order table."""
    return profiling.profile_nulls(_read(spark, data_dir, "raw_orders"))


def profile_distinct(spark, data_dir):
    """Exact distinct non-NULL values of every raw order column and their share of non-NULL rows."""
    return profiling.profile_distinct(_read(spark, data_dir, "raw_orders"))


def profile_distinct_approx(spark, data_dir):
    """Sketch-based distinct estimates for every raw order column (within a few percent)."""
    return profiling.profile_distinct_approx(_read(spark, data_dir, "raw_orders"))


def profile_min_max(spark, data_dir):
    """Smallest and largest value of every raw order column, as text in the column's own order."""
    return profiling.profile_min_max(_read(spark, data_dir, "raw_orders"))


def profile_mean(spark, data_dir):
    """Mean of every raw order column over numbers and over text that reads as a number."""
    return profiling.profile_mean(_read(spark, data_dir, "raw_orders"))


def profile_samples(spark, data_dir):
    """Up to 100 random non-NULL values of every raw order column, as text."""
    return profiling.profile_samples(_read(spark, data_dir, "raw_orders"), n=100, seed=17)


def profile_findings(spark, data_dir):
    """Which raw order columns could be keys and which are mostly missing."""
    return profiling.profile_findings(_read(spark, data_dir, "raw_orders"))


def profile_table_job(spark, data_dir):
    """Profile the customer table and replace its rows in a copy of the profile store."""
    store, _ = _run_store(spark, data_dir)
    return profile_jobs.profile_table_job(store, "customer_records", sample_size=100)


# -- findings over the profile store ----------------------------------------------

def current_profiles(spark, data_dir):
    """The newest stored profile of every table and column."""
    return profile_store.current_profiles(_read(spark, data_dir, "profile_store"))


def profile_detail(spark, data_dir):
    """Current statistics of one stored table, by column."""
    return profile_store.profile_detail(_read(spark, data_dir, "profile_store"), "WH.SALES.WEB_SESSIONS")


def profile_summary(spark, data_dir):
    """Per profiled table: rows, columns, mostly-NULL and near-constant columns."""
    return profile_store.profile_summary(_read(spark, data_dir, "profile_store"))


def null_ranking(spark, data_dir):
    """Columns of every profiled table ranked by missing share."""
    return profile_store.null_ranking(_read(spark, data_dir, "profile_store"))


def cardinality_ranking(spark, data_dir):
    """Columns of every profiled table ranked by distinct share."""
    return profile_store.cardinality_ranking(_read(spark, data_dir, "profile_store"))


def high_null_columns(spark, data_dir):
    """Profiled columns missing more than 20% of their values."""
    return profile_store.high_null_columns(_read(spark, data_dir, "profile_store"), over=20)


def key_candidates(spark, data_dir):
    """Profiled columns whose non-NULL values are more than 95% distinct."""
    return profile_store.key_candidates(_read(spark, data_dir, "profile_store"), over=95)


def low_cardinality_columns(spark, data_dir):
    """Profiled columns with under 5% distinct values."""
    return profile_store.low_cardinality_columns(_read(spark, data_dir, "profile_store"), under=5)


def profile_overview(spark, data_dir):
    """How many tables and columns are profiled and their mean missing share."""
    return profile_store.profile_overview(_read(spark, data_dir, "profile_store"))


def profiled_tables(spark, data_dir):
    """Names of the tables that have a stored profile."""
    return profile_store.profiled_tables(_read(spark, data_dir, "profile_store"))


def latest_profiles(spark, data_dir):
    """The ten most recently profiled tables."""
    return profile_store.latest_profiles(_read(spark, data_dir, "profile_store"), n=10)


def profile_drift(spark, data_dir):
    """Change between the two latest profiles of every table and column."""
    return profile_store.profile_drift(_read(spark, data_dir, "profile_store"))


def export_profile_csv(spark, data_dir):
    """Write the raw order table's current profile as CSV and return what was written."""
    detail = profile_store.profile_detail(_read(spark, data_dir, "profile_store"), "raw_orders")
    path = f"{run_folder(spark)}/exports/raw_orders_profile"
    export.export_csv(detail, path)
    return export.read_csv(spark, path, detail.schema)


# -- quality checks -------------------------------------------------------------------

def check_null(spark, data_dir):
    """NULL check on customer emails."""
    return checks.check_null(_read(spark, data_dir, "customer_records"), "email")


def check_duplicate(spark, data_dir):
    """Duplicate check on customer emails (every NULL counts as a failure)."""
    return checks.check_duplicate(_read(spark, data_dir, "customer_records"), "email")


def check_range(spark, data_dir):
    """Range check 0 to 2000 on customer lifetime value."""
    return checks.check_range(_read(spark, data_dir, "customer_records"), "lifetime_value", 0, 2000)


def check_pattern(spark, data_dir):
    """Date-shape pattern check on the raw order date text."""
    return checks.check_pattern(_read(spark, data_dir, "raw_orders"), "date_string", DATE_PATTERN)


def check_uniqueness(spark, data_dir):
    """Uniqueness check on customer emails: every row of a repeated value fails."""
    return checks.check_uniqueness(_read(spark, data_dir, "customer_records"), "email")


def check_uniqueness_rows(spark, data_dir):
    """Whole-row uniqueness check on the customer table."""
    return checks.check_uniqueness(_read(spark, data_dir, "customer_records"), None)


def load_check_rules(spark, data_dir):
    """Typed valid rules; rejected rules are quarantined with their reason."""
    store, _ = _run_store(spark, data_dir)
    valid, rejected = definitions.load_check_rules(_read(spark, data_dir, "check_rules"))
    store.replace(rejected, "check_rules_quarantine")
    return valid


def load_cleaning_jobs(spark, data_dir):
    """Typed valid jobs; rejected jobs are quarantined with their reason."""
    store, _ = _run_store(spark, data_dir)
    valid, rejected = definitions.load_cleaning_jobs(_read(spark, data_dir, "cleaning_jobs"))
    store.replace(rejected, "cleaning_jobs_quarantine")
    return valid


def run_quality_checks_job(spark, data_dir):
    """Results appended for the customer table's rules; rules that cannot run are
    written to the run's ``unevaluated_rules`` table with a reason."""
    store, folder = _run_store(spark, data_dir)
    run = quality_jobs.run_checks(store, _read(spark, data_dir, "check_rules"),
                                  f"{folder}/logs/check_results", table_name="customer_records")
    store.replace(run.skipped, "unevaluated_rules")
    return run.results


def run_all_quality_checks_job(spark, data_dir):
    """Results appended for every active rule of every table the rules name."""
    store, folder = _run_store(spark, data_dir)
    run = quality_jobs.run_checks(store, _read(spark, data_dir, "check_rules"),
                                  f"{folder}/logs/check_results")
    store.replace(run.skipped, "unevaluated_rules")
    return run.results


def quarantine_failed_customers_job(spark, data_dir):
    """Customer rows that fail an active rule, with the rules they fail; the others go to a table of their own."""
    store, _ = _run_store(spark, data_dir)
    run = quality_jobs.quarantine_failed_rows(store, _read(spark, data_dir, "check_rules"), "customer_records",
                                              "passed_customers", "quarantined_customers")
    store.replace(run.skipped, "unevaluated_rules")
    return run.failed


# -- cleaning ---------------------------------------------------------------------------

NAME_PHONE_KEYS = ["first_name", "last_name", "phone"]


def deduplicate(spark, data_dir):
    """One customer row per first name, last name and phone."""
    return cleaning.deduplicate(_read(spark, data_dir, "customer_records"), NAME_PHONE_KEYS)


def deduplicate_stats(spark, data_dir):
    """Rows before and after deduplicating customers by name and phone."""
    return cleaning.deduplicate_stats(_read(spark, data_dir, "customer_records"), NAME_PHONE_KEYS)


def drop_nulls(spark, data_dir):
    """Customers that have both an email and a phone."""
    return cleaning.drop_nulls(_read(spark, data_dir, "customer_records"), ["email", "phone"])


def drop_nulls_all(spark, data_dir):
    """Products with no missing value in any column."""
    return cleaning.drop_nulls_all(_read(spark, data_dir, "product_catalog"))


def fill_zero(spark, data_dir):
    """Products with missing numbers replaced by zero."""
    return cleaning.fill_zero(_read(spark, data_dir, "product_catalog"))


def fill_mean(spark, data_dir):
    """Products with missing price, stock and weight replaced by the column mean."""
    return cleaning.fill_mean(_read(spark, data_dir, "product_catalog"),
                              ["price", "stock_quantity", "weight_kg"])


def fill_mode(spark, data_dir):
    """Customers with missing country and status replaced by the most frequent value."""
    return cleaning.fill_mode(_read(spark, data_dir, "customer_records"), ["country", "status"])


def fill_constant(spark, data_dir):
    """Customers with missing country and status replaced by 'Unknown'."""
    return cleaning.fill_constant(_read(spark, data_dir, "customer_records"),
                                  {"country": "Unknown", "status": "Unknown"})


def standardize_upper(spark, data_dir):
    """Customers with the country upper-cased."""
    return cleaning.standardize_upper(_read(spark, data_dir, "customer_records"), "country")


def standardize_lower(spark, data_dir):
    """Customers with the email lower-cased."""
    return cleaning.standardize_lower(_read(spark, data_dir, "customer_records"), "email")


def standardize_trim(spark, data_dir):
    """Customers with the first name stripped of surrounding spaces."""
    return cleaning.standardize_trim(_read(spark, data_dir, "customer_records"), "first_name")


def standardize_remove_special(spark, data_dir):
    """Customers with the phone reduced to ASCII letters, digits and spaces."""
    return cleaning.standardize_remove_special(_read(spark, data_dir, "customer_records"), "phone")


def normalize_email(spark, data_dir):
    """Customers that have an email, with the email trimmed and lower-cased."""
    return cleaning.normalize_email(_read(spark, data_dir, "customer_records"), "email",
                                    keep=["customer_id", "first_name", "last_name"])


def clean_numeric(spark, data_dir):
    """Order lines with missing quantities and unreadable prices as zero, and their product."""
    return cleaning.clean_numeric(_read(spark, data_dir, "raw_orders"))


def parse_dates(spark, data_dir):
    """Order lines whose date text is a valid yyyy-MM-dd date, with that date."""
    parsed = cleaning.parse_dates(_read(spark, data_dir, "raw_orders"), "date_string", "__parsed")
    return parsed.select("order_id", F.col("__parsed").alias("order_date"), "total_amount", "order_status")


def map_categories(spark, data_dir):
    """Products with free-text categories mapped to canonical labels."""
    mapped = cleaning.map_categories(_read(spark, data_dir, "product_catalog"), "category")
    return mapped.select("product_id", "product_name", "standardized_category")


def flatten_json(spark, data_dir):
    """The message field of every quality result's JSON details."""
    return cleaning.flatten_json(_read(spark, data_dir, "check_results"), "details", "message STRING",
                                 keep=["result_id", "check_id"])


def cast_columns(spark, data_dir):
    """Order ids with the text price converted to a decimal (NULL when unreadable)."""
    cast = cleaning.cast_columns(_read(spark, data_dir, "raw_orders"), {"price": "decimal(10,2)"})
    return cast.select("order_id", "price")


def select_by_type(spark, data_dir):
    """The numeric columns of the raw order table."""
    return _select_by_type(_read(spark, data_dir, "raw_orders"), "numeric")


# -- cleaning jobs ----------------------------------------------------------------------

def _count_report(spark, store, name, before, after):
    report = spark.createDataFrame([(before, after, before - after)],
                                   "rows_before BIGINT, rows_after BIGINT, duplicates_removed BIGINT")
    store.replace(report, name)


def deduplicate_table_job(spark, data_dir):
    """The deduplicated copy; its row counts go to the run's ``dedup_report`` table."""
    store, _ = _run_store(spark, data_dir)
    out = cleaning_jobs.deduplicate_table(store, "customer_records", "customer_records_dedup", ["email"])
    _count_report(spark, store, "dedup_report", out.rows_before, out.rows_after)
    return spark.read.parquet(out.target_path)


def clean_nulls_job(spark, data_dir):
    """Write a copy of the product table with missing numbers filled by column means."""
    store, _ = _run_store(spark, data_dir)
    out = cleaning_jobs.clean_null_values(store, "product_catalog", "product_catalog_clean", "FILL_MEAN")
    return spark.read.parquet(out.target_path)


def standardize_text_job(spark, data_dir):
    """Write a copy of the customer table with lower-cased emails."""
    store, _ = _run_store(spark, data_dir)
    out = cleaning_jobs.standardize_text_column(store, "customer_records", "customer_records_std",
                                                "email", "LOWERCASE")
    return spark.read.parquet(out.target_path)


def execute_cleaning_job(spark, data_dir):
    """Run every stored job once, a few at a time, each from the tables as given."""
    jobs = definitions.collect_definitions(
        definitions.validate_cleaning_jobs(_read(spark, data_dir, "cleaning_jobs")).orderBy("created_at", "job_id"))
    stored = defaultdict(list)
    for job in jobs:
        stored[job["job_id"]].append(job)

    def run(job):
        store, folder = _run_store(spark, data_dir)
        return cleaning_jobs.execute_cleaning_job(store, job["job_id"], f"{folder}/logs/job_runs",
                                                  definitions=stored[job["job_id"]]).first()

    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        finals = list(pool.map(run, jobs))
    return local_rows(spark, finals, cleaning_jobs.RUN_LOG_SCHEMA)


CATEGORY_REVENUE_SQL = """
SELECT c.category,
       COUNT(*) AS order_lines,
       SUM(o.total_amount) AS revenue
FROM raw_orders o
JOIN product_catalog c ON o.product_id = c.product_id
WHERE o.order_id IS NOT NULL
GROUP BY c.category
"""


def custom_sql_transform(spark, data_dir):
    """Materialize a SELECT over orders and products as a new table."""
    store, _ = _run_store(spark, data_dir)
    return custom_sql.materialize_sql(store, CATEGORY_REVENUE_SQL, ["raw_orders", "product_catalog"],
                                      "category_revenue")


def deduplicate_latest_orders(spark, data_dir):
    """Upsert raw order rows into a clean table keeping each order's newest version."""
    store, _ = _run_store(spark, data_dir)
    return orders.upsert_orders(store, _read(spark, data_dir, "raw_orders"), "orders_clean",
                                "orders_without_id").table


def customer_email_dedup(spark, data_dir):
    """One customer per normalized email; counts go to the run's ``dedup_report``."""
    store, _ = _run_store(spark, data_dir)
    rep = customers.dedup_customers_by_email(store, "customer_records", "customers_by_email")
    _count_report(spark, store, "dedup_report", rep.rows_before, rep.rows_after)
    return rep.table


def clean_orders_load(spark, data_dir):
    """Load raw order rows as typed rows; rows with unreadable dates are set aside."""
    store, _ = _run_store(spark, data_dir)
    return orders.load_typed_orders(store, _read(spark, data_dir, "raw_orders"), "orders_typed",
                                    "orders_bad_dates").table


# -- quality result reports -----------------------------------------------------------------

def _joined_results(spark, data_dir):
    """The result log joined to its rules, each result once."""
    return joined_results(_read(spark, data_dir, "check_results"), _read(spark, data_dir, "check_rules"))


def check_catalog(spark, data_dir):
    """All stored quality rules as stored."""
    return reports.check_catalog(_read(spark, data_dir, "check_rules"))


def recent_check_results(spark, data_dir):
    """The 100 latest quality results with their rule's fields."""
    return reports.recent_check_results(_read(spark, data_dir, "check_results"),
                                        _read(spark, data_dir, "check_rules"), n=100)


def check_kpis(spark, data_dir):
    """Result counts and shares over the whole joined quality log."""
    return reports.check_kpis(_joined_results(spark, data_dir))


def filter_check_results(spark, data_dir):
    """Failed or warning results on the customer and order tables."""
    kept = reports.filter_check_results(_joined_results(spark, data_dir), statuses=["FAILED", "WARNING"],
                                        tables=["customer_records", "raw_orders"])
    return kept.select(*JOINED_RESULT_COLUMNS)


def check_status_distribution(spark, data_dir):
    """Joined quality results per status."""
    return reports.check_status_distribution(_joined_results(spark, data_dir))


def check_severity_distribution(spark, data_dir):
    """Joined quality results per rule severity."""
    return reports.check_severity_distribution(_joined_results(spark, data_dir))


def checks_last_24h(spark, data_dir):
    """Quality results logged in the day before the reporting time."""
    return reports.checks_last_24h(_read(spark, data_dir, "check_results"), REPORT_AS_OF)


def check_daily_trend(spark, data_dir):
    """Quality results per day and status over the last seven days."""
    return reports.check_daily_trend(_read(spark, data_dir, "check_results"), REPORT_AS_OF, 7)


def check_result_lateness(spark, data_dir):
    """Per day, how late quality results were delivered and when the day was complete."""
    return reports.check_result_lateness(_read(spark, data_dir, "check_results"), _read(spark, data_dir, "result_deliveries"))


def check_failures_by_table(spark, data_dir):
    """Failed results and failed records per checked table and day."""
    return reports.check_failures_by_table(_read(spark, data_dir, "check_results"),
                                           _read(spark, data_dir, "check_rules"))


def rule_latest_status(spark, data_dir):
    """Every stored rule with the outcome of its latest run."""
    return reports.rule_latest_status(_read(spark, data_dir, "check_rules"),
                                      _read(spark, data_dir, "check_results"))


def rule_pass_rates(spark, data_dir):
    """Every stored rule with its result count, failures and pass share."""
    return reports.rule_pass_rates(_read(spark, data_dir, "check_rules"), _read(spark, data_dir, "check_results"))


def rule_failure_streaks(spark, data_dir):
    """Every stored rule with its longest and its current run of consecutive failures."""
    return streaks.rule_failure_streaks(_read(spark, data_dir, "check_rules"),
                                        _read(spark, data_dir, "check_results"))


def export_check_results_csv(spark, data_dir):
    """Write the joined quality log as CSV and return what was written."""
    joined = _joined_results(spark, data_dir).select(*JOINED_RESULT_COLUMNS)
    path = f"{run_folder(spark)}/exports/check_results"
    export.export_csv(joined, path)
    return export.read_csv(spark, path, joined.schema)


# -- job reports ------------------------------------------------------------------------------

def _joined_runs(spark, data_dir, columns=None):
    return joined_runs(_read(spark, data_dir, "job_runs"), _read(spark, data_dir, "cleaning_jobs"), columns)


def job_run_state(spark, data_dir):
    """Current state of every job run, folded from the run log's snapshots."""
    return run_state(_read(spark, data_dir, "job_runs"))


def job_last_run(spark, data_dir):
    """Stored jobs with the end time of their latest run."""
    return reports.job_last_run(_read(spark, data_dir, "cleaning_jobs"), _read(spark, data_dir, "job_runs"))


def job_counts(spark, data_dir):
    """Stored jobs: all, active and scheduled."""
    return reports.job_counts(_read(spark, data_dir, "cleaning_jobs"))


def job_history(spark, data_dir):
    """The 100 latest job runs with their job's name."""
    return reports.job_history(_read(spark, data_dir, "job_runs"), _read(spark, data_dir, "cleaning_jobs"), 100)


def job_kpis(spark, data_dir):
    """Run counts, success share, mean duration and rows processed."""
    return reports.job_kpis(_joined_runs(spark, data_dir, ["execution_time_seconds", "rows_processed"]))


def job_status_distribution(spark, data_dir):
    """Joined job runs per final status."""
    return reports.job_status_distribution(_joined_runs(spark, data_dir, []))


def executions_by_job(spark, data_dir):
    """Joined job runs per job name."""
    return reports.executions_by_job(_joined_runs(spark, data_dir, []))


def recent_jobs(spark, data_dir):
    """The ten latest job runs in short form."""
    return reports.recent_jobs(_read(spark, data_dir, "job_runs"), _read(spark, data_dir, "cleaning_jobs"), 10)


def job_success_rate(spark, data_dir):
    """Share of runs started in the last seven days that succeeded."""
    return reports.job_success_rate(_read(spark, data_dir, "job_runs"), REPORT_AS_OF, 7)


def job_daily_trend(spark, data_dir):
    """Job runs per start day and status over the last seven days."""
    return reports.job_daily_trend(_read(spark, data_dir, "job_runs"), REPORT_AS_OF, 7)


def job_duration_stats(spark, data_dir):
    """Per job: runs, successes, median and 95th percentile run time."""
    return reports.job_duration_stats(
        _read(spark, data_dir, "cleaning_jobs"), _joined_runs(spark, data_dir, ["execution_time_seconds"]))


def export_job_history_csv(spark, data_dir):
    """Write the job run history with job names as CSV and return what was written."""
    history = _joined_runs(spark, data_dir).select(*HISTORY_COLUMNS)
    path = f"{run_folder(spark)}/exports/job_history"
    export.export_csv(history, path)
    return export.read_csv(spark, path, history.schema)


def table_freshness(spark, data_dir):
    """Per table: when it was last profiled, checked and successfully cleaned."""
    return reports.table_freshness(_read(spark, data_dir, "profile_store"), _read(spark, data_dir, "check_rules"),
                                   _read(spark, data_dir, "check_results"), _read(spark, data_dir, "cleaning_jobs"),
                                   _read(spark, data_dir, "job_runs"))


def dashboard_kpis(spark, data_dir):
    """Headline figures: tables profiled, checks in the last day, active jobs, job success rate."""
    return reports.dashboard_kpis(_read(spark, data_dir, "profile_store"), _read(spark, data_dir, "check_results"),
                                  _read(spark, data_dir, "cleaning_jobs"), _read(spark, data_dir, "job_runs"),
                                  REPORT_AS_OF)


# -- business tables and inventory ---------------------------------------------------------------

def customer_summary(spark, data_dir):
    """Customers per country and status: count, mean and total lifetime value."""
    return reports.customer_summary(_read(spark, data_dir, "customer_records"))


def product_inventory(spark, data_dir):
    """Active products per category: count, stock, mean price and stock value."""
    return reports.product_inventory(_read(spark, data_dir, "product_catalog"))


def table_row_counts(spark, data_dir):
    """Row count of every workload table."""
    return inventory.table_row_counts({t: _read(spark, data_dir, t) for t in WORKLOAD_TABLES})


def table_inventory(spark, data_dir):
    """Row count, stored size and creation time of the workload tables."""
    return inventory.table_inventory(spark, {t: _path(data_dir, t) for t in WORKLOAD_TABLES}, n=20)


def profile_lineitem(spark, data_dir):
    """Full profile (samples included) of the shared lineitem table."""
    return profiling.profile_table(_read(spark, data_dir, "lineitem"), "lineitem", sample_size=100)


def link_customers_job(spark, data_dir):
    """Customer ids with the person they belong to, found through shared emails, names and phones."""
    store, _ = _run_store(spark, data_dir)
    return customers.link_customers_job(store, "customer_records", "customer_persons", "customers_without_id")


def foreign_key_findings(spark, data_dir):
    """Columns that may refer to key columns of other tables, and rows whose reference leads nowhere."""
    shared_folder(spark)
    names = ["customer_records", "product_catalog", "raw_orders"]
    return references.foreign_key_findings({name: _read(spark, data_dir, name) for name in names})


def suggest_check_rules_job(spark, data_dir):
    """Rules that the stored profiles suggest, written to a table for review."""
    store, _ = _run_store(spark, data_dir)
    proposed = suggestions.suggest_check_rules(_read(spark, data_dir, "profile_store"), _read(spark, data_dir, "check_rules"))
    return spark.read.parquet(store.replace(proposed, "suggested_check_rules"))


def publish_checked_orders_job(spark, data_dir):
    """Raw orders before and after cleaning by every rule, and whether the clean ones were published.

    Source and target are tables of the database ``tablesmith``, named anew for each run.
    """
    store, folder = _run_store(spark, data_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS tablesmith")
    run = uuid.uuid4().hex
    source = f"tablesmith.raw_orders_{run}"
    spark.catalog.createTable(source, path=_path(data_dir, "raw_orders"), source="parquet")
    done = publishing.publish_checked_orders(store, _read(spark, data_dir, "check_rules"), source, f"tablesmith.clean_orders_{run}",
                                             "orders_set_aside", f"{folder}/logs/check_results")
    store.replace(done.skipped, "unevaluated_rules")
    return done.rules


def profile_all_tables_job(spark, data_dir):
    """Profile the customer, product and order tables and replace their rows in a copy of the profile store."""
    store, _ = _run_store(spark, data_dir)
    return profile_jobs.profile_tables_job(store, ["customer_records", "product_catalog", "raw_orders"], sample_size=100)


def text_formats(spark, data_dir):
    """Formats that the values of all text columns of customers, products and orders take."""
    shared_folder(spark)
    names = ["customer_records", "product_catalog", "raw_orders"]
    return formats.text_formats({name: _read(spark, data_dir, name) for name in names})


def order_history_job(spark, data_dir):
    """Every delivered version of each order with the time it was valid."""
    store, _ = _run_store(spark, data_dir)
    return order_history.add_to_order_history(store, _read(spark, data_dir, "raw_orders"), "order_history", "order_states",
                                              "order_history_set_aside")
