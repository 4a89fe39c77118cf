"""Aggregate audit log events into runs and compute job health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.audit.log import COMPLETED, FAILED, NO_DATA, STARTED, UNKNOWN
from tallyhouse.functions.dates import micros_between, utc_date
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.sources.scratch import materialize

RUN_KEY = ("table_name", "start_time")
# Lowercased raw values that file loads and mart jobs log for each canonical status.
STATUS_ALIASES = {
    STARTED: ("in progress", "started"),
    COMPLETED: ("success", "completed"),
    FAILED: ("failed",),
    NO_DATA: ("no data", "no_data"),
}


def job_target() -> Column:
    """Extract the lowercased target table from a job's ``site.target`` name."""
    return F.lower(F.substr("table_name", F.instr("table_name", ".") + 1))


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return one row per run, based on its latest event. Events with a null table name or start time are dropped."""
    last_event = F.max_by(F.struct("end_time", "status", "message"), "log_id").alias(
        "last"
    )
    runs = log.dropna(subset=list(RUN_KEY)).groupBy(*RUN_KEY)
    runs = runs.agg(
        last_event, F.count("*").alias("events"), F.max("log_id").alias("last_log_id")
    )
    raw = F.lower(F.trim("last.status"))
    status = F.coalesce(
        *(F.when(raw.isin(*values), name) for name, values in STATUS_ALIASES.items()),
        F.lit(UNKNOWN),
    )
    duration = micros_between("start_time", "last.end_time").alias("duration_us")
    runs = runs.withColumn("status", status)
    return runs.select(
        *RUN_KEY,
        "last.end_time",
        "status",
        "last.message",
        duration,
        "events",
        "last_log_id",
    )


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Compute status counts, exact duration percentiles and peak concurrency per target and day across all sites.

    Percentiles use a running count of runs ordered by duration. Concurrency uses a running total of starts minus ends
    ordered by time.
    """
    keys = ["target", "run_date"]
    dated_runs = runs.withColumns(
        {"target": job_target(), "run_date": utc_date("start_time")}
    )
    runs = materialize(
        dated_runs.select(*keys, "start_time", "end_time", "status", "duration_us")
    )
    has_duration = F.col("duration_us") > 0
    run_counts = runs.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == STARTED).alias("unfinished"),
        F.count_if(has_duration).alias("timed"),
    )
    deltas = runs.where(has_duration).selectExpr(
        *keys,
        "stack(3, 'duration', duration_us, 1, 'clock', unix_micros(start_time), 1, 'clock', unix_micros(end_time), -1) "
        "AS (scale, position, step)",
    )
    # Ends sort before starts at the same timestamp, so back-to-back runs do not count as concurrent.
    cumulative = add_running_totals(
        deltas, [*keys, "scale"], ["position", "step"], reached=F.col("step")
    )

    def percentile(percent: int) -> Column:
        meets_rank = (F.col("scale") == "duration") & (
            F.col("reached") * 100 >= F.col("timed") * percent
        )
        return F.min(F.when(meets_rank, F.col("position")))

    peak = F.max(F.when(F.col("scale") == "clock", F.col("reached")))
    timings = (
        lookup_join(
            cumulative,
            materialize_unless_small(run_counts.select(*keys, "timed")),
            keys,
            keys_like=deltas,
        )
        .groupBy(*keys)
        .agg(
            percentile(50).alias("median_us"),
            percentile(95).alias("p95_us"),
            peak.alias("peak_concurrent"),
        )
    )
    return (
        run_counts.drop("timed")
        .join(timings, keys, "left")
        .fillna({"peak_concurrent": 0})
    )


def find_failure_streaks(runs: DataFrame, attempts: int) -> DataFrame:
    """Find each job's streaks of consecutive failures, whether they exhausted ``attempts``, and when it recovered.

    Uses gaps-and-islands: failures with the same running count of non-failed runs form a streak. The recovery is the
    completed run whose running completion count is one higher than the streak's.
    """
    is_failed = F.col("status") == FAILED
    is_completed = F.col("status") == COMPLETED
    increments = {
        "other_runs": (~is_failed).cast("int"),
        "completions": is_completed.cast("int"),
    }
    cumulative = add_running_totals(
        runs.select(*RUN_KEY, "status"), ["table_name"], ["start_time"], **increments
    )
    streaks = cumulative.where(is_failed).groupBy(
        "table_name", "other_runs", "completions"
    )
    streaks = streaks.agg(
        F.min("start_time").alias("first_failed_at"),
        F.max("start_time").alias("last_failed_at"),
        F.count("*").alias("failures"),
    )
    recoveries = cumulative.where(is_completed).selectExpr(
        "table_name", "completions - 1 AS completions", "start_time AS recovered_at"
    )
    return lookup_join(
        streaks,
        materialize_unless_small(recoveries),
        ["table_name", "completions"],
        "left",
    ).select(
        "table_name",
        "first_failed_at",
        "last_failed_at",
        "failures",
        (F.col("failures") >= attempts).alias("retries_exhausted"),
        "recovered_at",
        micros_between("first_failed_at", "recovered_at").alias("outage_us"),
    )
