"""Use the audit log to determine which mart dates each site must recompute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.audit.log import COMPLETED
from tallyhouse.audit.runs import job_target
from tallyhouse.functions.conversions import parse_date
from tallyhouse.functions.dates import day_array
from tallyhouse.operators.ordered import before
from tallyhouse.periods import Period
from tallyhouse.schemas import BALANCES, TURNOVER


def find_days_to_recompute(runs: DataFrame, period: Period) -> DataFrame:
    """Return each site's dates from its first invalid date onward, with the reason to recompute.

    A date is invalid if its turnover or balance run never completed, or if the balance is older than an upstream
    dependency: that day's turnover or the previous day's balance.
    """
    is_mart_run = F.col("table_name").contains(".") & job_target().isin(
        TURNOVER.name, BALANCES.name
    )
    message_date = parse_date(
        F.regexp_extract("message", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    )
    mart_runs = runs.where(is_mart_run).withColumns(
        {
            "site": F.substring_index("table_name", ".", 1),
            "business_date": F.when(F.col("status") == COMPLETED, message_date),
        }
    )

    def latest_start_time(target: str) -> Column:
        return F.max(F.when(job_target() == target, F.col("start_time")))

    site_date_key = ["site", "business_date"]
    latest_runs = mart_runs.groupBy(*site_date_key).agg(
        latest_start_time(TURNOVER.name).alias("turnover_at"),
        latest_start_time(BALANCES.name).alias("balance_at"),
    )
    date_spine = (
        latest_runs.select("site")
        .distinct()
        .withColumn("business_date", F.explode(day_array(period.days())))
    )

    site_window = Window.partitionBy("site").orderBy("business_date")
    fault = (
        F.when(F.isnull("turnover_at"), "turnover_missing")
        .when(F.isnull("balance_at"), "balance_missing")
        .when(
            F.col("balance_at")
            < F.greatest("turnover_at", F.lag("balance_at").over(site_window)),
            "balance_stale",
        )
    )
    reason = F.coalesce(
        "fault",
        F.when(F.count("fault").over(before(site_window)) > 0, "follows_earlier"),
    )
    daily_status = date_spine.join(latest_runs, site_date_key, "left").withColumn(
        "fault", fault
    )
    return daily_status.select(*site_date_key, reason.alias("reason")).where(
        F.isnotnull("reason")
    )
