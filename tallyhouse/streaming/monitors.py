"""Streaming monitors for incoming postings and the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.audit.log import COMPLETED, FAILED, STARTED
from tallyhouse.audit.runs import RUN_KEY, summarize_runs
from tallyhouse.controls.postings import POSTING_DEDUP_KEY
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    time_slot,
    utc_date_sql,
)
from tallyhouse.functions.money import MONEY, TOTAL, total
from tallyhouse.marts.dimensions import with_debit_ledger
from tallyhouse.operators.joins import KeyBitmapFilter, lookup_join
from tallyhouse.operators.ordered import expand_range, cumulative_frame
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.schemas import ACCOUNTS, POSTINGS, PROCESS_LOG
from tallyhouse.session import estimate_task_count
from tallyhouse.sources.partitions import PartitionKey, partition_key
from tallyhouse.streaming.jobs import SECTION, JournalledJob, BatchScope
from tallyhouse.tablespec import (
    Field,
    TableSpec,
    partition_by_day,
    partition_by_month,
    make_optional_fields,
)


class RepeatAlertStream(JournalledJob):
    """Emits an alert for each posting received at most ``within_seconds`` after one with the same deduplication key."""

    inputs = (POSTINGS,)
    table = TableSpec(
        "dm",
        "repeat_alerts",
        (
            *POSTINGS.fields,
            Field("previous_received_at", "timestamp"),
            Field("identity_hash", "bigint"),
        ),
        partitions=(partition_by_day("oper_date"),),
    )
    section = "oper_date"
    keys = ("identity_hash",)
    self_contained = True
    within_seconds = 600

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.dropna(subset="received_at").withColumn(
            "identity_hash", F.xxhash64(*POSTING_DEDUP_KEY)
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        # Nearly all postings are unique, so filter them out with a count by hash before comparing full rows.
        duplicate_hashes_df = self.scratch.keep(
            history_df.groupBy("identity_hash").count().where("count > 1").drop("count")
        )
        candidates_df = lookup_join(
            KeyBitmapFilter(duplicate_hashes_df, self.scratch).passed(history_df),
            duplicate_hashes_df,
            self.keys,
            "left_semi",
        )
        arrivals_df = candidates_df.groupBy(*history_df.columns).agg(
            F.count("*").alias("copies")
        )

        # A match within the threshold is in the same or the previous time slot, so a window spans at most two slots.
        current_slot = time_slot("received_at", self.within_seconds)
        previous_arrival = F.lag("received_at").over(
            Window.partitionBy(*POSTING_DEDUP_KEY, "slot").orderBy("received_at")
        )
        with_previous_df = (
            arrivals_df.withColumn(
                "slot", F.explode(F.array(current_slot, current_slot + 1))
            )
            .withColumn("previous", previous_arrival)
            .where(F.col("slot") == current_slot)
        )
        is_within_threshold = (
            micros_between("previous", "received_at")
            <= self.within_seconds * MICROS_PER_SECOND
        )
        alerts_df = expand_range(
            with_previous_df,
            F.when(is_within_threshold, 1).otherwise(2),
            F.col("copies"),
            "copy_no",
        )
        previous_received_at = F.expr("IF(copy_no = 1, previous, received_at)")
        return alerts_df.withColumn("previous_received_at", previous_received_at).hint(
            "rebalance"
        )


class LedgerWindowStream(JournalledJob):
    """Aggregates debits by ledger account and currency over sliding windows of arrival time."""

    inputs = (POSTINGS,)
    table = TableSpec(
        "dm",
        "ledger_windows",
        (
            *make_optional_fields("timestamp", "window_start", "window_end"),
            *make_optional_fields("string", "ledger_account", "currency_code"),
            Field("postings", "bigint"),
            Field("debet_amount", TOTAL),
            Field("largest_amount", MONEY),
        ),
        key=("window_start", "ledger_account", "currency_code"),
        partitions=(partition_by_month(utc_date_sql("window_start")),),
    )
    section = utc_date_sql("window_start")
    keys = ("window_start",)
    length, step = "1 hour", "15 minutes"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        debits_df = batch_df.dropna(subset="received_at").selectExpr(
            "received_at",
            "debet_account_rk",
            "debet_amount",
            "debet_amount AS largest_amount",
            "1 AS postings",
        )
        # Pre-aggregate by slide interval so that only the totals, not the postings, are replicated across windows.
        enriched_df = with_debit_ledger(debits_df, self.warehouse.read(ACCOUNTS))
        step_totals_df = self._totals(
            enriched_df.withColumn(
                "step_start", F.window("received_at", self.step).start
            ),
            "step_start",
        )
        windowed_df = step_totals_df.withColumn(
            "period", F.window("step_start", self.length, self.step)
        )
        return windowed_df.selectExpr(
            "* EXCEPT (period)",
            "period.start AS window_start",
            "period.end AS window_end",
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        return self._totals(history_df, "window_start", "window_end")

    @staticmethod
    def _totals(df: DataFrame, *time_columns: str) -> DataFrame:
        return df.groupBy(*time_columns, "ledger_account", "currency_code").agg(
            F.sum("postings").alias("postings"),
            total("debet_amount").alias("debet_amount"),
            F.max("largest_amount").alias("largest_amount"),
        )


class SessionStream(JournalledJob):
    """Finds per-account sessions of at least ``min_postings`` outgoing postings with no gap over ``gap_seconds``."""

    inputs = (POSTINGS,)
    table = TableSpec(
        "dm",
        "posting_sessions",
        (
            Field("debet_account_rk", "bigint"),
            *make_optional_fields("timestamp", "first_received_at", "last_received_at"),
            *make_optional_fields("bigint", "postings", "payees"),
            Field("debet_amount", TOTAL),
        ),
        key=("debet_account_rk", "first_received_at"),
        partitions=(partition_by_month(utc_date_sql("last_received_at")),),
    )
    section = utc_date_sql("last_received_at")
    keys = ("debet_account_rk",)
    self_contained = True
    gap_seconds, min_postings = 1800, 3

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per posting. Too few share a payer, payee and slot for pre-aggregation to justify a shuffle."""
        return batch_df.dropna(subset="received_at").select(
            *self.keys,
            time_slot("received_at", self.gap_seconds).alias("slot"),
            "credit_account_rk",
            F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"),
            F.lit(1).cast("bigint").alias("postings"),
            F.col("debet_amount").cast("decimal(33,8)"),
        )

    def reach(
        self, entry_df: DataFrame, sections: list, partitions: set[PartitionKey]
    ) -> BatchScope:
        """Scope the batch to sessions ending no earlier than one gap before its first posting. Older ones are final."""
        gap_us = self.gap_seconds * MICROS_PER_SECOND
        min_start_us = F.min(F.unix_micros("first_received_at"))
        cutoff_us = entry_df.agg(min_start_us).first()[0] - gap_us
        is_open = F.col("last_received_at") >= F.timestamp_micros(F.lit(cutoff_us))

        first_month = (
            min(sections) - timedelta(days=1, seconds=self.gap_seconds)
        ).replace(day=1)
        months = {
            month
            for month in self.warehouse.partitions(self.table)
            if month >= partition_key(first_month)
        }
        existing_start_us = (
            self.warehouse.read_partitions(self.table, months)
            .where(is_open)
            .agg(min_start_us)
            .first()[0]
        )
        # Sessions below min_postings are not stored, but they span fewer than that many gaps, which bounds the lookback.
        start_sql = f"timestamp_micros({min(existing_start_us or cutoff_us, cutoff_us - self.min_postings * gap_us)})"
        return BatchScope(
            months,
            is_open,
            F.expr(
                f"{SECTION} >= {utc_date_sql(start_sql)} AND last_received_at >= {start_sql}"
            ),
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        aggregations = [
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("postings").alias("postings"),
            total("debet_amount").alias("debet_amount"),
        ]
        # A session gap cannot fit inside a slot, so sessionize whole slots. Even the busiest account has few of them.
        window = Window.partitionBy(*self.keys).orderBy("slot")
        idle_us = micros_between(
            F.lag("last_received_at").over(window), "first_received_at"
        )
        sessions_df = (
            history_df.groupBy(*self.keys, "slot")
            .agg(*aggregations)
            .repartition(
                estimate_task_count(history_df.sparkSession, history_df.count()),
                *self.keys,
            )
            .withColumn("opens", idle_us > self.gap_seconds * MICROS_PER_SECOND)
            .withColumn(
                "session_no", F.count_if("opens").over(cumulative_frame(window))
            )
            .groupBy(*self.keys, "session_no")
            .agg(
                *aggregations,
                F.min("slot").alias("first_slot"),
                F.max("slot").alias("last_slot"),
            )
            .where(F.col("postings") >= self.min_postings)
        )
        sessions_df = self.scratch.keep(sessions_df)
        session_keys = [*self.keys, "session_no"]
        slots_df = sessions_df.select(
            *session_keys,
            F.explode(F.sequence("first_slot", "last_slot")).alias("slot"),
        )
        slot_keys = [*self.keys, "slot"]
        candidates_df = KeyBitmapFilter(
            slots_df.select(*slot_keys), self.scratch
        ).passed(history_df.select(*slot_keys, "credit_account_rk"))
        payments_df = lookup_join(candidates_df, slots_df, slot_keys)
        payee_counts_df = payments_df.groupBy(*session_keys).agg(
            F.count_distinct("credit_account_rk").alias("payees")
        )
        return sessions_df.join(payee_counts_df, session_keys)


class RunMonitorStream(JournalledJob):
    """Flags runs that failed, are unfinished or exceeded ``slow_seconds``. An end event clears the unfinished alert."""

    inputs = (PROCESS_LOG,)
    table = TableSpec(
        "logs",
        "run_alerts",
        (
            Field("table_name", "string"),
            Field("start_time", "timestamp"),
            Field("alert", "string"),
            Field("last_log_id", "bigint"),
            Field("message", "string"),
            Field("duration_us", "bigint"),
        ),
        key=RUN_KEY,
        partitions=(partition_by_month(utc_date_sql("start_time")),),
    )
    section = utc_date_sql("start_time")
    keys = RUN_KEY
    slow_seconds = 120

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        run_events_df = batch_df.dropna(subset=list(RUN_KEY))
        return get_latest_versions(
            run_events_df,
            RUN_KEY,
            "log_id",
            ["log_id", "end_time", "status", "message"],
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        status = F.col("status")
        is_slow = (status == COMPLETED) & (
            F.col("duration_us") > self.slow_seconds * MICROS_PER_SECOND
        )
        alert = (
            F.when(status == FAILED, "failed")
            .when(status == STARTED, "unfinished")
            .when(is_slow, "slow")
        )
        return (
            summarize_runs(history_df).withColumn("alert", alert).dropna(subset="alert")
        )
