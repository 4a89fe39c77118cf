"""Streaming jobs that incrementally update turnover and balances from postings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import SUBTOTAL, TOTAL, or_zero, subtotal
from tallyhouse.marts.dimensions import get_signed_accounts
from tallyhouse.marts.legs import aggregate_daily_movements
from tallyhouse.marts.turnover import add_movements
from tallyhouse.operators.ordered import before, cumulative_frame
from tallyhouse.periods import ONE_DAY, YEAR_TO_DATE, collect_distinct_days
from tallyhouse.plans.finished_days import CompletedDays
from tallyhouse.schemas import ACCOUNTS, POSTINGS, RATES, SNAPSHOTS, TURNOVER
from tallyhouse.session import estimate_task_count
from tallyhouse.sources.partitions import (
    PartitionKey,
    partition_predicate,
    partition_key,
    collect_partition_keys,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import JournalledJob, MergingJob, StreamJob
from tallyhouse.streaming.journal import ENTRY, journal_table, record_batch
from tallyhouse.tablespec import (
    Field,
    TableSpec,
    partition_by_day,
    partition_by_hash,
    partition_by_month,
    make_optional_fields,
)

_ACCOUNT_SHARD = partition_by_hash("account_rk", shards=16)
_EXTREMUM_TYPE = f"struct<change:{SUBTOTAL},on_date:date>"


class TurnoverStream(MergingJob):
    """Merges incoming postings into the existing turnover mart.

    Ruble amounts are computed from the daily total, so they are rounded once, not per batch. Balances are marked incomplete
    from a batch's earliest date onward. Recomputing a day from the postings table overwrites the stream's updates to it.
    """

    inputs = (POSTINGS,)
    table = state = TURNOVER

    def check_replay(self) -> None:
        super().check_replay()
        if not self.warehouse.read(TURNOVER).isEmpty():
            raise ValueError(
                "the turnover mart already holds stored postings; start its stream without a replay"
            )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows for the batch's dates, so those partitions can be overwritten without another merge."""
        existing_df = self.warehouse.read_partitions(
            TURNOVER, map(partition_key, collect_distinct_days(batch_df, "oper_date"))
        )
        num_tasks = estimate_task_count(
            batch_df.sparkSession, existing_df.count() + 2 * batch_df.count()
        )
        return add_movements(
            existing_df,
            aggregate_daily_movements(batch_df),
            *map(self.warehouse.read, (SNAPSHOTS, RATES)),
            num_tasks,
        )

    def apply(self, changes_df: DataFrame) -> None:
        CompletedDays(self.warehouse.progress).withdraw(
            collect_distinct_days(changes_df, "on_date")
        )
        self.warehouse.replace_partitions(TURNOVER, changes_df, regroup=False)


class BalanceStream(StreamJob):
    """Tracks each active or passive account's current balance and its lowest closing balance on days with postings.

    Each batch's daily movements are written to the ``state`` journal. ``totals`` holds each account's running totals and
    its ``extremes``: the days that closed at a new low or high. These summarize the earlier history, so a batch
    reads the journal only from its earliest date onward and rewrites only the shards that contain its accounts.
    """

    inputs = (POSTINGS,)
    table = TableSpec(
        "dm",
        "current_balances",
        (
            Field("account_rk", "bigint"),
            Field("balance", TOTAL),
            Field("legs", "bigint"),
            Field("last_oper_date", "date"),
            Field("lowest_close", TOTAL),
            Field("lowest_date", "date"),
        ),
        key=("account_rk",),
        partitions=(_ACCOUNT_SHARD,),
    )
    state = journal_table(
        TableSpec(
            "stg",
            "account_movements",
            (
                *make_optional_fields("bigint", "account_rk", "legs"),
                Field("on_date", "date"),
                Field("net_debit", SUBTOTAL),
            ),
        ),
        partition_by_day("on_date"),
    )
    totals = TableSpec(
        "stg",
        "account_totals",
        (
            *make_optional_fields("bigint", "account_rk", "legs", "last_batch"),
            Field("net_debit", SUBTOTAL),
            Field("last_day", "date"),
            Field("extremes", f"array<{_EXTREMUM_TYPE}>"),
        ),
        key=("account_rk",),
        partitions=(_ACCOUNT_SHARD,),
    )

    def __init__(self, warehouse: Warehouse, since: date = YEAR_TO_DATE.first):
        super().__init__(warehouse)
        self.since = since
        if warehouse.progress.get("written/account_days") is not None:
            raise ValueError(
                "the balance stream's state has an earlier layout; replay it into a new warehouse"
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        movements_df = aggregate_daily_movements(
            batch_df.where(F.col("oper_date") >= self.since)
        ).selectExpr(
            "account_rk",
            "on_date",
            "credit_legs + debit_legs AS legs",
            "debet_amount - credit_amount AS net_debit",
        )
        record_batch(self.warehouse, self.state, batch_id, movements_df)
        journal_df = self.warehouse.read(self.state).withColumn(
            "is_new", F.col(ENTRY) == batch_id
        )
        first_day, shards = (
            journal_df.where("is_new")
            .agg(F.min("on_date"), collect_partition_keys(self.totals))
            .first()
        )
        if shards := set(map(tuple, shards)):
            history_df = journal_df.withColumn(
                _ACCOUNT_SHARD.name, F.expr(_ACCOUNT_SHARD.expression)
            )
            history_df = history_df.where(F.col("on_date") >= first_day).where(
                partition_predicate(self.totals, shards)
            )
            existing_df = self.warehouse.read_partitions(self.totals, shards)
            totals_df = self._carried_on(
                existing_df, self._summed_up(history_df), first_day, batch_id
            )
            self.warehouse.replace_partitions(self.totals, totals_df, shards)
            self._publish(shards, batch_id)

    @staticmethod
    def _summed_up(history_df: DataFrame) -> DataFrame:
        """Aggregate each account's batch deltas, plus its net total and extremes over these days starting from zero."""
        repartitioned_df = history_df.repartition(
            estimate_task_count(history_df.sparkSession, history_df.count()),
            "account_rk",
        )
        daily_df = repartitioned_df.groupBy("account_rk", "on_date").agg(
            subtotal("net_debit").alias("net_debit"),
            F.expr("sum(IF(is_new, net_debit, NULL)) AS new_debit"),
            F.expr("sum(IF(is_new, legs, NULL)) AS new_legs"),
        )
        window = Window.partitionBy("account_rk").orderBy("on_date")
        cumulative_df = daily_df.withColumn(
            "change", F.sum("net_debit").over(cumulative_frame(window)).cast(SUBTOTAL)
        )
        in_prior_range = F.col("change").between(
            F.min("change").over(before(window)), F.max("change").over(before(window))
        )
        by_account = cumulative_df.withColumn("within", in_prior_range).groupBy(
            "account_rk"
        )
        return by_account.agg(
            F.sum("new_legs").alias("new_legs"),
            subtotal("new_debit").alias("new_debit"),
            subtotal("net_debit").alias("recent_debit"),
            F.max("on_date").alias("recent_day"),
            F.expr(
                "collect_list(IF(within, NULL, struct(change, on_date))) AS recent_extremes"
            ),
        )

    @staticmethod
    def _carried_on(
        existing_df: DataFrame, recent_df: DataFrame, first_day: date, batch_id: int
    ) -> DataFrame:
        """Add the batch to totals that do not include it yet, and recompute extremes from ``first_day`` onward."""

        def add_delta(total_column: str, delta_column: str) -> Column:
            return or_zero(total_column) + or_zero(
                F.when(~F.col("last_batch").eqNullSafe(batch_id), F.col(delta_column))
            )

        def rebase_extremum(extremum: Column) -> Column:
            return F.struct(
                extremum.change + (F.col("net_debit") - F.col("recent_debit")),
                extremum.on_date,
            ).cast(_EXTREMUM_TYPE)

        def is_new_extremum(candidate: Column) -> Column:
            return F.isnull("low") | ~candidate.change.between(
                F.col("low"), F.col("high")
            )

        empty_extremes = F.array().cast(f"array<{_EXTREMUM_TYPE}>")
        totals_df = existing_df.join(recent_df, "account_rk", "full").withColumns(
            {
                "legs": add_delta("legs", "new_legs"),
                "net_debit": add_delta("net_debit", "new_debit").cast(SUBTOTAL),
                "last_day": F.greatest("last_day", "recent_day"),
                "last_batch": F.when(F.isnotnull("new_legs"), batch_id).otherwise(
                    F.col("last_batch")
                ),
                "settled": F.filter(
                    F.coalesce("extremes", empty_extremes),
                    lambda extremum: extremum.on_date < first_day,
                ),
            }
        )
        totals_df = totals_df.withColumns(
            {
                "low": F.array_min("settled.change"),
                "high": F.array_max("settled.change"),
            }
        )
        new_extremes = F.filter(
            F.transform(F.coalesce("recent_extremes", empty_extremes), rebase_extremum),
            is_new_extremum,
        )
        return totals_df.withColumn("extremes", F.concat("settled", new_extremes))

    def _publish(self, shards: set[PartitionKey], batch_id: int) -> None:
        accounts_df = get_signed_accounts(
            self.warehouse.read(ACCOUNTS),
            self.warehouse.read(SNAPSHOTS),
            self.since - ONE_DAY,
        )
        totals_df = self.warehouse.read_partitions(self.totals, shards).where(
            F.col("last_batch") == batch_id
        )
        totals_df = totals_df.selectExpr(
            "* EXCEPT (extremes)",
            "array_min(extremes) AS if_active",
            "array_min(transform(extremes, e -> struct(-e.change AS change, e.on_date AS on_date))) AS if_passive",
        )
        joined_df = totals_df.join(accounts_df, "account_rk").withColumn(
            "lowest", F.expr("IF(sign > 0, if_active, if_passive)")
        )
        balances_df = joined_df.selectExpr(
            "account_rk",
            "opening + IF(sign > 0, net_debit, -net_debit) AS balance",
            "legs",
            "last_day AS last_oper_date",
            "opening + lowest.change AS lowest_close",
            "lowest.on_date AS lowest_date",
        )
        self.warehouse.upsert(
            self.table, self.scratch.keep(self.table.conform(balances_df))
        )


def _posting_journal_table(name: str) -> TableSpec:
    return journal_table(
        POSTINGS.renamed("stg", name, Field("batch_id", "bigint")),
        partition_by_day("oper_date"),
    )


LATE_POSTINGS = _posting_journal_table("late_postings")
OTHER_POSTINGS = _posting_journal_table("other_postings")


class LatePostingStream(JournalledJob):
    """Routes postings received after their business date to a separate table and queues the dates for recomputation."""

    inputs = (POSTINGS,)
    kinds = {
        "on_time": "delay = 0",
        "late": "delay > 0",
        "early": "delay < 0",
        "untimed": "delay IS NULL",
    }
    table = TableSpec(
        "dm",
        "recompute_queue",
        (
            Field("oper_date", "date"),
            *make_optional_fields("bigint", *kinds),
            Field("max_delay_days", "int"),
            Field("last_late_at", "timestamp"),
            Field("needs_recompute", "boolean"),
        ),
        key=("oper_date",),
        partitions=(partition_by_month("oper_date"),),
    )
    section = "oper_date"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = F.datediff(utc_date("received_at"), "oper_date")
        with_delay_df = batch_df.withColumns(
            {"delay": delay, "batch_id": F.lit(batch_id)}
        )
        record_batch(
            self.warehouse, LATE_POSTINGS, batch_id, with_delay_df.where("delay > 0")
        )
        record_batch(
            self.warehouse,
            OTHER_POSTINGS,
            batch_id,
            with_delay_df.where("delay <= 0 OR delay IS NULL"),
        )
        super().process(with_delay_df, batch_id)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        by_date_and_delay = batch_df.groupBy("oper_date", "delay")
        return by_date_and_delay.agg(
            F.count("*").alias("postings"), F.max("received_at").alias("last_at")
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        counts = (
            F.expr(f"sum(IF({condition}, postings, 0)) AS {kind}")
            for kind, condition in self.kinds.items()
        )
        is_late = F.expr(self.kinds["late"])
        daily_df = history_df.groupBy("oper_date").agg(
            *counts,
            F.max(F.when(is_late, F.col("delay"))).alias("max_delay_days"),
            F.max(F.when(is_late, F.col("last_at"))).alias("last_late_at"),
        )
        return daily_df.withColumn("needs_recompute", F.col("late") > 0)
