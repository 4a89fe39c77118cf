"""Streaming jobs that load account extracts and maintain the loan mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.audit.log import COMPLETED, FAILED
from tallyhouse.marts.loan_holidays import build_loan_holiday_mart
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.versions import keep_first
from tallyhouse.schemas import (
    ACCOUNTS,
    DEALS,
    EXTRACT_LINES,
    HOLIDAYS,
    LOAN_MART,
    PRODUCTS,
)
from tallyhouse.sources.extracts import CORE_EXTRACTS, validate_files
from tallyhouse.sources.partitions import get_affected_partitions
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import JournalledJob, StreamJob
from tallyhouse.streaming.journal import journal_table, record_batch
from tallyhouse.tablespec import (
    SINGLE_PARTITION,
    Field,
    Partition,
    TableSpec,
    make_optional_fields,
)

_FILE_STATUS_FIELDS = (
    *make_optional_fields("bigint", "batch_id", "file_no", "lines_read", "rows_kept"),
    *make_optional_fields("string", "status", "problem"),
)
STREAMED_FILES = journal_table(
    TableSpec("logs", "streamed_account_files", _FILE_STATUS_FIELDS), SINGLE_PARTITION
)


class AccountExtractStream(StreamJob):
    """Upserts extract files into the account dimension. Files arrive complete but may be out of order.

    Each row stores its ``source_file_no`` and is only overwritten by a row with a higher one, so late or duplicate
    files are safe. The validation result of every file is logged.
    """

    inputs = (EXTRACT_LINES,)
    table = ACCOUNTS.renamed("ds", "live_accounts", Field("source_file_no", "bigint"))
    extract = CORE_EXTRACTS[ACCOUNTS.name]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        if not warehouse.progress.get(f"streams/{self.table.name}"):
            warehouse.replace(
                self.table,
                warehouse.read(ACCOUNTS).withColumn("source_file_no", F.lit(None)),
            )
            warehouse.progress.record(f"streams/{self.table.name}")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self.scratch.keep(self.extract.lines_of(batch_df).distinct())
        validation = validate_files(lines_df, self.extract, self.scratch)
        if validation.accepted:
            incoming_df = self.table.conform(
                validation.rows.withColumnRenamed("file_no", "source_file_no")
            )
            existing_df = self.warehouse.read_partitions(
                self.table, get_affected_partitions(self.table, incoming_df)
            )
            latest_df = keep_first(
                union_all([existing_df, incoming_df]),
                self.table.key,
                [F.desc_nulls_last("source_file_no")],
            )
            self.warehouse.replace_partitions(self.table, latest_df)
        status = F.when(F.isnull("problem"), COMPLETED).otherwise(FAILED)
        file_status_df = validation.verdicts.withColumns(
            {"status": status, "batch_id": F.lit(batch_id)}
        )
        record_batch(self.warehouse, STREAMED_FILES, batch_id, file_status_df)


class LoanMartStream(JournalledJob):
    """Maintains the loan-holiday mart from deals and holidays that arrive separately and in any order.

    A deal version's rows are recomputed whenever either stream has a record for it, which also retracts the placeholder
    row written before it had a holiday. The table is partitioned by version month, so old months are rarely rewritten.
    """

    inputs = (DEALS, HOLIDAYS)
    section = "trunc(coalesce(version_date, DATE'1970-01-01'), 'month')"
    keys = ("deal_rk", "version_date")
    table = TableSpec(
        "dm",
        "live_loan_holiday_info",
        (*LOAN_MART.fields, Field("version_date", "date")),
        partitions=(Partition("storage_month", "date", section),),
    )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        def coalesce_inputs(column: str) -> Column:
            return F.coalesce(*(f"{source.name}.{column}" for source in self.inputs))

        return batch_df.withColumns(
            {
                "deal_rk": coalesce_inputs("deal_rk"),
                "version_date": coalesce_inputs("effective_from_date"),
            }
        )

    def finish(self, history_df: DataFrame) -> DataFrame:
        deals_df, holidays_df = (
            history_df.dropna(subset=source.name).select(f"{source.name}.*")
            for source in self.inputs
        )
        return build_loan_holiday_mart(
            deals_df, holidays_df, self.warehouse.read(PRODUCTS)
        )
