"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.ledger import Ledger
from tallyhouse.models.account_sections import predict_sections
from tallyhouse.models.anomalies import detect_anomalous_postings
from tallyhouse.models.holiday_uptake import score_holiday_uptake
from tallyhouse.models.segments import segment_accounts
from tallyhouse.models.turnover_forecast import forecast_turnover
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNTS, CHART, DEALS, HOLIDAYS, POSTINGS, RATES
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

FORECAST_TRAINING = Period(date(2018, 1, 1), date(2018, 2, 14))
FORECAST_HORIZON = Period(date(2018, 2, 15), date(2018, 2, 28))


def holiday_uptake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's probability of taking a payment holiday."""
    return score_holiday_uptake(
        Warehouse.temporary(spark), *read_tables(spark, data_dir, DEALS, HOLIDAYS)
    )


def account_section_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a chart section for every account, mainly for those the trial balance cannot classify."""
    return predict_sections(
        Warehouse.temporary(spark),
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, CHART)
    )


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Segment accounts by posting frequency, number of counterparties and mean amount."""
    return segment_accounts(
        Warehouse.temporary(spark), read_table(spark, data_dir, POSTINGS), segments
    )


def ledger_turnover_forecast(
    spark: SparkSession,
    data_dir: str,
    training: Period = FORECAST_TRAINING,
    horizon: Period = FORECAST_HORIZON,
) -> DataFrame:
    """Return forecast and actual daily debit turnover per ledger account."""
    ledger = Ledger(spark, data_dir)
    turnover = ledger.turnover(Period(training.first, horizon.last))
    return forecast_turnover(
        Warehouse.temporary(spark), turnover, ledger.table(ACCOUNTS), training, horizon
    )


def posting_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return postings to review before the close: outliers for their accounts in size, timing or counterparty."""
    return detect_anomalous_postings(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES), threshold
    )
