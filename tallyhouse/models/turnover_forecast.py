"""Forecast each ledger account's daily debit turnover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_array
from tallyhouse.functions.money import or_zero, total
from tallyhouse.marts.dimensions import get_latest_accounts
from tallyhouse.periods import Period
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def forecast_turnover(
    warehouse: Warehouse,
    turnover: DataFrame,
    accounts: DataFrame,
    training: Period,
    horizon: Period,
) -> DataFrame:
    """Return the forecast, actual value and baseline (training mean) per ledger account and day of the horizon.

    The forecast is the ledger account's weighted median over the training period's working days or weekend days, times
    a day-of-week factor shared by all ledger accounts. Days in the nth week have weight n. Medians are used because a
    few very large postings dominate the mean. The total absolute errors of the forecast and baseline are written to
    ``logs.turnover_forecast_quality``.
    """
    description = f"Forecast {horizon} from {training}"
    with warehouse.audit.run("turnover_forecast", description), Scratch(
        warehouse.spark
    ) as scratch:
        series = scratch.keep(
            _build_daily_series(
                turnover, accounts, Period(training.first, horizon.last)
            )
        )
        forecast = warehouse.publish(
            "dm", "turnover_forecast", _predict(series, training, horizon)
        )
        errors = (
            F.expr(f"sum(abs({name}_rub - actual_rub)) AS {name}_error")
            for name in ("forecast", "baseline")
        )
        warehouse.publish("logs", "turnover_forecast_quality", forecast.agg(*errors))
    return forecast


def _predict(series: DataFrame, training: Period, horizon: Period) -> DataFrame:
    train_df = series.where(training.holds("on_date")).withColumn(
        "value", F.col("actual_rub").cast("double")
    )
    mean = F.sum("actual_rub").cast("double") / F.count("*")
    baselines = train_df.groupBy("ledger_account").agg(mean.alias("baseline_rub"))

    level_keys = ["ledger_account", "at_weekend"]
    recency_weight = F.floor(F.datediff("on_date", F.lit(training.first)) / 7) + 1
    levels = train_df.groupBy(*level_keys).agg(
        F.percentile("value", 0.5, recency_weight).alias("level")
    )
    factor = F.percentile_approx(F.col("value") / F.col("level"), 0.5)
    factors = (
        train_df.join(levels.where("level > 0"), level_keys)
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )

    predicted = F.greatest(
        F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)
    )
    return (
        series.where(horizon.holds("on_date"))
        .join(baselines, "ledger_account", "left")
        .join(levels, level_keys, "left")
        .join(factors, "weekday", "left")
        .select(
            "ledger_account",
            "on_date",
            "actual_rub",
            "baseline_rub",
            predicted.alias("forecast_rub"),
        )
    )


def _build_daily_series(
    turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Build a daily series of ruble debits per ledger account, filling missing days with 0."""
    ledgers = get_latest_accounts(accounts, "ledger_account")
    keys = ["ledger_account", "on_date"]
    debits = (
        turnover.join(ledgers, "account_rk")
        .groupBy(*keys)
        .agg(total("debet_amount_rub").alias("actual_rub"))
    )
    calendar = (
        ledgers.select("ledger_account")
        .distinct()
        .withColumn("on_date", F.explode(day_array(period.days())))
    )
    weekday = F.weekday("on_date")
    derived_cols = {
        "actual_rub": or_zero("actual_rub"),
        "weekday": weekday,
        "at_weekend": weekday >= 5,
    }
    return calendar.join(debits, keys, "left").withColumns(derived_cols)
