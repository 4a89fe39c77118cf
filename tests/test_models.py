import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.audit.failures import group_failures
from tallyhouse.audit.runs import summarize_runs
from tallyhouse.marts.ledger import Ledger
from tallyhouse.models import queries
from tallyhouse.models.account_sections import predict_sections
from tallyhouse.models.holiday_uptake import score_holiday_uptake
from tallyhouse.models.segments import (
    FEATURES,
    build_behaviour_features,
    segment_accounts,
)
from tallyhouse.models.turnover_forecast import forecast_turnover
from tallyhouse.periods import Period
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    DEALS,
    HOLIDAYS,
    POSTINGS,
    PROCESS_LOG,
    TURNOVER,
)
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    to_sorted_tuples,
    read_published_table,
    get_sample_dir,
    write_tables,
)


def columns(df):
    return {name: np.array(values) for name, values in df.toArrow().to_pydict().items()}


def reported(warehouse, table_name):
    return read_published_table(warehouse, f"logs.{table_name}").first()


def test_uptake_model_beats_product_rate_baseline_without_label_leakage(
    spark, warehouse
):
    deals_df, holidays_df = read_tables(
        spark, get_sample_dir("sf0.01"), DEALS, HOLIDAYS
    )
    predictions = columns(
        score_holiday_uptake(warehouse, deals_df, holidays_df).orderBy("deal_rk")
    )
    held_out = predictions["held_out"]
    labels = predictions["took_holiday"]
    probability = predictions["probability"]
    auc = (
        np.sign(
            probability[held_out & labels][:, None] - probability[held_out & ~labels]
        ).mean()
        + 1
    ) / 2
    metrics = reported(warehouse, "holiday_uptake_quality")
    assert (
        auc == pytest.approx(metrics.model_auc, abs=0.002)
        and auc > metrics.baseline_auc > 0.5
    )

    train_only_predictions = columns(
        score_holiday_uptake(
            warehouse, deals_df, holidays_df.where("deal_rk % 5 != 0")
        ).orderBy("deal_rk")
    )
    assert train_only_predictions["probability"] == pytest.approx(probability, abs=1e-6)


def test_section_model_beats_majority_class_baseline(spark, warehouse):
    tables = read_tables(spark, get_sample_dir("sf0.01"), POSTINGS, ACCOUNTS, CHART)
    labelled = columns(
        predict_sections(warehouse, *tables).dropna(subset="known_section")
    )
    held_out = labelled["held_out"]
    labels = labelled["known_section"]
    baseline = np.mean(labels[held_out] == np.bincount(labels[~held_out]).argmax())
    accuracy = np.mean(labelled["predicted_section"][held_out] == labels[held_out])
    assert accuracy >= baseline + 0.1
    assert list(reported(warehouse, "account_section_quality")) == pytest.approx(
        [held_out.sum(), accuracy, baseline]
    )
    assert set(labelled["predicted_section"]) <= set(labels[~held_out])
    assert 0 < labelled["confidence"].min() and labelled["confidence"].max() <= 1


def test_behaviour_features(spark):
    postings_df = make_dataframe(
        spark,
        POSTINGS,
        [("2018-01-01", 2, 1, None, -4)] * 2 + [("2018-01-01", 1, 1, 1, None)],
    )
    expected = [(1, *np.log1p([3, 1, 1, 3])), (2, *np.log1p([0, 2, 1, 0]))]
    assert np.array(
        to_sorted_tuples(build_behaviour_features(postings_df))
    ) == pytest.approx(np.array(expected))


def test_segments_are_compact_and_deterministic(spark, warehouse):
    segmented_df = queries.account_segments(spark, get_sample_dir("sf0.01"))
    accounts = columns(segmented_df.orderBy("log_debits", "account_rk"))
    points = np.column_stack(
        [accounts[name] / accounts[name].std() for name in FEATURES]
    )

    def compute_squared_distances(segments):
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(8)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), segments], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_squared_distances(accounts["segment"])
    assert (
        set(accounts["segment"]) == set(range(8))
        and np.mean(assigned_dist == nearest_dist) >= 0.95
    )
    assert (
        assigned_dist.sum()
        < compute_squared_distances(np.arange(len(points)) * 8 // len(points))[0].sum()
    )

    repartitioned_df = read_table(
        spark, get_sample_dir("sf0.01"), POSTINGS
    ).repartition(3)
    assert_same_rows(segment_accounts(warehouse, repartitioned_df, 8), segmented_df)
    masks = [accounts["segment"] == segment for segment in range(8)]
    profiles = [
        (n, mask.sum(), *(accounts[name][mask].mean() for name in FEATURES))
        for n, mask in enumerate(masks)
    ]
    assert np.array(
        to_sorted_tuples(read_published_table(warehouse, "dm.segment_profiles"))
    ) == pytest.approx(np.array(profiles))


def test_forecast_beats_mean_baseline_without_future_data_leakage(spark, warehouse):
    sort_columns = ["ledger_account", "on_date"]
    forecast = columns(
        queries.ledger_turnover_forecast(spark, get_sample_dir("sf0.01")).orderBy(
            sort_columns
        )
    )
    actual = forecast["actual_rub"].astype(float)
    assert forecast["forecast_rub"].min() >= 0
    assert (
        abs(forecast["forecast_rub"] - actual).sum()
        <= abs(forecast["baseline_rub"] - actual).sum()
    )

    ledger = Ledger(spark, get_sample_dir("sf0.01"))
    training_period = queries.FORECAST_TRAINING
    train_only_forecast_df = forecast_turnover(
        warehouse,
        ledger.turnover(training_period),
        ledger.table(ACCOUNTS),
        training_period,
        queries.FORECAST_HORIZON,
    )
    assert columns(train_only_forecast_df.orderBy(sort_columns))[
        "forecast_rub"
    ] == pytest.approx(forecast["forecast_rub"])


def test_forecast_uses_all_training_days_and_logs_error_metrics(spark, warehouse):
    training_period = queries.FORECAST_TRAINING
    forecast_date = queries.FORECAST_HORIZON.first
    debits = [
        (str(on_date), 1, 0, 0, amount, amount)
        for amount, on_date in enumerate([*training_period.days(), forecast_date])
    ]
    accounts_df = make_dataframe(
        spark, ACCOUNTS, [("2018-01-01", "2018-12-31", 1, "40101")]
    )
    forecast_df = forecast_turnover(
        warehouse,
        make_dataframe(spark, TURNOVER, debits),
        accounts_df,
        training_period,
        Period.of_day(forecast_date),
    )
    # The forecast date is a Thursday. The six prior Thursdays had 3, 10, 17, 24, 31 and 38; the overall mean is 22.
    assert to_sorted_tuples(forecast_df)[0][2:] == (45, 22, pytest.approx(17))
    assert list(reported(warehouse, "turnover_forecast_quality")) == pytest.approx(
        [28, 23]
    )


def test_injected_anomalies_are_detected_with_correct_reason(spark, tmp_path):
    normal_postings = [
        ("2018-01-09", 2, 1, 100 + i, 100 + i, "2018-01-09 12:00:00")
        for i in range(150)
    ]
    new_accounts_posting = ("2018-01-14", 8, 9, 5_000_000, 5_000_000, None)
    injected_anomalies = [
        ("counterparty", "2018-01-09", 3, 1, 120, 120, "2018-01-09 12:00:00"),
        ("size", "2018-01-09", 2, 1, 9_000_000, 9_000_000, "2018-01-09 12:00:00"),
        ("size", *new_accounts_posting),
        ("timing", "2018-01-13", 2, 1, 120, 120, "2018-01-13 03:00:00"),
    ]
    benign_edge_cases = [("2018-01-09", 2, 1), *[("2018-01-09", 6, 7, 150, 150)] * 2]
    postings = [
        *normal_postings,
        *(row[1:] for row in injected_anomalies),
        *benign_edge_cases,
    ]
    anomalies_df = queries.posting_anomalies(
        spark, write_tables(tmp_path, {POSTINGS: postings})
    )
    assert (
        to_sorted_tuples(anomalies_df, "reason", *POSTINGS.columns)
        == injected_anomalies
    )


def test_failure_messages_group_by_cause(spark):
    # Synthetic data: messages that share a template and differ only in variable details.
    messages_by_cause = {
        "lock on <name> held by session <n>": [
            "lock on br1.ft_posting_f held by session 7",
            "lock on br22.deal_info held by session 81\n  in step_9, line 90\n  in step_4, line 6",
        ],
        "Файл <file> не найден": [
            "Файл br1.deal_info_20180101.csv не найден",
            "Файл отчёт.csv не найден",
        ],
        "byte <n> on <date>": [
            "byte 0xd3 on 2018-01-01",
            "byte 0x98 on 2018-02-03 10:00:00",
        ],
        "<no message>": [None, "  "],
    }
    messages = [
        message for variants in messages_by_cause.values() for message in variants
    ]
    log_rows = [
        (n, f"site{n}.Mart", "2018-01-01 10:00:00", None, "Failed", message)
        for n, message in enumerate(messages)
    ]
    log_rows.append((99, "site.mart", "2018-01-01 10:00:00", None, "Success", "7 rows"))
    groups_df = group_failures(
        summarize_runs(make_dataframe(spark, PROCESS_LOG, log_rows))
    )
    assert to_sorted_tuples(groups_df, "cause", "target", "failures", "sites") == [
        (cause, "mart", 2, 2) for cause in sorted(messages_by_cause)
    ]


@pytest.mark.parametrize(
    "query, score",
    [
        (queries.holiday_uptake_model, "probability"),
        (queries.account_section_model, "confidence"),
        (queries.account_segments, "segment"),
        (queries.ledger_turnover_forecast, "forecast_rub"),
        (queries.posting_anomalies, "score"),
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, query, score
):
    row_count, valid_count = (
        query(spark, awkward_dir)
        .agg(F.count("*"), F.count_if(F.col(score).between(0, 1e15)))
        .first()
    )
    assert row_count == valid_count > 0
    assert query(spark, empty_dir).isEmpty()


def test_normal_ruble_postings_are_scored_without_being_materialized(
    spark, tmp_path, kept
):
    normal_postings = [("2018-01-09", 2, 1, 100 + i, 100 + i) for i in range(200)]
    tables = {POSTINGS: [*normal_postings, ("2018-01-09", 2, 1, 10**9, 10**9)]}
    anomalies_df = queries.posting_anomalies(spark, write_tables(tmp_path, tables))
    assert to_sorted_tuples(
        anomalies_df, "amount_rub", "reason", "counterparty_score"
    ) == [(10**9, "size", 0)]
    assert sum(map(len, kept)) < len(normal_postings)
