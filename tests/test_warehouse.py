from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.audit.queries import run_status
from tallyhouse.schemas import PRODUCTS, SNAPSHOTS
from tallyhouse.sources.partitions import partition_key
from tallyhouse.sources.scratch import Scratch, get_shared_folder
from tallyhouse.sources.tables import read_table
from tests.support import (
    list_data_files,
    make_dataframe,
    to_sorted_tuples,
    write_tables,
)

THREE_DAY_ROWS = [
    ("2018-01-01", 1, 1, 10),
    ("2018-01-02", 1, 1, 20),
    ("2018-01-03", 1, 1, 30),
]


def test_replace_partitions_clears_empty_and_preserves_unlisted_partitions(
    spark, warehouse
):
    warehouse.replace(SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, THREE_DAY_ROWS))
    files_before = list_data_files(warehouse, SNAPSHOTS)
    partition_keys = [partition_key("2018-01-02"), partition_key("2018-01-03")]
    warehouse.replace_partitions(
        SNAPSHOTS,
        make_dataframe(spark, SNAPSHOTS, [("2018-01-02", 2, 1, 5)]),
        partition_keys,
    )

    assert to_sorted_tuples(warehouse.read(SNAPSHOTS)) == [
        THREE_DAY_ROWS[0],
        ("2018-01-02", 2, 1, 5),
    ]
    assert [
        name.split("/")[0]
        for name in files_before & list_data_files(warehouse, SNAPSHOTS)
    ] == ["on_date=2018-01-01"]


def test_replace_job_count_is_independent_of_stale_partition_count(spark, warehouse):
    def count_replace_jobs(num_days):
        stale_df = (
            spark.range(num_days)
            .selectExpr("DATE'2017-01-01' + int(id)", "1", "2", "3")
            .toDF(*SNAPSHOTS.columns)
        )
        warehouse.replace(SNAPSHOTS, stale_df)
        spark.sparkContext.setJobGroup(
            job_group := f"{warehouse.prefix}{num_days}", "one replacement"
        )
        warehouse.replace(
            SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, THREE_DAY_ROWS[:1])
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_replace_jobs(120) == count_replace_jobs(1)
    assert (
        to_sorted_tuples(read_table(spark, warehouse.root, SNAPSHOTS))
        == THREE_DAY_ROWS[:1]
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, THREE_DAY_ROWS))
    files_before = list_data_files(warehouse, SNAPSHOTS)
    warehouse.upsert(
        SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, [("2018-01-03", 2, 1, 7)])
    )

    assert to_sorted_tuples(warehouse.read(SNAPSHOTS)) == [
        *THREE_DAY_ROWS,
        ("2018-01-03", 2, 1, 7),
    ]
    assert len(files_before & list_data_files(warehouse, SNAPSHOTS)) == 2


@pytest.mark.parametrize(
    "table, rows", [(SNAPSHOTS, THREE_DAY_ROWS), (PRODUCTS, [(1, "Card", None, None)])]
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, table, rows):
    warehouse.replace(table, make_dataframe(spark, table, rows))
    failing_df = (
        make_dataframe(spark, table, rows)
        .repartition(2)
        .withColumn(table.columns[-1], F.raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost|TASK_WRITE_FAILED"):
        warehouse.replace(table, failing_df)
    assert to_sorted_tuples(warehouse.read(table)) == rows


@pytest.mark.parametrize("listed", [[], [partition_key("2018-01-01")]])
def test_large_partition_is_written_by_multiple_tasks(
    spark, warehouse, as_on_a_cluster, listed
):
    df = (
        spark.range(5000)
        .selectExpr("DATE'2018-01-01'", "id", "1", "0")
        .toDF(*SNAPSHOTS.columns)
    )
    assert warehouse.replace_partitions(SNAPSHOTS, df, listed) == 5000
    assert len(list_data_files(warehouse, SNAPSHOTS)) >= 6


def test_publish_overwrites_data_and_schema(spark, warehouse):
    warehouse.publish("dm", "result", make_dataframe(spark, "key int", [(1,)]))
    assert to_sorted_tuples(
        warehouse.publish(
            "dm", "result", make_dataframe(spark, "name string, key int", [("a", 2)])
        )
    ) == [("a", 2)]


def test_base_directory_is_read_in_place_and_never_modified(spark, tmp_path):
    base_dir = write_tables(tmp_path / "base", {SNAPSHOTS: THREE_DAY_ROWS})
    warehouse = Warehouse.temporary(spark, base_dir)
    assert to_sorted_tuples(
        warehouse.read(SNAPSHOTS)
    ) == THREE_DAY_ROWS and not list_data_files(warehouse, SNAPSHOTS)

    warehouse.replace(SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, []))
    assert warehouse.read(SNAPSHOTS).isEmpty()
    assert to_sorted_tuples(read_table(spark, base_dir, SNAPSHOTS)) == THREE_DAY_ROWS


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "bank's books")
    Warehouse(spark, root, prefix="first_").replace(
        SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, THREE_DAY_ROWS)
    )
    reopened = Warehouse(spark, root, prefix="second_")

    assert (
        to_sorted_tuples(reopened.read(SNAPSHOTS))
        == to_sorted_tuples(read_table(spark, root, SNAPSHOTS))
        == THREE_DAY_ROWS
    )
    assert spark.table("second_ds.ft_balance_f").count() == 3

    assert (
        to_sorted_tuples(Warehouse(spark, root, prefix="second_").read(SNAPSHOTS))
        == THREE_DAY_ROWS
    )
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path / "another bank"), prefix="second_").read(
            SNAPSHOTS
        )


def test_failure_is_logged_with_duration_and_reraised(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.audit.run("some_mart", "Fill"):
        raise ZeroDivisionError("no rate")

    started_event, failed_event = to_sorted_tuples(
        warehouse.audit.events(), "log_id", "status", "duration"
    )
    assert started_event[1:] == ("STARTED", None) and failed_event[2] > timedelta(0)
    runs_df = run_status(warehouse.spark, warehouse.root)
    assert to_sorted_tuples(runs_df, "status", "message", "events") == [
        ("FAILED", "Fill; ZeroDivisionError: no rate", 2)
    ]


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_directory(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path("").startswith(get_shared_folder(spark))
        scratch_dir = Path(urlparse(scratch.path("")).path)
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
