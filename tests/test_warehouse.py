from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, stopping_before
from tillstone import Warehouse
from tillstone.sources.warehouse import SchemaMismatchError, open_warehouse

SCHEMA = "id long, region string"


def test_tables_persist_across_warehouse_instances(spark, warehouse):
    warehouse.overwrite(
        "stock", create_df(spark, SCHEMA, [(1, "north")]), notes={"load": 7}
    )
    spark.catalog.dropTempView("stock")
    reopened = Warehouse(spark, warehouse.location)
    reopened.register()
    assert (reopened.tables(), reopened.notes("stock")) == (["stock"], {"load": 7})
    assert to_multiset(spark.sql("SELECT * FROM stock")) == to_multiset([(1, "north")])
    with pytest.raises(LookupError, match="no table absent"):
        reopened.read("absent")


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    before = warehouse.overwrite("stock", create_df(spark, SCHEMA, [(1, "north")]))
    after = warehouse.overwrite("stock", before.withColumn("id", F.col("id") + 1))
    assert (to_multiset(before), to_multiset(after)) == (
        to_multiset([(1, "north")]),
        to_multiset([(2, "north")]),
    )


def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.overwrite("numbers", failing_df)
    assert to_multiset(warehouse.read("numbers")) == to_multiset(spark.range(3))


def test_interrupted_first_write_does_not_create_table(spark, warehouse):
    with stopping_before("numbers"):
        warehouse.overwrite("numbers", spark.range(3))
    assert warehouse.tables() == []
    assert warehouse.append("numbers", spark.range(2)).count() == 2


def test_schema_change_requires_replace_schema(spark, warehouse):
    warehouse.overwrite("stock", create_df(spark, SCHEMA, [(1, "north")]))
    mismatched_df = create_df(spark, "id string, region string", [("one", "south")])
    for write in (warehouse.overwrite, warehouse.append):
        with pytest.raises(SchemaMismatchError):
            write("stock", mismatched_df)
    assert to_multiset(warehouse.read("stock")) == to_multiset([(1, "north")])
    assert to_multiset(
        warehouse.overwrite("stock", mismatched_df, replace_schema=True)
    ) == to_multiset(mismatched_df)


def test_reads_and_replaces_partitions_with_null_or_special_values(spark, warehouse):
    regions = [None, "north", "a/b=c", "50% *", "007", "[x]{y}", "Zoë"]
    warehouse.overwrite(
        "stock",
        create_df(spark, SCHEMA, list(enumerate(regions))),
        partition_by=["region"],
    )
    for row_id, region in enumerate(regions):
        assert to_multiset(
            warehouse.read("stock", [{"region": region}])
        ) == to_multiset([(row_id, region)])

    partitions = [{"region": None}, {"region": "north"}]
    result_df = warehouse.replace_partitions(
        "stock", create_df(spark, SCHEMA, [(9, "north")]), partitions
    )
    assert to_multiset(result_df) == to_multiset(
        [(9, "north"), *list(enumerate(regions))[2:]]
    )
    with pytest.raises(ValueError, match="not partition columns"):
        warehouse.read("stock", [{"id": 1}])


def test_emptying_table_preserves_schema(spark, warehouse):
    df = create_df(spark, "day date, id long", [(date(2025, 1, 1), 1)])
    warehouse.overwrite("days", df, partition_by=["day"])
    empty_df = warehouse.replace_partitions(
        "days", df.limit(0), [{"day": date(2025, 1, 1)}]
    )
    assert (empty_df.count(), empty_df.dtypes) == (0, df.dtypes)


def test_compaction_preserves_rows_and_metadata_and_leaves_old_files_unused(
    spark, warehouse
):
    for batch_id in range(3):
        fragmented_df = warehouse.append(
            "numbers", spark.range(10), notes={"batch": batch_id}
        )
    assert warehouse.unused_folders("numbers") == []
    compacted_df = warehouse.compact("numbers")
    assert (to_multiset(compacted_df), warehouse.notes("numbers")) == (
        to_multiset(fragmented_df),
        {"batch": 2},
    )
    assert len(compacted_df.inputFiles()) == 1
    assert len(warehouse.unused_folders("numbers")) == 3


def test_only_replaced_partitions_are_unused(spark, warehouse):
    warehouse.overwrite(
        "stock",
        create_df(spark, SCHEMA, [(1, "north"), (2, "south")]),
        partition_by=["region"],
    )
    warehouse.replace_partitions(
        "stock", create_df(spark, SCHEMA, [(3, "north")]), [{"region": "north"}]
    )
    assert [
        folder.rpartition("/")[2] for folder in warehouse.unused_folders("stock")
    ] == ["region=north"]


@pytest.mark.parametrize("name", ["", "../outside", "a*", "two words"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.overwrite(name, spark.range(1))


def test_trial_run_does_not_replace_real_warehouse_views(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(3))
    open_warehouse(spark, None).overwrite("numbers", spark.range(9))
    assert (spark.table("numbers").count(), spark.table("trial_numbers").count()) == (
        3,
        9,
    )
