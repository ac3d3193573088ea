"""Tests for source readers, schema validation and atomic table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from tallyhouse.operators.merge import aggregate_strategy, merge_batch, upsert_strategy
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.warehouse.jobs import incremental_daily_summary, warehouse_build
from tallyhouse.sources import tables
from tallyhouse.sources.folders import resolve_target, shared_folder
from tallyhouse.sources.readers import read_source, stream_source
from tallyhouse.sources.schemas import SCHEMAS, SchemaError
from tallyhouse.sources.tables import Layout, StoredTable
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("read", [read_source, stream_source])
def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, awkward_source, tmp_path, read
):
    customers_df = read_source(spark, awkward_source, "bank_customers")
    invalid_df = customers_df.drop("risk_rating").withColumn("total_aum", lit(1.5))
    invalid_df.write.parquet(f"{tmp_path}/bank_customers.parquet")
    with pytest.raises(
        SchemaError, match="risk_rating is missing.*total_aum is double"
    ):
        read(spark, str(tmp_path), "bank_customers")


def test_schema_is_revalidated_after_source_changes(spark, awkward_source, tmp_path):
    customers_df = read_source(spark, awkward_source, "bank_customers")
    customers_df.write.parquet(f"{tmp_path}/bank_customers.parquet")
    read_source(spark, str(tmp_path), "bank_customers")
    customers_df.drop("total_aum").write.parquet(
        f"{tmp_path}/bank_customers.parquet", "overwrite"
    )
    with pytest.raises(SchemaError):
        read_source(spark, str(tmp_path), "bank_customers")


def test_build_writes_nothing_if_any_source_schema_is_invalid(
    spark, awkward_source, tmp_path, target
):
    for name in ("bank_customers", "bank_transactions", "compliance_alerts"):
        df = read_source(spark, awkward_source, name).drop("severity")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SchemaError, match="compliance_alerts"):
        warehouse_build(spark, str(tmp_path), target=target)
    assert not Path(target).exists()


def test_catalog_tables_allow_uppercase_and_extra_columns(spark, awkward_source):
    roles_df = read_source(spark, awkward_source, "account_roles").withColumn(
        "owner", lit("x")
    )
    spark.sql("CREATE DATABASE exports")
    roles_df.toDF(*map(str.upper, roles_df.columns)).write.saveAsTable(
        "exports.account_roles"
    )
    result_df = read_source(spark, "catalog:exports", "account_roles")
    assert result_df.columns == [*SCHEMAS["account_roles"], "owner"]
    assert_same_rows(result_df, roles_df.collect())


def test_default_target_is_under_checkpoint_dir(spark):
    assert resolve_target(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_leaves_table_unchanged(spark, target):
    table = StoredTable(spark, target, "numbers")
    table.replace(spark.range(2), {"run": 1})
    failing_expr = when(col("id") < 90, col("id")).otherwise(raise_error("disk lost"))
    with pytest.raises(PySparkException, match="disk lost"):
        table.replace(spark.range(100).select(failing_expr.alias("id")), {"run": 2})
    reopened_table = StoredTable(spark, target, "numbers")
    assert reopened_table.progress == {"run": 1}
    assert_same_rows(reopened_table.read(), [(0,), (1,)])


def test_previous_snapshot_remains_readable_after_replace(spark, target):
    table = StoredTable(spark, target, "numbers")
    old_df = table.replace(spark.range(2))
    new_df = table.replace(old_df.select((col("id") + 10).alias("id")))
    assert_same_rows(old_df, [(0,), (1,)])
    assert_same_rows(new_df, [(10,), (11,)])
    (superseded_folder,) = table.superseded_folders()
    assert all(superseded_folder in file for file in old_df.inputFiles())


def test_second_concurrent_writer_fails_to_commit(spark, target):
    first_writer, second_writer = (
        StoredTable(spark, target, "numbers") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert StoredTable(spark, target, "numbers").read().count() == 1


@pytest.mark.parametrize("sliced", [True, False])
def test_upsert_updates_matching_keys_and_inserts_new_keys(spark, target, sliced):
    schema = "part string, key int, value int"
    table = StoredTable(
        spark, target, "values", Layout(slice_by=col("part") if sliced else None)
    )
    for rows in (
        [("a", 1, 1), ("a", None, 2), ("b", 1, 3)],
        [("a", None, 9), ("c", 1, 4)],
    ):
        merge_batch(
            table, spark.createDataFrame(rows, schema), upsert_strategy(["part", "key"])
        )
    assert_same_rows(
        table.read(), [("a", 1, 1), ("a", None, 9), ("b", 1, 3), ("c", 1, 4)]
    )


def test_merge_rewrites_only_affected_partitions(spark, target):
    schema = "part string, value bigint"
    strategy = aggregate_strategy(["part"])
    table = StoredTable(spark, target, "sums", Layout(slice_by=col("part")))
    merge_batch(
        table, spark.createDataFrame([("a: 1/2", 1), ("b", 2)], schema), strategy
    )
    unaffected_files = table.read(["b"]).inputFiles()
    merge_batch(table, spark.createDataFrame([("a: 1/2", 5)], schema), strategy)
    assert table.changed_slices == ["a: 1/2"]
    assert table.read(["b"]).inputFiles() == unaffected_files
    assert_same_rows(table.read(), [("a: 1/2", 6), ("b", 2)])


def test_clustering_spreads_duplicate_rows_across_files(large_spark, target):
    duplicates_df = large_spark.range(0, 8_000, numPartitions=8).select(
        lit("same").alias("value")
    )
    stored_df = StoredTable(large_spark, target, "copies", Layout(["value"])).replace(
        duplicates_df
    )
    file_row_counts = stored_df.groupBy(input_file_name()).count().collect()
    assert (
        len(file_row_counts) == 4
        and max(row["count"] for row in file_row_counts) <= 3_000
    )


def test_loaded_at_is_required_only_by_jobs_that_use_it(
    spark, awkward_source, tmp_path
):
    for name in ("bank_customers", "bank_transactions", "compliance_alerts"):
        df = read_source(spark, awkward_source, name).drop("loaded_at")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    manifest_df = warehouse_build(spark, str(tmp_path))
    assert_matches_sql(manifest_df, plain_sql("warehouse_build"), awkward_source)
    with pytest.raises(SchemaError, match="loaded_at is missing"):
        incremental_daily_summary(spark, str(tmp_path))


def test_compaction_keeps_folder_count_logarithmic_in_batch_count(
    spark, target, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_MERGE", 2)
    for batch_number in range(1, 10):
        table = StoredTable(spark, target, "numbers")
        table.append_compacting(
            spark.range(batch_number, batch_number + 1, numPartitions=1)
        )
        assert len(table.paths()) == batch_number.bit_count()
    assert_same_rows(spark.read.parquet(*table.paths()), [(n,) for n in range(1, 10)])


def test_catalog_view_is_refreshed_on_every_commit(spark, target):
    table = StoredTable(spark, target, "followed")
    table.replace(spark.range(2))
    table.register("default")
    StoredTable(spark, target, "followed").replace(spark.range(5))
    assert spark.table("default.followed").count() == 5
    StoredTable(spark, target, "followed", Layout(slice_by=col("id"))).replace(
        spark.range(0)
    )
    assert spark.table("default.followed").count() == 0
