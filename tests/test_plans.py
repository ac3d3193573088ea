"""Tests for physical plan properties that affect job scalability."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.domain import RUN_DATE
from tallyhouse.functions.periods import to_day
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.plans.quality.profiles import source_profile
from tallyhouse.plans.usage import jobs as usage
from tallyhouse.plans.warehouse import compliance, marts
from tallyhouse.plans.warehouse import jobs as warehouse
from tallyhouse.sources.readers import read_bank_sources, read_source
from tests.comparing import get_physical_plan
from tests.sessions import create_session
from tests.tables import make_query_row


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def count_table_scans(table_name: str, df: DataFrame) -> int:
    return len(re.findall(f"Location: .*{table_name}", get_physical_plan(df)))


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "job", [warehouse.stg_transactions, usage.pii_scan, usage.destructive_statements]
)
def test_row_level_jobs_do_not_shuffle(large_spark, sample_source, job):
    assert count_shuffles(job(large_spark, sample_source)) == 0


def test_daily_mart_prunes_columns_and_shuffles_once(large_spark, sample_source):
    mart_df = marts.daily_mart(
        read_bank_sources(large_spark, sample_source)["bank_transactions"]
    )
    grain = {"transaction_date", "business_line", "branch_city"}
    assert get_scanned_columns(mart_df) == [grain | {"transaction_type", "amount"}]
    assert count_shuffles(mart_df) == 1
    assert "md5" not in get_physical_plan(mart_df)


def test_risk_mart_avoids_collect_aggregates_and_forced_broadcasts(
    large_spark, sample_source
):
    plan = get_physical_plan(
        marts.risk_mart(*read_bank_sources(large_spark, sample_source).values())
    )
    assert not re.search("collect_|Broadcast|Window|transaction_id", plan)


def test_risk_mart_scans_transactions_once(large_spark, sample_source):
    mart_df = marts.risk_mart(*read_bank_sources(large_spark, sample_source).values())
    assert count_table_scans("bank_transactions", mart_df) == 1


def test_alert_mart_joins_sources_once_and_checkpoints_result(
    large_spark, sample_source
):
    tables = read_bank_sources(large_spark, sample_source)
    with mock.patch.object(
        compliance, "checkpoint", wraps=compliance.checkpoint
    ) as checkpoint_spy:
        mart_df = marts.alert_mart(
            tables["bank_customers"], tables["compliance_alerts"], RUN_DATE
        )
    dfs = [mart_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    assert sum(count_table_scans("compliance_alerts", df) for df in dfs) == 1


def test_staged_alerts_support_predicate_pushdown_without_broadcast(
    large_spark, sample_source
):
    alerts_df = warehouse.stg_compliance_alerts(large_spark, sample_source)
    plan = get_physical_plan(alerts_df.filter("alert_date = DATE '2026-01-05'"))
    assert (
        re.search(r"PushedFilters: .*EqualTo\(alert_date", plan)
        and "Broadcast" not in plan
    )


def test_highly_compressed_lookup_is_not_broadcast(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    duplicates_df = session.range(20_000).select(
        lit(1).alias("id"), lit("x" * 100).alias("text")
    )
    duplicates_df.write.parquet(f"{tmp_path}/copies")
    lookup_df = session.read.parquet(f"{tmp_path}/copies")
    joined_df = lookup_join(
        session.range(50_000), lookup_df, ["id"], lookup_repeats=True
    )
    assert estimate_size_bytes(
        lookup_df
    ) < 100_000 and "Broadcast" not in get_physical_plan(joined_df)


def test_source_profile_scans_each_source_twice(large_spark, sample_source):
    tables = read_bank_sources(large_spark, sample_source)
    profile_df = source_profile(tables, RUN_DATE)
    assert [count_table_scans(name, profile_df) for name in tables] == [2, 2, 2]


def test_period_filter_prunes_date_partitions(spark, source_of, tmp_path):
    source = source_of(
        query_history=[make_query_row("2026-04-25 23:59"), make_query_row("2026-04-26")]
    )
    history_df = read_source(spark, source, "query_history").withColumn(
        "start_date", to_day("start_time")
    )
    history_df.write.partitionBy("start_date").parquet(
        f"{tmp_path}/query_history.parquet"
    )
    # Corrupt the out-of-range partition so the job fails if it is read.
    (out_of_range_file,) = tmp_path.glob("*/start_date=2026-04-26/*.parquet")
    out_of_range_file.write_bytes(b"not parquet")
    profile_df = usage.query_type_profile(spark, str(tmp_path))
    assert (
        profile_df.first().query_count == 1
        and "query_text" not in get_physical_plan(profile_df)
    )


def test_staging_suite_scans_full_transaction_rows_once(large_spark, sample_source):
    scans = get_scanned_columns(quality.staging_test_suite(large_spark, sample_source))
    assert sum("amount" in scan for scan in scans) == 1
