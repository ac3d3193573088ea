"""Measure a job's shuffle writes from the metrics of its executed plans."""

from collections.abc import Callable
from dataclasses import dataclass
from unittest import mock

from pyspark.sql import Row
from pyspark.sql.classic.dataframe import DataFrame


@dataclass(frozen=True)
class ShuffleMetrics:
    """A job's result, with the total records and bytes written by its shuffles."""

    result: list[Row]
    rows: int
    size: int


def _sum_shuffle_writes(dfs: list[DataFrame]) -> list[int]:
    """Sum shuffle records and bytes written, counting shuffles shared between plans only once."""
    spark_package = dfs[0].sparkSession._jvm.org.apache.spark
    get_plan_info = spark_package.sql.execution.SparkPlanInfo.fromSparkPlan
    nodes = [get_plan_info(df._jdf.queryExecution().executedPlan()) for df in dfs]
    ids_by_metric = {"shuffle records written": set(), "shuffle bytes written": set()}
    for node in nodes:
        children = node.children()
        metrics = node.metrics()
        nodes += map(children.apply, range(children.size()))
        if node.nodeName() == "Exchange":
            for metric in map(metrics.apply, range(metrics.size())):
                ids_by_metric.get(metric.name(), set()).add(metric.accumulatorId())
    get_accumulator = spark_package.util.AccumulatorContext.get
    return [
        sum(get_accumulator(acc_id).get().value() for acc_id in ids)
        for ids in ids_by_metric.values()
    ]


def measure_shuffles(job: Callable[[], DataFrame]) -> ShuffleMetrics:
    """Run a job and measure the shuffle writes for its result and all of its checkpoints."""
    checkpoint = DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=checkpoint
    ) as spy:
        df = job()
    result = df.collect()
    return ShuffleMetrics(
        result,
        *_sum_shuffle_writes([df, *(call.args[0] for call in spy.call_args_list)])
    )
