"""Reconcile counts and amounts between the raw sources and the marts.

Source totals deliberately share no aggregation logic with the marts, so a bug on either side
shows up as a mismatch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, trim, when

from tallyhouse.domain import CREDIT_TYPES, DEBIT_TYPES, SAR_FILED
from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.plans.warehouse.marts import ALERT_MART, DAILY_MART, RISK_MART

# Maps each mart's measures to the source metrics that their totals should match.
MEASURES = {
    DAILY_MART: {
        "transaction_count": "transactions",
        "total_credit_amount": "credits",
        "total_debit_amount": "debits",
    },
    RISK_MART: {
        "total_transactions": "transactions",
        "total_transaction_amount": "amount",
        "total_alerts": "alerts",
        "sar_filed_count": "reports",
    },
    ALERT_MART: {"alert_rows": "alerts"},
}
_TOTALS = ("source_total", "dropped_total", "multiplied_total", "mart_total")
_MEASURE_TYPE = "decimal(38,2)"


def _aggregate_per_customer(
    customers: DataFrame, transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Sum source metrics per customer id; ``copies`` is its row count in the customer table."""
    one = lit(1)
    amount = col("amount")
    transaction_type = trim("transaction_type")
    facts_df = union_all(
        [
            customers.select(
                "customer_id", isnotnull("customer_id").cast("int").alias("copies")
            ),
            transactions.select(
                "customer_id",
                one.alias("transactions"),
                amount,
                when(transaction_type.isin(*CREDIT_TYPES), amount).alias("credits"),
                when(transaction_type.isin(*DEBIT_TYPES), amount).alias("debits"),
            ),
            alerts.select(
                "customer_id",
                one.alias("alerts"),
                when(trim("status") == SAR_FILED, one).alias("reports"),
            ),
        ]
    )
    sum_exprs = (F.sum(name).alias(name) for name in facts_df.columns[1:])
    return facts_df.groupBy("customer_id").agg(*sum_exprs).fillna(0, ["copies"])


def _measure_struct(mart: str, measure: str, **values: Column) -> Column:
    totals = {name: total(value, _MEASURE_TYPE) for name, value in values.items()}
    return struct(
        lit(mart).alias("mart"), lit(measure).alias("measure"), *alias_columns(totals)
    )


def _aggregate_to_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.agg(array(*structs).alias("entries")).select(inline("entries"))


def reconcile_layers(
    sources: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare source and mart totals for ``MEASURES`` and report the ``unexplained`` difference.

    Two differences are expected: the risk mart drops rows with unknown customers, and both
    marts that join to customers fan out on duplicate customer ids.
    """
    customer_row_count = col("copies")
    source_structs = []
    mart_totals = []
    for mart, measures in MEASURES.items():
        is_dropped = (customer_row_count == 0) & (mart == RISK_MART)
        has_fanout = (customer_row_count > 1) & (mart != DAILY_MART)
        for measure, source_value in zip(measures, map(col, measures.values())):
            dropped = when(is_dropped, source_value)
            fanout_excess = when(has_fanout, source_value * (customer_row_count - 1))
            source_structs.append(
                _measure_struct(
                    mart,
                    measure,
                    **dict(zip(_TOTALS, (source_value, dropped, fanout_excess)))
                )
            )
        mart_structs = [
            _measure_struct(mart, measure, mart_total=col(measure))
            for measure in measures
        ]
        mart_totals.append(
            _aggregate_to_rows(
                marts[mart].withColumn("alert_rows", lit(1)), mart_structs
            )
        )

    totals_df = union_all(
        [
            _aggregate_to_rows(
                _aggregate_per_customer(*sources.values()), source_structs
            ),
            *mart_totals,
        ]
    )
    comparison_df = totals_df.groupBy("mart", "measure").agg(
        *(F.max(name).alias(name) for name in _TOTALS)
    )
    source_total, dropped, multiplied_total, mart_total = map(col, _TOTALS)
    return comparison_df.withColumn(
        "unexplained",
        (mart_total - source_total + dropped - multiplied_total).cast(_MEASURE_TYPE),
    )
