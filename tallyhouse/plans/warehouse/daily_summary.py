"""Daily summary mart: transaction volume and cash flow per business line and branch city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.functions.cash_flow import credit_amount, debit_amount, net_amount
from tallyhouse.functions.numbers import exact_mean, to_cents, money_sum
from tallyhouse.operators.checks import reconcile_counts

DAILY_GRAIN = ("transaction_date", "business_line", "branch_city")
DAILY_COLUMNS = (
    *DAILY_GRAIN,
    "transaction_count",
    "total_credit_amount",
    "total_debit_amount",
    "net_flow",
    "average_transaction_amount",
)


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate staged transactions into sums and counts that are additive across batches."""
    cents = to_cents("transaction_amount")
    return transactions.groupBy(*DAILY_GRAIN).agg(
        count("*").alias("transaction_count"),
        money_sum(credit_amount(cents)).alias("total_credit_amount"),
        money_sum(debit_amount(cents)).alias("total_debit_amount"),
        money_sum(net_amount(cents)).alias("net_flow"),
        money_sum(cents).alias("amount_sum"),
        count("transaction_amount").alias("amount_count"),
    )


def with_average(totals: DataFrame) -> DataFrame:
    """Add the average transaction amount to the output of ``daily_totals``."""
    mean = exact_mean("amount_sum", "amount_count", places=6).cast("decimal(22,6)")
    return totals.withColumn("average_transaction_amount", mean)


def daily_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate staged transactions by date, business line and city, including null keys."""
    return with_average(daily_totals(transactions)).select(*DAILY_COLUMNS)


def find_mismatched_groups(transactions: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the groups whose counts differ between the daily mart and staged transactions."""
    return reconcile_counts(transactions, mart, DAILY_GRAIN, "transaction_count")
