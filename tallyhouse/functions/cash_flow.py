"""Column expressions for classifying transactions as credits or debits.

Amounts keep their original sign and currency: a negative withdrawal is a reversal and increases
the net flow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.domain import CREDIT_TYPES, DEBIT_TYPES


def is_negative_amount(amount_col: str) -> Column:
    """Return whether the amount is negative, or false if it is null."""
    return coalesce(col(amount_col) < 0, lit(False))


def positive_amount(amount: Column) -> Column:
    """Return the amount if it is positive, otherwise null."""
    return when(amount > 0, amount)


def credit_amount(amount: Column, type_col: str = "transaction_type") -> Column:
    """Return the amount for credit transaction types, otherwise zero."""
    return when(col(type_col).isin(*CREDIT_TYPES), amount).otherwise(0)


def debit_amount(amount: Column, type_col: str = "transaction_type") -> Column:
    """Return the amount for debit transaction types, otherwise zero."""
    return when(col(type_col).isin(*DEBIT_TYPES), amount).otherwise(0)


def net_amount(amount: Column, type_col: str = "transaction_type") -> Column:
    """Return the credit amount minus the debit amount."""
    return credit_amount(amount, type_col) - debit_amount(amount, type_col)


def flow_class(type_col: str = "transaction_type") -> Column:
    """Classify a transaction as ``credit``, ``debit`` or ``other`` by its type."""
    is_credit = col(type_col).isin(*CREDIT_TYPES)
    is_debit = col(type_col).isin(*DEBIT_TYPES)
    return when(is_credit, "credit").when(is_debit, "debit").otherwise("other")


def transaction_direction(amount_col: str = "transaction_amount") -> Column:
    """Return ``credit`` or ``debit`` based on the amount's sign, or null for a null amount."""
    return when(col(amount_col) < 0, "debit").when(col(amount_col) >= 0, "credit")
