"""Quarantine transactions that fail row-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, trim, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.sources.schemas import BANK_SOURCES, SCHEMAS


def split_transactions(
    raw_df: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the invalid rows with all their failure ``reasons``.

    Source values are left unchanged. Transactions are joined to the orphan customer ids instead
    of the full customer table. That set is usually small enough to broadcast, which avoids
    shuffling the transactions.
    """
    referenced_ids_df = raw_df.select("customer_id").dropna().distinct()
    known_ids_df = customers.select("customer_id").distinct()
    orphan_ids = checkpoint(
        referenced_ids_df.join(known_ids_df, "customer_id", "left_anti")
    )
    orphan_flags_df = orphan_ids.rows.withColumn("_unknown", lit(True))
    flagged_df = lookup_join(
        raw_df, orphan_flags_df, ["customer_id"], lookup_size=orphan_ids.size
    )

    accepted_values = BANK_SOURCES["bank_transactions"].accepted
    schema_columns = [
        name for name in SCHEMAS["bank_transactions"] if name in raw_df.columns
    ]
    failure_conditions = {
        **{f"null:{name}": isnull(name) for name in schema_columns},
        **{
            f"value:{name}": ~trim(name).isin(*values)
            for name, values in accepted_values.items()
        },
        "orphan:customer_id": col("_unknown"),
    }
    reasons = [
        when(condition, reason)
        for reason, condition in sorted(failure_conditions.items())
    ]
    is_valid = isnull(coalesce(*reasons))
    return (
        flagged_df.filter(is_valid).select(*raw_df.columns),
        flagged_df.filter(~is_valid).select(
            *raw_df.columns, concat_ws(",", *reasons).alias("reasons")
        ),
    )
