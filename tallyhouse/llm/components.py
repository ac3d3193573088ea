"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tallyhouse.llm.frames import save
from tallyhouse.operators.joins import join_lookup, skew_aware_join
from tallyhouse.operators.sizing import Checkpoint


def _label_with_min_neighbour(edges_df: DataFrame) -> Checkpoint:
    """Label each node with the minimum id among itself and its neighbours.

    A node has converged if it is the centre of a star or a leaf with a single edge. The
    ``unsettled`` metric counts the remaining nodes.
    """
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("label"), F.max("low").alias("highest")
    )
    checkpoint = save(nodes_df, unsettled=count_if(col("label") != col("highest")))
    return Checkpoint(
        checkpoint.rows.drop("highest"), checkpoint.size, checkpoint.measured
    )


def connected_components(pairs_df: DataFrame) -> Checkpoint:
    """Assign each ``node`` in the edges ``(node, other)`` its component's minimum id as ``label``.

    Large-star and small-star steps alternate until only stars remain. The number of iterations is
    roughly logarithmic in the longest path. The input is read twice, so it should be checkpointed.
    """
    endpoints = greatest("node", "other").alias("high"), least("node", "other").alias(
        "low"
    )
    edges_df = pairs_df.select(*endpoints).filter(col("high") != col("low"))
    while (labels := _label_with_min_neighbour(edges_df)).measured["unsettled"]:
        large_star_df = save(
            join_lookup(edges_df.withColumnRenamed("low", "node"), labels, ["node"])
        ).rows
        min_label_df = large_star_df.groupBy("high").agg(F.min("label").alias("low"))
        new_high = when(col("label") == col("low"), col("high")).otherwise(col("label"))
        small_star_df = skew_aware_join(
            large_star_df, min_label_df, ["high"], "inner"
        ).select(new_high.alias("high"), "low")
        edges_df = save(small_star_df.distinct()).rows
    return labels


def with_component_labels(df: DataFrame, components: Checkpoint) -> DataFrame:
    """Add the component ``label`` for each row's ``node``. Isolated nodes use their own id."""
    labelled_df = join_lookup(df, components, ["node"], "left")
    return labelled_df.withColumn("label", coalesce("label", "node"))
