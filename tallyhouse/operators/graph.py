"""Reachability in a directed graph of arbitrary depth, which may contain cycles.

Edges are ``(source, target)`` rows. Both algorithms checkpoint after every iteration, so query
plans stay short and losing an executor recomputes at most one iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions.numbers import sum_if
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import (
    resolve_join_key_schema,
    find_hot_keys,
    lookup_join,
    salted_join,
    shuffled_once,
)
from tallyhouse.operators.sizing import (
    Checkpoint,
    checkpoint,
    row_size,
    union_checkpoints,
)

_HOPS_PER_PASS = 4
# Defer deduplicating against visited nodes while pending results are below this share of their size.
_PENDING_SHARE = 0.25

# Joins the edges to a DataFrame with a ``source`` column.
_Join = Callable[[DataFrame], DataFrame]


def reverse_edges(links: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return links.select(col("target").alias("source"), col("source").alias("target"))


def join_paths(
    prefixes_df: DataFrame, suffixes_df: DataFrame, prefixes_size: int
) -> DataFrame:
    """Join paths ending at node ``via`` to paths starting there. Both sides may be skewed."""
    return lookup_join(
        suffixes_df,
        prefixes_df,
        ["via"],
        "inner",
        lookup_size=prefixes_size,
        lookup_repeats=True,
    )


def _keep_shortest_paths(paths_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return paths_df.groupBy(*keys).agg(F.min("depth").alias("depth"))


def _checkpoint_paths(paths_df: DataFrame, search_depth: int) -> Checkpoint:
    """Checkpoint paths and measure the size of the ``frontier``, the paths at ``search_depth``."""
    return checkpoint(
        paths_df, frontier=sum_if(col("depth") == search_depth, row_size(paths_df))
    )


def transitive_closure(links: DataFrame) -> Checkpoint:
    """Find every pair of distinct nodes connected by a path, as ``(source, target, depth)``.

    Each iteration doubles the search depth, so twenty levels take five iterations. A shortest path
    longer than ``d`` starts with a shortest path of exactly ``d`` edges, so only those are
    extended (Ioannidis, "On the Computation of the Transitive Closure of Relational Operators").
    Each iteration checkpoints only the pairs it adds.
    """
    endpoints = ["source", "target"]
    not_self_loop = col("source") != col("target")
    search_depth = 1
    checkpoints = [
        _checkpoint_paths(
            _keep_shortest_paths(
                links.filter(not_self_loop).withColumn("depth", lit(1)), endpoints
            ),
            search_depth,
        )
    ]
    while frontier_size := checkpoints[-1].measured["frontier"]:
        closure = union_checkpoints(checkpoints)
        frontier = checkpoints[-1].rows.filter(col("depth") == search_depth)
        prefixes_df = frontier.select("source", col("target").alias("via"))
        joined_df = join_paths(
            prefixes_df, closure.rows.withColumnRenamed("source", "via"), frontier_size
        )
        extended_df = joined_df.filter(not_self_loop).select(
            *endpoints, (col("depth") + search_depth).alias("depth")
        )
        new_paths_df = _keep_shortest_paths(
            closure.rows.unionByName(extended_df), endpoints
        ).filter(col("depth") > search_depth)
        search_depth *= 2
        checkpoints.append(_checkpoint_paths(new_paths_df, search_depth))
    return union_checkpoints(checkpoints)


def _starts(frontier: DataFrame) -> DataFrame:
    return frontier.withColumnRenamed("node", "source")


def _targets_as_nodes(edges_df: DataFrame) -> DataFrame:
    return edges_df.drop("source").withColumnRenamed("target", "node")


def _iter_lazy_hops(join: _Join, frontier: DataFrame) -> Iterator[DataFrame]:
    """Yield an iteration's hops lazily, so one query reuses a broadcast or shuffle of the edges."""
    for hop in range(_HOPS_PER_PASS):
        # The initial frontier is already distinct, so the first hop needs no shuffle.
        frontier = _targets_as_nodes(
            join(_starts(frontier.distinct() if hop else frontier))
        )
        yield frontier


def _iter_checkpointed_hops(join: _Join, frontier: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint each hop. With persisted edges, Spark would recompute it for every later hop."""
    for _ in range(_HOPS_PER_PASS):
        checkpointed = checkpoint(_targets_as_nodes(join(_starts(frontier))).distinct())
        frontier = checkpointed.rows
        yield frontier
        if not checkpointed.size:
            return


@contextmanager
def _prepare_traversal(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame], Iterator[DataFrame]]]:
    """Prepare the edges once and yield a function that expands a frontier for one iteration."""
    edges = checkpoint(links.select("source", "target"))
    if edges.is_small:
        yield partial(
            _iter_lazy_hops,
            lambda sources_df: sources_df.join(broadcast(edges.rows), "source"),
        )
        return
    key = resolve_join_key_schema(edges.rows, edges.rows, ["source"])
    hot_keys = find_hot_keys(edges.rows, key)
    join = partial(salted_join, key=key, how="inner", hot=hot_keys)
    if not hot_keys and find_hot_keys(reverse_edges(edges.rows), key):
        # Searches converge on nodes with a high in-degree, skewing the join. AQE splits such a
        # join only if it is unsalted and both sides come directly from a shuffle.
        yield partial(_iter_lazy_hops, partial(join, edges.rows))
        return
    with shuffled_once(edges.rows, key, hot_keys) as partitioned_df:
        yield partial(_iter_checkpointed_hops, partial(join, partitioned_df))


def _checkpoint_new_nodes(
    candidate_dfs: Sequence[DataFrame], previous_depth: int, search_depth: int
) -> Checkpoint:
    """Checkpoint the candidate nodes whose minimum depth exceeds ``previous_depth``."""
    nodes_df = union_all(candidate_dfs)
    shortest_df = _keep_shortest_paths(nodes_df, nodes_df.drop("depth").columns)
    return _checkpoint_paths(
        shortest_df.filter(col("depth") > previous_depth), search_depth
    )


def find_reachable_nodes(seeds_df: DataFrame, links: DataFrame) -> Checkpoint:
    """Find nodes reachable from the seeds, with the minimum hop count as ``depth`` (0 for a seed).

    Seeds have a ``node`` column. Any other columns identify independent searches and are passed
    through. Each search is linear in the edge count, whereas the closure can be quadratic.

    Deduplicating against visited nodes shuffles all of them. Iterations that add few nodes, as on
    a few long paths, are therefore deduplicated only against each other until enough results
    accumulate or the search ends.
    """
    label_columns = [name for name in seeds_df.columns if name != "node"]
    node = col("node").cast(links.schema["source"].dataType)
    initial_df = seeds_df.select(
        *label_columns, node.alias("node"), lit(0).alias("depth")
    ).distinct()
    with _prepare_traversal(links) as iter_hops:

        def expand_frontier(nodes_df: DataFrame, depth: int) -> list[DataFrame]:
            hops = iter_hops(nodes_df.filter(col("depth") == depth).drop("depth"))
            return [
                df.withColumn("depth", lit(n)) for n, df in enumerate(hops, depth + 1)
            ]

        depth = finalized_depth = _HOPS_PER_PASS
        latest = _checkpoint_new_nodes(
            [initial_df, *expand_frontier(initial_df, 0)], -1, depth
        )
        finalized, pending = [latest], []
        while frontier_size := latest.measured["frontier"]:
            candidate_dfs = [
                *(part.rows for part in pending),
                *expand_frontier(latest.rows, depth),
            ]
            estimated_size = (
                sum(part.size for part in pending) + _HOPS_PER_PASS * frontier_size
            )
            visited, previous_depth, depth = (
                union_checkpoints(finalized),
                depth,
                depth + _HOPS_PER_PASS,
            )
            if estimated_size < _PENDING_SHARE * visited.size:
                latest = _checkpoint_new_nodes(candidate_dfs, previous_depth, depth)
                pending.append(latest)
            else:
                latest = _checkpoint_new_nodes(
                    [visited.rows, *candidate_dfs], finalized_depth, depth
                )
                finalized, pending, finalized_depth = [*finalized, latest], [], depth
    if pending:
        finalized.append(
            _checkpoint_new_nodes(
                [union_checkpoints(finalized + pending).rows], finalized_depth, depth
            )
        )
    return union_checkpoints(finalized)
