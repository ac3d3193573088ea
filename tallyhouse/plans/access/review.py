"""Periodic access review: detect access drift and audit usage against granted privileges."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tallyhouse.domain import READ_ONLY_PRIVILEGES
from tallyhouse.functions.text import strip_comments_and_quotes
from tallyhouse.operators.distinct import union_sets
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.joins import join_lookup, lookup_join
from tallyhouse.operators.sizing import Checkpoint, checkpoint
from tallyhouse.plans.access import grants
from tallyhouse.plans.access.grants import OBJECT_KEY
from tallyhouse.plans.access.inheritance import expand_inherited_roles
from tallyhouse.session import run_concurrently

_IDENTIFIER_PATTERN = "[A-Za-z0-9_.]+"
_WRITE_TARGET_PATTERN = (
    r"(?i)(?<=(?:\A| )(?:INTO|UPDATE|DELETE FROM|TRUNCATE|TRUNCATE TABLE) )\S+"
)


@dataclass(frozen=True)
class _AccessSnapshot:
    """Point-in-time role assignments (``held``) and the roles reachable from them (``reach``)."""

    held: Checkpoint
    reach: Checkpoint


def _build_access_snapshot(
    role_grants: DataFrame, user_grants: DataFrame, day: date
) -> _AccessSnapshot:
    user_roles = grants.active_user_roles(grants.as_of(user_grants, day))
    assignments = checkpoint(user_roles.distinct().toDF("owner", "set"))
    return _AccessSnapshot(
        assignments,
        expand_inherited_roles(assignments.rows, grants.as_of(role_grants, day)),
    )


def _diff_snapshots(
    before: Checkpoint, after: Checkpoint, join_keys: list[str]
) -> DataFrame:
    """Diff two snapshots, setting ``status`` to gained, lost or kept. Null keys never match."""
    old, new = (
        snapshot.rows.withColumn("found", lit(True)) for snapshot in (before, after)
    )
    joined = old.alias("old").join(new.alias("new"), join_keys, "full")
    status = when(isnull("old.found"), "gained").when(isnull("new.found"), "lost")
    value_cols = before.rows.drop(*join_keys).columns
    values = (coalesce(f"new.{name}", f"old.{name}").alias(name) for name in value_cols)
    return joined.select(*join_keys, *values, status.otherwise("kept").alias("status"))


def _find_changed_paths(before: _AccessSnapshot, after: _AccessSnapshot) -> DataFrame:
    """Return the user-to-role paths that were gained or lost.

    A path has changed if its assignment or inheritance chain exists in only one snapshot.
    Unchanged paths, which are the vast majority, are never expanded per user.
    """
    is_unchanged = col("status") == "kept"
    assignment_diff = checkpoint(
        _diff_snapshots(before.held, after.held, ["owner", "set"])
    ).rows
    changed_chains = checkpoint(
        _diff_snapshots(before.reach, after.reach, ["set", "node"]).filter(
            ~is_unchanged
        )
    )
    chains = union_with_label(
        "status", {"gained": after.reach.rows, "lost": before.reach.rows}
    )
    size_bytes = before.reach.size + after.reach.size
    expand = partial(lookup_join, how="inner", lookup_repeats=True)
    paths = [
        expand(
            assignment_diff.filter(~is_unchanged),
            chains,
            ["set", "status"],
            lookup_size=size_bytes,
        ),
        expand(
            assignment_diff.filter(is_unchanged).drop("status"),
            changed_chains.rows,
            ["set"],
            lookup_size=changed_chains.size,
        ),
    ]
    return union_all(paths)


def _find_roles_missing_from(ways: DataFrame, other: _AccessSnapshot) -> DataFrame:
    """Return the shortest path for each user-role pair in ``ways`` that is missing from ``other``.

    Only the users and roles referenced by those paths are looked up in the other snapshot.
    """
    users, roles = (
        checkpoint(ways.select(name).distinct()) for name in ("owner", "node")
    )
    assignments = checkpoint(
        join_lookup(other.held.rows, users, ["owner"], "left_semi")
    )
    # Avoid a semi join, which Spark would repeat for each checkpointed traversal iteration.
    reachable_roles = checkpoint(
        join_lookup(other.reach.rows.drop("depth"), roles, ["node"])
    )
    missing_roles = union_sets(assignments.rows, reachable_roles, ["node"]).outside(
        ways
    )
    shortest_path = F.min(struct("depth", col("set").alias("via_role"))).alias("way")
    return missing_roles.groupBy("owner", "node").agg(shortest_path)


def detect_access_drift(
    role_grants: DataFrame, user_grants: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """List the direct and inherited roles each user ``gained`` or ``lost`` between two dates."""
    build_snapshot = partial(_build_access_snapshot, role_grants, user_grants)
    tasks = {
        "before": partial(build_snapshot, start_date),
        "after": partial(build_snapshot, end_date),
    }
    before, after = run_concurrently(role_grants.sparkSession, tasks).values()
    paths = checkpoint(_find_changed_paths(before, after)).rows
    tasks = {
        status: partial(
            _find_roles_missing_from, paths.filter(col("status") == status), other
        )
        for status, other in (("gained", before), ("lost", after))
    }
    changes = run_concurrently(role_grants.sparkSession, tasks)
    key_cols = col("owner").alias("user_name"), col("node").alias("role_name")
    return union_with_label("status", changes).select(*key_cols, "status", "way.*")


def _count_object_usage(
    query_history: DataFrame, prod_objects: Checkpoint
) -> DataFrame:
    """Count queries, writes and distinct users per role and referenced production object."""
    tokens = regexp_extract_all(
        strip_comments_and_quotes("query_text"), lit(_IDENTIFIER_PATTERN), 0
    )
    write_targets = regexp_extract_all(
        array_join("words", " "), lit(_WRITE_TARGET_PATTERN), 0
    )
    references = (
        query_history.withColumn("words", tokens)
        .withColumn("written", array_distinct(write_targets))
        .select(
            *("role_name", "user_name", "start_time"),
            size("written").alias("writes"),
            array_union("written", "words").alias("names"),
        )
        .select("*", posexplode_outer("names").alias("place", "object_name"))
    )
    usage = join_lookup(references.drop("names"), prod_objects, ["object_name"])
    usage_by_user = usage.groupBy("role_name", *OBJECT_KEY, "user_name").agg(
        count("*").alias("queries"),
        count_if(col("place") < col("writes")).alias("writes"),
        F.max("start_time").alias("last"),
    )
    return usage_by_user.groupBy("role_name", *OBJECT_KEY).agg(
        F.sum("queries").alias("query_count"),
        F.sum("writes").alias("write_count"),
        count("user_name").alias("user_count"),
        F.max("last").alias("last_used"),
    )


def production_usage(
    query_history: DataFrame, objects: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Compare each role's usage of production tables and views with its ``live_access`` to them.

    Usage needs review if the role has no privilege on the object, or wrote with read-only access.
    """
    is_audited = (col("environment") == "production") & col("object_type").isin(
        "TABLE", "VIEW"
    )
    prod_objects = checkpoint(objects.filter(is_audited).select(*OBJECT_KEY))
    usage = checkpoint(_count_object_usage(query_history, prod_objects)).rows

    reachable_roles = expand_inherited_roles(
        usage.select(col("role_name").alias("set")).dropna(), role_grants
    )
    access_level = when(col("privilege").isin(*READ_ONLY_PRIVILEGES), "read").otherwise(
        "write"
    )
    privileges = join_lookup(
        grants.role_privileges(role_grants), prod_objects, OBJECT_KEY, "left_semi"
    )
    direct_access = privileges.select(
        col("role_name").alias("set"), *OBJECT_KEY, access_level.alias("level")
    ).distinct()
    memberships = reachable_roles.rows.select("set", "node").toDF("owner", "set")
    effective_access = union_sets(
        memberships, checkpoint(direct_access), [*OBJECT_KEY, "level"]
    )

    # The sentinel level "none" is never granted, so every usage record survives the anti join.
    levels = explode(lit(["none", "read", "write"])).alias("level")
    missing_levels = effective_access.outside(
        usage.select("*", col("role_name").alias("owner"), levels)
    )
    granted_levels = (
        when(~bool_or(col("level") == name), name) for name in ("write", "read")
    )
    live_access = coalesce(*granted_levels, lit("none"))
    needs_review = (live_access == "none") | (
        (live_access == "read") & (col("write_count") > 0)
    )
    audit_cols = live_access.alias("live_access"), needs_review.alias("needs_review")
    return missing_levels.groupBy(*usage.columns).agg(*audit_cols)
