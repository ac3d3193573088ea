"""Effective access for roles and users, resolved through transitive role inheritance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.domain import READ_ONLY_PRIVILEGES
from tallyhouse.functions.numbers import total, sum_if
from tallyhouse.operators.distinct import union_sets
from tallyhouse.operators.frames import single_row_df, union_all
from tallyhouse.operators.graph import (
    join_paths,
    find_reachable_nodes,
    reverse_edges,
    transitive_closure,
)
from tallyhouse.operators.joins import join_lookup, lookup_join
from tallyhouse.operators.sizing import Checkpoint, checkpoint, union_checkpoints
from tallyhouse.plans.access import grants
from tallyhouse.plans.access.grants import OBJECT_KEY, PRIVILEGE_KEY
from tallyhouse.session import run_concurrently


def _inheritance_edges(role_grants: DataFrame) -> DataFrame:
    return grants.role_edges(role_grants).toDF("source", "target")


def expand_inherited_roles(roles: DataFrame, role_grants: DataFrame) -> Checkpoint:
    """Map each role in the ``set`` column to itself and every role it inherits, as ``node``."""
    seeds = roles.select("set", col("set").alias("node"))
    return find_reachable_nodes(seeds, _inheritance_edges(role_grants))


def build_role_hierarchy(role_grants: DataFrame) -> DataFrame:
    """List inherited roles with their depth, flagging those with both direct and indirect paths."""
    closure = transitive_closure(_inheritance_edges(role_grants))
    edge_keys = ["source", "target"]
    direct = closure.rows.filter(col("depth") == 1)
    first_hops = direct.select("source", col("target").alias("via"))
    path_suffixes = closure.rows.select(col("source").alias("via"), "target")
    multi_hop_paths = join_paths(first_hops, path_suffixes, closure.size)
    flagged = (
        union_all(
            [direct, multi_hop_paths.select(*edge_keys, lit(True).alias("detour"))]
        )
        .groupBy(*edge_keys)
        .agg(
            F.max("depth").alias("depth"),
            (count("detour") > 0).alias("double_inheritance"),
        )
        .filter(isnotnull("depth"))
    )
    indirect = closure.rows.filter(col("depth") > 1).withColumn(
        "double_inheritance", lit(False)
    )
    column_mapping = {"source": "grantee_role", "target": "granted_role"}
    return flagged.unionByName(indirect).withColumnsRenamed(column_mapping)


def find_inheriting_roles(
    role_grants: DataFrame, admin_roles: Sequence[str]
) -> Checkpoint:
    """Map each ``admin_role`` to itself and every role that inherits it, as ``node``."""
    admin_roles_df = single_row_df(
        role_grants.sparkSession, admin_role=explode(lit(list(admin_roles)))
    )
    seeds = admin_roles_df.withColumn("node", col("admin_role"))
    return find_reachable_nodes(seeds, reverse_edges(_inheritance_edges(role_grants)))


def privileged_users(user_grants: DataFrame, inheriting_roles: Checkpoint) -> DataFrame:
    """Find each user's shortest path to each admin role, given ``find_inheriting_roles`` output."""
    assignments = grants.active_user_roles(user_grants).toDF("user_name", "node")
    paths = lookup_join(
        assignments,
        inheriting_roles.rows,
        ["node"],
        "inner",
        lookup_size=inheriting_roles.size,
    )
    shortest_path = F.min(struct("depth", col("node").alias("via_role"))).alias("way")
    admin_users = paths.groupBy("user_name", "admin_role").agg(shortest_path)
    return admin_users.select("user_name", "admin_role", "way.*")


def unused_roles(
    roles: DataFrame, role_grants: DataFrame, user_grants: DataFrame
) -> DataFrame:
    """Return the roles that are neither assigned to nor inherited by any user."""
    assigned_roles = grants.active_user_roles(user_grants).select(
        col("role_name").alias("node")
    )
    reachable = find_reachable_nodes(
        assigned_roles, _inheritance_edges(role_grants)
    ).rows.select(col("node").alias("role_name"))
    return roles.join(reachable, "role_name", "left_anti").select(
        "role_name", "created_on", "is_system"
    )


def production_access(role_grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the production objects each role can access, and flag roles with read-only access."""
    prod_objects = objects.filter(col("environment") == "production").select(
        *OBJECT_KEY
    )
    privileges = lookup_join(
        grants.role_privileges(role_grants), prod_objects, OBJECT_KEY, "left_semi"
    )
    is_read_only = bool_and(col("privilege").isin(*READ_ONLY_PRIVILEGES)).alias(
        "is_read_only"
    )
    direct_access = checkpoint(
        privileges.groupBy(col("role_name").alias("set"), *OBJECT_KEY).agg(is_read_only)
    )
    direct_stats = direct_access.rows.groupBy("set").agg(
        count("*").alias("objects"), bool_and("is_read_only").alias("is_read_only")
    )

    seeds = direct_access.rows.select("set", col("set").alias("node"))
    inheriting_roles = find_reachable_nodes(
        seeds, reverse_edges(_inheritance_edges(role_grants))
    )
    memberships = inheriting_roles.rows.select(col("node").alias("owner"), "set")
    object_counts = union_sets(memberships, direct_access, OBJECT_KEY).sizes()
    access_stats = lookup_join(
        memberships, direct_stats, ["set"], "inner", lookup_size=direct_access.size
    )
    return (
        union_all([object_counts, access_stats])
        .groupBy(col("owner").alias("role_name"))
        .agg(
            total("size").alias("object_count"),
            sum_if(col("owner") == col("set"), "objects").alias("direct_object_count"),
            bool_and("is_read_only").alias("is_read_only"),
        )
    )


def effective_access(role_grants: DataFrame, user_grants: DataFrame) -> DataFrame:
    """Count each user's effective roles and privileges, including inherited ones.

    Expanding them per user would be quadratic when many users share broad roles. Instead, each
    user's roles are reduced to a few shared role groups, and each group's privileges to a few
    shared privilege sets. Only then are those sets unioned with the user's direct grants.
    """
    is_object_privilege = col("object_type") != "ROLE"
    role_privileges, user_privileges = (
        get_privileges(role_grants)
        .filter(is_object_privilege)
        .toDF("set", *PRIVILEGE_KEY)
        .distinct()
        for get_privileges in (grants.role_privileges, grants.user_privileges)
    )
    user_set_id = concat(lit("user:"), "set").alias("set")
    assignments = grants.active_user_roles(user_grants).toDF("owner", "set")
    tasks = {
        "held": lambda: checkpoint(assignments.distinct()),
        "brought": lambda: expand_inherited_roles(assignments, role_grants),
        "by_role": lambda: checkpoint(role_privileges),
        "personal": lambda: checkpoint(
            user_privileges.select(user_set_id, *PRIVILEGE_KEY)
        ),
    }
    checkpoints = run_concurrently(role_grants.sparkSession, tasks)
    direct_roles = checkpoints["held"].rows
    direct_privileges = checkpoints["personal"]
    roles = union_sets(direct_roles, checkpoints["brought"], ["node"])
    privilege_sets = union_sets(
        roles.contents().rows.toDF("owner", "set"),
        checkpoints["by_role"],
        PRIVILEGE_KEY,
    )

    user_sets = direct_roles.select("owner", col("owner").alias("set")).distinct()
    role_groups = join_lookup(
        roles.holdings().toDF("user", "owner"), privilege_sets.owners, ["owner"]
    )
    inherited_sets = role_groups.select("user", explode(array(*privilege_sets.parts)))
    memberships = checkpoint(
        user_sets.select("owner", user_set_id).union(inherited_sets.distinct())
    ).rows
    privileges = union_sets(
        memberships,
        union_checkpoints([privilege_sets.contents(), direct_privileges]),
        PRIVILEGE_KEY,
    )

    metrics = {
        "direct_roles": direct_roles.select("owner", lit(1)),
        "effective_roles": roles.sizes(),
        "effective_privileges": privileges.sizes(),
    }
    counts = union_all(df.toDF("user_name", name) for name, df in metrics.items())
    return counts.groupBy("user_name").agg(
        *(total(name).alias(name) for name in metrics)
    )
