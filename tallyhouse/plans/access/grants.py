"""Analysis of direct grants, without resolving role inheritance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    sort_array,
    when,
)

from tallyhouse.domain import OWNED_OBJECT_TYPES, TOP_ROLE
from tallyhouse.operators.frames import union_with_label, alias_columns
from tallyhouse.operators.joins import flag_orphans, lookup_join
from tallyhouse.operators.ordering import descending_with_tiebreakers, top_rows

OBJECT_KEY = ("object_type", "object_name")
PRIVILEGE_KEY = ("privilege", *OBJECT_KEY)


def filter_active(grants: DataFrame) -> DataFrame:
    """Return the grants that have not been revoked."""
    return grants.filter(isnull("deleted_on"))


def as_of(grants: DataFrame, as_of_date: date) -> DataFrame:
    """Return the grant history at the end of ``as_of_date``, ignoring later changes."""
    revoked_on = when(col("deleted_on") <= as_of_date, col("deleted_on"))
    return grants.filter(col("created_on") <= as_of_date).withColumn(
        "deleted_on", revoked_on
    )


def role_edges(role_grants: DataFrame) -> DataFrame:
    """Return active role grants, including duplicates. The grantee inherits the granted role."""
    edges = filter_active(role_grants).filter(col("granted_on") == "ROLE")
    return edges.select("grantee_name", "name").toDF("grantee_role", "granted_role")


def active_user_roles(user_grants: DataFrame) -> DataFrame:
    """Return active user-role assignments, including duplicates."""
    return (
        filter_active(user_grants)
        .select("grantee_name", "role")
        .toDF("user_name", "role_name")
    )


def _privileges_granted_to(
    role_grants: DataFrame, grantee_type: str, grantee_col: str
) -> DataFrame:
    grants = filter_active(role_grants).filter(col("granted_to") == grantee_type)
    privileges = grants.select("grantee_name", "privilege", "granted_on", "name")
    return privileges.toDF(grantee_col, *PRIVILEGE_KEY)


def role_privileges(role_grants: DataFrame) -> DataFrame:
    """Return active privileges granted to roles, including duplicates."""
    return _privileges_granted_to(role_grants, "ROLE", "role_name")


def user_privileges(role_grants: DataFrame) -> DataFrame:
    """Return active privileges granted directly to users, including duplicates."""
    return _privileges_granted_to(role_grants, "USER", "user_name")


def build_role_inventory(
    roles: DataFrame, role_grants: DataFrame, user_grants: DataFrame
) -> DataFrame:
    """Count the distinct assigned users, grantee roles and granted roles for each role."""
    edges = role_edges(role_grants)
    relations = {
        "assigned_users": active_user_roles(user_grants).select(
            "role_name", "user_name"
        ),
        "granted_to_roles": edges.select("granted_role", "grantee_role"),
        "granted_roles": edges,
    }
    pairs = union_with_label(
        "kind", {k: df.toDF("role_name", "partner") for k, df in relations.items()}
    )
    count_exprs = {kind: count_if(col("kind") == kind) for kind in relations}
    counts = pairs.distinct().groupBy("role_name").agg(*alias_columns(count_exprs))
    inventory = roles.join(counts, "role_name", "left").fillna(0, list(relations))
    return inventory.select("role_name", *relations, "created_on", "is_system")


def list_role_assignments(user_grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Return distinct active assignments with their earliest grant date and ``role_exists``."""
    assignments = filter_active(user_grants).withColumnsRenamed(
        {"grantee_name": "user_name", "role": "role_name"}
    )
    grouped = flag_orphans(assignments, roles, "role_name", "unknown").groupBy(
        "user_name", "role_name"
    )
    role_exists = ~bool_or("unknown")
    return grouped.agg(
        F.min("created_on").alias("granted_since"), role_exists.alias("role_exists")
    )


def account_privileges(role_grants: DataFrame) -> DataFrame:
    """List account-level privileges per role. The platform's privilege set bounds the list size."""
    account_grants = role_privileges(role_grants).filter(
        col("object_type") == "ACCOUNT"
    )
    privilege_list = array_join(sort_array(collect_list("privilege")), ", ")
    return (
        account_grants.select("role_name", "privilege")
        .distinct()
        .groupBy("role_name")
        .agg(
            count("*").alias("privilege_count"), privilege_list.alias("privilege_list")
        )
    )


def top_roles_by_grant_count(role_grants: DataFrame, limit: int) -> DataFrame:
    """Return grant and object type counts for the ``limit`` roles with the most active grants."""
    type_counts = (
        role_privileges(role_grants)
        .distinct()
        .groupBy("role_name", "object_type")
        .count()
    )
    role_counts = type_counts.groupBy("role_name").agg(
        count("*").alias("object_types"), F.sum("count").alias("total_grants")
    )
    return top_rows(
        role_counts, descending_with_tiebreakers("total_grants", "role_name"), limit
    )


def _filter_ownable_objects(df: DataFrame) -> DataFrame:
    return df.filter(col("object_type").isin(*OWNED_OBJECT_TYPES))


def _object_owners(role_grants: DataFrame) -> DataFrame:
    ownership_grants = _filter_ownable_objects(role_privileges(role_grants)).filter(
        col("privilege") == "OWNERSHIP"
    )
    return ownership_grants.select(
        *OBJECT_KEY, col("role_name").alias("owner_role")
    ).distinct()


def owned_objects(objects: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Join databases and warehouses to their owner roles, including each object's environment."""
    return lookup_join(
        _object_owners(role_grants),
        _filter_ownable_objects(objects),
        OBJECT_KEY,
        "inner",
    )


def production_owned_by_top_role(
    objects: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Return the production databases and warehouses owned by the top-level role."""
    ownership = owned_objects(objects, role_grants)
    return ownership.filter(
        (col("owner_role") == TOP_ROLE) & (col("environment") == "production")
    )


def ownership_risk(objects: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Classify ownership risk for databases and warehouses. Unowned objects have a null owner."""
    owned_keys = _object_owners(role_grants).select(*OBJECT_KEY).distinct()
    unowned = _filter_ownable_objects(objects).join(
        owned_keys, list(OBJECT_KEY), "left_anti"
    )
    ownership = owned_objects(objects, role_grants).unionByName(
        unowned, allowMissingColumns=True
    )
    owned_by_top_role = col("owner_role") == TOP_ROLE
    environment = col("environment")
    risk = (
        when(owned_by_top_role & (environment == "production"), "HIGH")
        .when(owned_by_top_role & (environment == "shared"), "MEDIUM")
        .otherwise("LOW")
    )
    return ownership.select(
        *OBJECT_KEY, "owner_role", environment, risk.alias("risk_level")
    )
