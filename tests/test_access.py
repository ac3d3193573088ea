"""Tests for role inheritance on small graphs and on graphs too large to fully expand."""

import re
from datetime import date
from unittest import mock

import pytest

from tallyhouse.plans.access import jobs, review
from tests.comparing import assert_same_rows, get_physical_plan
from tests.tables import append_source_file, make_grant_row, make_query_row


def test_role_hierarchy_flags_redundant_direct_grants(spark, source_of):
    role_grants = [make_grant_row(*pair) for pair in ("AB", "AC", "BC", "CD", "DD")]
    source = source_of(
        grants_to_roles=[
            *role_grants,
            make_grant_row("B", "D", deleted_on="2026-02-01"),
        ]
    )
    expected_depths = {"AB": 1, "AC": 1, "AD": 2, "BC": 1, "BD": 2, "CD": 1}
    expected = [(*pair, depth, pair == "AC") for pair, depth in expected_depths.items()]
    assert_same_rows(jobs.role_hierarchy(spark, source), expected)


def test_roles_in_unreachable_cycle_are_unused(spark, source_of):
    source = source_of(
        account_roles=[
            {"role_name": name, "created_on": "2026-01-01", "is_system": False}
            for name in "ACXY"
        ],
        grants_to_roles=[make_grant_row(*pair) for pair in ("AB", "BC", "XY", "YX")],
        grants_to_users=[
            make_grant_row("U1", "A"),
            make_grant_row("U1", "X", deleted_on="2026-02-01"),
        ],
    )
    assert_same_rows(
        jobs.unused_roles(spark, source).select("role_name"), [("X",), ("Y",)]
    )


def test_privileged_users_reports_shortest_path_to_admin_role(spark, source_of):
    edges = [
        ("A", "B"),
        ("B", "ACCOUNTADMIN"),
        ("C", "ACCOUNTADMIN"),
        ("A", "SECURITYADMIN"),
    ]
    source = source_of(
        grants_to_roles=[make_grant_row(*edge) for edge in edges],
        grants_to_users=[make_grant_row("U1", role) for role in "CBA"],
    )
    expected = [("U1", "ACCOUNTADMIN", 1, "B"), ("U1", "SECURITYADMIN", 1, "A")]
    assert_same_rows(jobs.privileged_users(spark, source), expected)


def test_grant_validity_includes_creation_and_revocation_dates(spark, source_of):
    grant = make_grant_row(
        "U1", "ACCOUNTADMIN", created_on="2026-04-02", deleted_on="2026-04-04"
    )
    overlapping_grant = grant | {"created_on": "2026-04-03", "deleted_on": "2026-04-03"}
    queries = [
        make_query_row(f"2026-04-0{day} 23:59", role_name="ACCOUNTADMIN")
        for day in range(1, 6)
    ]
    source = source_of(
        grants_to_users=[grant, grant, overlapping_grant], query_history=queries
    )
    daily_usage = jobs.admin_role_usage(spark, source).orderBy("usage_date").collect()
    assert [row.has_direct_grant for row in daily_usage] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert {row.query_count for row in daily_usage} == {1}


@pytest.mark.parametrize("wide", [1, 3])
def test_large_shared_roles_do_not_cause_row_explosion(spark, source_of, wide):
    """Expanding privileges by user or team would produce 400 million rows per shared role."""
    count, source = 20_000, source_of()
    for role in "ABC"[:wide]:
        names = [f"{role}{n}" for n in range(count)]
        tables = [{"object_type": "TABLE", "object_name": name} for name in names]
        append_source_file(
            source,
            "account_objects",
            [row | {"environment": "production"} for row in tables],
        )
        append_source_file(
            source,
            "grants_to_roles",
            [make_grant_row(role, name, "TABLE") for name in names],
        )
        append_source_file(
            source,
            "grants_to_roles",
            [make_grant_row(f"TEAM{n}", role) for n in range(count)],
        )
        append_source_file(
            source,
            "grants_to_users",
            [make_grant_row(f"U{n}", role) for n in range(count)],
        )
    insert_grants = [
        make_grant_row(f"TEAM{n}", f"A{n}", "TABLE", "INSERT") for n in range(count)
    ]
    append_source_file(source, "grants_to_roles", insert_grants)
    append_source_file(
        source,
        "grants_to_users",
        [make_grant_row(f"U{n}", f"TEAM{n}") for n in range(count)],
    )

    users_df = jobs.user_effective_access(spark, source)
    expected = [(wide + 1, wide + 1, wide * count + 1, count)]
    assert_same_rows(users_df.groupBy(users_df.columns[1:]).count(), expected)
    roles_df = jobs.production_access(spark, source)
    expected = [(wide * count, 1, False, count), (count, count, True, wide)]
    assert_same_rows(roles_df.groupBy(roles_df.columns[1:]).count(), expected)


def test_large_role_is_detected_by_privilege_count_without_inheritance(
    spark, source_of
):
    count, source = 20_000, source_of()
    append_source_file(
        source,
        "grants_to_roles",
        [make_grant_row("BASE", f"T{n}", "TABLE") for n in range(count)],
    )
    append_source_file(
        source,
        "grants_to_roles",
        [make_grant_row(f"TEAM{n}", f"DESK{n}") for n in range(count)],
    )
    append_source_file(
        source,
        "grants_to_users",
        [make_grant_row(f"U{n}", f"TEAM{n}") for n in range(count)],
    )
    append_source_file(
        source,
        "grants_to_users",
        [make_grant_row(f"U{n}", "BASE") for n in range(count)],
    )
    users_df = jobs.user_effective_access(spark, source)
    assert_same_rows(
        users_df.groupBy(users_df.columns[1:]).count(), [(2, 3, count, count)]
    )


def test_drift_ignores_role_when_only_inheritance_path_changes(spark, source_of):
    revoked = {"deleted_on": "2026-03-01"}
    granted = {"created_on": "2026-03-01"}
    source = source_of(
        grants_to_roles=[
            *(make_grant_row(*edge) for edge in ("AC", "BC", "DB")),
            make_grant_row("C", "D", **granted),
        ],
        grants_to_users=[
            make_grant_row("U1", "A", **revoked),
            make_grant_row("U1", "B", **granted),
            make_grant_row("U2", "C"),
        ],
    )
    review_dates = {"last_review": date(2026, 2, 28), "run_date": date(2026, 3, 1)}
    drift_df = jobs.access_drift(spark, source, **review_dates)
    expected = [("U1", "A", "lost", 0, "A"), ("U1", "B", "gained", 0, "B")]
    expected += [("U1", "D", "gained", 2, "B"), ("U2", "D", "gained", 1, "C")]
    assert_same_rows(drift_df, [*expected, ("U2", "B", "gained", 2, "C")])


def test_drift_unions_only_affected_users_and_roles(spark, source_of):
    granted = {"created_on": "2026-03-01"}
    unchanged_grants = [make_grant_row(f"U{n}", f"TEAM{n}") for n in range(100)]
    source = source_of(
        grants_to_roles=[make_grant_row(f"TEAM{n}", f"DESK{n}") for n in range(100)],
        grants_to_users=[
            *unchanged_grants,
            make_grant_row("U1", "DESK1", **granted),
            make_grant_row("U1", "DESK2", **granted),
        ],
    )
    with mock.patch.object(
        review, "union_sets", wraps=review.union_sets
    ) as union_sets_spy:
        drift_df = jobs.access_drift(spark, source)
    assert_same_rows(drift_df, [("U1", "DESK2", "gained", 0, "DESK2")])
    assignment_dfs, item_checkpoints, _ = zip(
        *(call.args for call in union_sets_spy.call_args_list)
    )
    assert {row.owner for df in assignment_dfs for row in df.collect()} == {"U1"}
    assert {row.node for items in item_checkpoints for row in items.rows.collect()} == {
        "DESK1",
        "DESK2",
    }


def test_drift_looks_up_changed_roles_in_one_join_regardless_of_depth(
    large_spark, source_of
):
    source = source_of(
        grants_to_roles=[make_grant_row(f"R{n}", f"R{n + 1}") for n in range(5)],
        grants_to_users=[
            make_grant_row("U1", "R0"),
            make_grant_row("U2", "R5", created_on="2026-03-01"),
        ],
    )
    with mock.patch.object(
        review, "checkpoint", wraps=review.checkpoint
    ) as checkpoint_spy:
        drift_df = jobs.access_drift(large_spark, source)
    assert_same_rows(drift_df, [("U2", "R5", "gained", 0, "R5")])
    plans = (get_physical_plan(call.args[0]) for call in checkpoint_spy.call_args_list)
    assert max(len(re.findall(r"Left keys .*: \[node#", plan)) for plan in plans) == 1


def test_drift_ignores_duplicates_and_never_matches_null_names(any_spark, source_of):
    role_grants = [
        make_grant_row("A", None),
        make_grant_row(None, "C"),
        make_grant_row("B", "", created_on="2026-03-01"),
    ]
    user_grants = [
        make_grant_row("U1", "A"),
        make_grant_row(None, "B"),
        make_grant_row("U2", None),
        make_grant_row("", "B"),
    ]
    undated_grant = make_grant_row("U3", "A", created_on=None)
    source = source_of(
        grants_to_roles=role_grants * 2,
        grants_to_users=[*user_grants, *user_grants, undated_grant],
    )
    expected = [(user, "", "gained", 1, "B") for user in (None, "")]
    for status in ("gained", "lost"):
        expected += [("U1", None, status, 1, "A"), (None, "B", status, 0, "B")]
    assert_same_rows(jobs.access_drift(any_spark, source), expected)


def test_production_usage_is_checked_against_inherited_privileges(any_spark, source_of):
    queries_by_role = {
        "READER": [
            "SELECT * FROM P.T JOIN P.T",
            "truncate /* now */ TABLE P.T",
            "'P.T' p.t P.T2",
        ],
        "WRITER": ["insert into P.T select * from P.T"],
        "VIEWER": ["DELETE P.T -- UPDATE P.T"],
        None: ["P.T", None],
    }
    source = source_of(
        query_history=[
            make_query_row(role_name=role, query_text=sql)
            for role in queries_by_role
            for sql in queries_by_role[role]
        ],
        account_objects=[
            {"object_type": "TABLE", "object_name": "P.T", "environment": "production"}
        ],
        grants_to_roles=[
            *(make_grant_row(role, "VIEWER") for role in ("READER", "WRITER")),
            make_grant_row("VIEWER", "P.T", "TABLE", "SELECT"),
            make_grant_row("WRITER", "P.T", "TABLE", "INSERT"),
        ],
    )
    audit_df = jobs.production_usage_audit(any_spark, source)
    metrics_df = audit_df.select(
        "role_name", "query_count", "write_count", "live_access", "needs_review"
    )
    expected = [("READER", 2, 1, "read", True), ("WRITER", 1, 1, "write", False)]
    expected += [("VIEWER", 1, 0, "read", False), (None, 1, 0, "none", True)]
    assert_same_rows(metrics_df, expected)
