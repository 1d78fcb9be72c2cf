"""Access control for secret scopes, based on ACL history and group memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.functions.values import is_principal, principal_name
from sealframe.operators.changes import get_latest_records
from sealframe.operators.graph import build_edges, breadth_first_search
from sealframe.operators.joins import lookup_join
from sealframe.sources.scratch import materialize

# The permission that revokes a grant. All other permissions allow read access.
NO_PERMISSION = "NONE"


def get_latest_acl_entries(acls: DataFrame) -> DataFrame:
    """Return the latest ACL entry for each scope and principal."""
    return get_latest_records(
        acls, ["secret_scope", "principal"], ["put_time", "acl_id"]
    )


def live_grants(acls: DataFrame) -> DataFrame:
    """Return the current ACL entries that grant read access."""
    return get_latest_acl_entries(acls).where(F.col("permission") != NO_PERMISSION)


def get_granted_scopes(
    acls: DataFrame, principal: str | None, memberships: DataFrame | None = None
) -> DataFrame:
    """Return the scopes on which a principal (default: the session user) has an active grant.

    If `memberships` is given, include grants inherited from groups at any nesting depth.
    """
    if memberships is None:
        entries = acls.where(is_principal(F.col("principal"), principal))
    else:
        principal_df = acls.sparkSession.range(1).select(principal_name(principal))
        identities = _get_reachable_principals(
            principal_df, build_edges(memberships, "member_name", "group_name")
        )
        entries = lookup_join(acls, identities, "principal", "semi")
    return live_grants(entries).select("secret_scope").distinct()


def get_group_members(group: str, memberships: DataFrame) -> DataFrame:
    """Return a group's direct and transitive members, both users and groups, as `principal`."""
    direct_members = (
        memberships.where(F.col("group_name") == group).select("member_name").dropna()
    )
    return _get_reachable_principals(
        direct_members, build_edges(memberships, "group_name", "member_name")
    )


def exclude_groups(df: DataFrame, column: str, memberships: DataFrame) -> DataFrame:
    """Filter out rows whose `column` value is a group name."""
    return lookup_join(df, _get_group_names(memberships, column), column, "anti")


def expand_group_members(principals: DataFrame, memberships: DataFrame) -> DataFrame:
    """Expand each group `principal` to one row per transitive `member_name`, excluding itself.

    `hops` is the length of the shortest membership path. Nested groups also count as members.
    """
    distinct_principals = principals.select("principal").distinct()
    groups = distinct_principals.join(
        _get_group_names(memberships, "principal"), "principal", "semi"
    )
    start_nodes = groups.selectExpr("principal AS origin", "principal AS node")
    reachable = breadth_first_search(
        start_nodes, build_edges(memberships, "group_name", "member_name")
    ).where("hops > 0")
    return reachable.selectExpr("origin AS principal", "node AS member_name", "hops")


def _get_reachable_principals(principals: DataFrame, edges: DataFrame) -> DataFrame:
    start_nodes = principals.toDF("node").withColumn("origin", F.lit(0))
    return materialize(
        breadth_first_search(start_nodes, edges).selectExpr("node AS principal")
    )


def _get_group_names(memberships: DataFrame, column: str) -> DataFrame:
    return memberships.select(F.col("group_name").alias(column)).distinct()
