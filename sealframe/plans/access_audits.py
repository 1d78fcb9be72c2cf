"""Audit row and secret access permissions, and detect unauthorized read requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.keys.grants import (
    NO_PERMISSION,
    live_grants,
    expand_group_members,
    exclude_groups,
)
from sealframe.operators.joins import join, lookup_join, join_common_neighbors
from sealframe.operators.timeline import (
    assign_segments,
    with_previous,
    with_running_sum,
)
from sealframe.plans.key_admin import LIVE_GRANTS_SQL
from sealframe.protection.governed import with_allowed
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import materialize

_GRANT_KEYS = ["secret_scope", "principal"]


def authorize_row_reads(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flag each logged row read request as allowed or denied, using the current manager map."""
    requests = _read_requests(spark, data_dir, "read_row", "employee_id")
    return with_allowed(
        requests, read_table(spark, data_dir, "employee_upn")
    ).distinct()


def stale_row_owners(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count mismatches between the managers stored in the archive and the current manager map.

    A row filter on the stored manager still exposes `stale_records` to a former manager, and hides
    `missed_records` from a current one. Principals with no mismatches are excluded.
    """
    access_keys = ["employee_id", "manager_email"]
    archive = read_table(spark, data_dir, "payroll_archive")
    visible_counts = archive.groupBy(access_keys).agg(F.count("*").alias("shown"))
    employee_counts = visible_counts.groupBy("employee_id").agg(
        F.sum("shown").alias("due")
    )
    manager_map = read_table(spark, data_dir, "employee_upn", *access_keys)
    expected_counts = lookup_join(manager_map, employee_counts, "employee_id", "inner")
    return (
        visible_counts.unionByName(expected_counts, allowMissingColumns=True)
        .where("manager_email IS NOT NULL")
        .groupBy(access_keys)
        .agg(
            F.expr("coalesce(max(shown), 0) AS shown"),
            F.expr("coalesce(max(due), 0) AS due"),
        )
        .where("shown != due")
        .groupBy("manager_email")
        .agg(
            F.expr("sum(greatest(shown - due, 0)) AS stale_records"),
            F.expr("sum(greatest(due - shown, 0)) AS missed_records"),
        )
    )


def acl_change_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Classify each ACL change and count the principals with a grant on the scope after it."""
    order_cols = ["put_time", "acl_id"]
    change_kind_sql = f"""CASE WHEN permission = previous_permission THEN 'unchanged'
                    WHEN previous_permission = '{NO_PERMISSION}' THEN 'granted'
                    WHEN permission = '{NO_PERMISSION}' THEN 'revoked'
                    ELSE 'changed' END"""
    acls = assign_segments(_entries(spark, data_dir), ["secret_scope"], order_cols)
    changes = (
        with_previous(
            acls, "previous_permission", F.col("permission"), _GRANT_KEYS, order_cols
        )
        .fillna({"previous_permission": NO_PERMISSION})
        .withColumn("change_kind", F.expr(change_kind_sql))
    )
    delta = F.expr(
        "CASE change_kind WHEN 'granted' THEN 1 WHEN 'revoked' THEN -1 ELSE 0 END"
    )
    return with_running_sum(
        changes, "holders_after", delta, ["secret_scope"], order_cols
    ).select(
        "acl_id",
        *_GRANT_KEYS,
        "permission",
        "previous_permission",
        "change_kind",
        "holders_after",
    )


def grant_usage_review(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count secret reads since each active direct user grant was issued, including unused ones."""
    memberships = read_table(spark, data_dir, "group_members")
    grants = live_grants(
        exclude_groups(_entries(spark, data_dir), "principal", memberships)
    )
    grants = grants.selectExpr(*_GRANT_KEYS, "permission", "put_time AS granted_at")
    requests = _read_requests(
        spark, data_dir, "read_secret", "secret_scope", "logged_at"
    )
    usage = (
        lookup_join(requests, grants, _GRANT_KEYS, "inner")
        .where("logged_at >= granted_at")
        .groupBy(_GRANT_KEYS)
        .agg(
            F.count_distinct("log_id").alias("secret_reads"),
            F.max("logged_at").alias("last_read"),
        )
    )
    return grants.join(usage, _GRANT_KEYS, "left").fillna({"secret_reads": 0})


def effective_scope_readers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Expand active grants through nested groups to every user who can read each scope's secrets.

    `hops` is 0 for a direct grant, otherwise the length of the shortest membership path to a group
    with a grant.
    """
    memberships = read_table(spark, data_dir, "group_members")
    grants = materialize(live_grants(_entries(spark, data_dir)).select(_GRANT_KEYS))
    group_users = exclude_groups(
        expand_group_members(grants, memberships), "member_name", memberships
    )
    inherited_grants = join(grants, materialize(group_users), "principal")
    return (
        exclude_groups(grants, "principal", memberships)
        .selectExpr("secret_scope", "principal AS user_name", "0 AS hops")
        .union(inherited_grants.select("secret_scope", "member_name", "hops"))
        .groupBy("secret_scope", "user_name")
        .agg(F.min("hops").alias("hops"))
    )


def secret_reads_without_grant(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find secret read requests that had no direct or inherited grant at request time.

    `reason` is 'withdrawn' if the principal or one of its groups had an ACL entry by then,
    otherwise 'never_granted'. Requests and ACL entries are unioned into one timeline per scope and
    identity, so each request is matched only to the entry in effect instead of the full history.
    """
    acls = _entries(spark, data_dir)
    raw_requests = _read_requests(
        spark, data_dir, "read_secret", "secret_scope", "logged_at"
    )
    requests = materialize(raw_requests.distinct())
    expanded_requests = _expand_requests_by_identity(
        requests, acls, read_table(spark, data_dir, "group_members")
    )
    events = acls.withColumnRenamed("put_time", "logged_at").unionByName(
        expanded_requests, allowMissingColumns=True
    )
    # ACL entries have a null log_id and nulls sort first, so they precede requests on tied times.
    order_cols = ["logged_at", "log_id", "acl_id"]
    timeline = assign_segments(events, _GRANT_KEYS, order_cols)
    grant_coverage = (
        with_previous(
            timeline, "in_force", F.col("permission"), _GRANT_KEYS, order_cols
        )
        .where("log_id IS NOT NULL AND in_force IS NOT NULL")
        .groupBy("log_id")
        .agg(F.bool_or(F.col("in_force") != NO_PERMISSION).alias("covered"))
    )
    reason_sql = "if(covered IS NULL, 'never_granted', 'withdrawn') AS reason"
    unauthorized = requests.join(grant_coverage, "log_id", "left").where(
        "covered IS NOT TRUE"
    )
    return unauthorized.selectExpr(*requests.columns, reason_sql)


def _expand_requests_by_identity(
    requests: DataFrame, acls: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return one row per request and identity (principal or group) in the requested scope's ACL."""
    acl_principals = acls.select(_GRANT_KEYS).distinct()
    group_members = materialize(
        expand_group_members(acl_principals, memberships).drop("hops")
    )
    member_requests = requests.withColumnRenamed("principal", "member_name")
    group_requests = join_common_neighbors(
        member_requests, group_members, acl_principals, "principal"
    )
    return lookup_join(requests, acl_principals, _GRANT_KEYS, "semi").unionByName(
        group_requests.drop("member_name")
    )


def _entries(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return read_table(spark, data_dir, "scope_acls").drop("put_by")


def _read_requests(
    spark: SparkSession, data_dir: Folders, action: str, *columns: str
) -> DataFrame:
    access_log = read_table(spark, data_dir, "access_log").where(
        F.col("action_name") == action
    )
    return access_log.select("log_id", "principal", *columns)


ROW_READ_DECISIONS_SQL = """
SELECT DISTINCT log_id, principal, employee_id,
       EXISTS (FROM employee_upn
               WHERE employee_upn.employee_id = access_log.employee_id
                 AND manager_email = principal) AS allowed
FROM access_log
WHERE action_name = 'read_row'
"""

STALE_ROW_OWNERS_SQL = """
WITH shown AS (
    SELECT record_id, manager_email FROM payroll_archive
), due AS (
    SELECT record_id, employee_upn.manager_email
    FROM payroll_archive JOIN employee_upn USING (employee_id)
), differences AS (
    SELECT *, true AS stale FROM (FROM shown EXCEPT FROM due)
    UNION ALL
    SELECT *, false FROM (FROM due EXCEPT FROM shown)
)
SELECT manager_email, count(*) FILTER (stale) AS stale_records,
       count(*) FILTER (NOT stale) AS missed_records
FROM differences
WHERE manager_email IS NOT NULL
GROUP BY manager_email
"""

ACL_CHANGES_SQL = """
WITH entries AS (
    SELECT *, lag(permission, 1, 'NONE') OVER (
        PARTITION BY secret_scope, principal ORDER BY put_time, acl_id) AS previous_permission
    FROM scope_acls
)
SELECT acl_id, secret_scope, principal, permission, previous_permission,
       CASE WHEN permission = previous_permission THEN 'unchanged'
            WHEN previous_permission = 'NONE' THEN 'granted'
            WHEN permission = 'NONE' THEN 'revoked'
            ELSE 'changed' END AS change_kind,
       (sum((permission <> 'NONE')::INT - (previous_permission <> 'NONE')::INT) OVER (
           PARTITION BY secret_scope ORDER BY put_time, acl_id))::BIGINT AS holders_after
FROM entries
"""

GRANT_USAGE_SQL = f"""
SELECT grants.secret_scope, grants.principal, permission, put_time AS granted_at,
       count(DISTINCT log_id) AS secret_reads, max(logged_at) AS last_read
FROM ({LIVE_GRANTS_SQL}) grants
LEFT JOIN access_log
    ON action_name = 'read_secret' AND access_log.secret_scope = grants.secret_scope
    AND access_log.principal = grants.principal AND logged_at >= put_time
WHERE grants.principal NOT IN (SELECT group_name FROM group_members)
GROUP BY ALL
"""

EFFECTIVE_READERS_SQL = f"""
WITH RECURSIVE reached (secret_scope, name, hops) USING KEY (secret_scope, name) AS (
    SELECT secret_scope, principal, 0 FROM ({LIVE_GRANTS_SQL})
    UNION ALL
    SELECT DISTINCT secret_scope, member_name, hops + 1
    FROM reached JOIN group_members ON group_name = name
    WHERE NOT EXISTS (FROM recurring.reached seen
                      WHERE seen.secret_scope = reached.secret_scope AND seen.name = member_name)
)
SELECT secret_scope, name AS user_name, hops
FROM reached
WHERE name NOT IN (SELECT group_name FROM group_members)
"""

UNCOVERED_SECRET_READS_SQL = """
WITH RECURSIVE requests AS (
    SELECT DISTINCT log_id, principal, secret_scope, logged_at
    FROM access_log
    WHERE action_name = 'read_secret'
), identities (log_id, name) AS (
    SELECT log_id, principal FROM requests
    UNION
    SELECT log_id, group_name FROM identities JOIN group_members ON member_name = name
), in_force AS (
    SELECT log_id, permission
    FROM requests
    JOIN identities USING (log_id)
    JOIN scope_acls ON scope_acls.secret_scope = requests.secret_scope
        AND scope_acls.principal = name AND put_time <= logged_at
    QUALIFY row_number() OVER (PARTITION BY log_id, name ORDER BY put_time DESC, acl_id DESC) = 1
)
SELECT *, if(log_id IN (SELECT log_id FROM in_force), 'withdrawn', 'never_granted') AS reason
FROM requests
WHERE log_id NOT IN (SELECT log_id FROM in_force WHERE permission <> 'NONE')
"""
