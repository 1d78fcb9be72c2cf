"""Compare reports that need no encryption key with their reference queries in DuckDB SQL."""

import pytest

from sealframe.plans import (
    access_audits,
    ciphertext,
    exposure,
    hierarchy,
    key_admin,
    key_audits,
    merges,
    reads,
)
from sealframe.streaming import monitors
from tests.support.books import assert_same_rows

STATEMENTS = {
    access_audits.acl_change_audit: access_audits.ACL_CHANGES_SQL,
    access_audits.authorize_row_reads: access_audits.ROW_READ_DECISIONS_SQL,
    access_audits.effective_scope_readers: access_audits.EFFECTIVE_READERS_SQL,
    access_audits.grant_usage_review: access_audits.GRANT_USAGE_SQL,
    access_audits.secret_reads_without_grant: access_audits.UNCOVERED_SECRET_READS_SQL,
    access_audits.stale_row_owners: access_audits.STALE_ROW_OWNERS_SQL,
    ciphertext.ciphertext_to_binary: ciphertext.BINARY_SAVINGS_SQL,
    ciphertext.shared_account_groups: ciphertext.SHARED_ACCOUNT_GROUPS_SQL,
    exposure.equal_ciphertext_exposure: exposure.EQUAL_CIPHERTEXT_EXPOSURE_SQL,
    exposure.frequent_ciphertexts: exposure.FREQUENT_CIPHERTEXTS_SQL,
    exposure.keystream_exposure: exposure.KEYSTREAM_EXPOSURE_SQL,
    exposure.nonce_reuse_audit: exposure.NONCE_REUSE_SQL,
    hierarchy.management_cycles: hierarchy.MANAGEMENT_CYCLES_SQL,
    hierarchy.manager_map_validation: hierarchy.MANAGER_MAP_ISSUES_SQL,
    key_admin.active_keks: key_admin.ACTIVE_KEKS_SQL,
    key_admin.upsert_scope_grants: key_admin.LIVE_GRANTS_SQL,
    key_admin.upsert_scope_secrets: key_admin.CURRENT_SECRETS_SQL,
    key_audits.kek_impact_report: key_audits.KEK_IMPACT_SQL,
    key_audits.key_vault_health: key_audits.KEY_VAULT_HEALTH_SQL,
    merges.manager_access_changes: merges.MANAGER_ACCESS_CHANGES_SQL,
    monitors.stream_denied_reads: monitors.DENIED_READS_SQL,
    reads.payroll_preview: reads.PAYROLL_PREVIEW_SQL,
    reads.visible_row_counts: reads.VISIBLE_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("report", STATEMENTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, books, report):
    assert_same_rows(report(spark, books.folder), books.sql(STATEMENTS[report]))
