"""Tests for the Spark session settings that the operators override."""

import pytest

from sealframe.llm.frames import releasing_shuffles, use_small_batches

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_uses_small_batches_unless_size_is_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_KEY, str(32 << 20))
    sizes = []
    for session in (default_session, configured_session):
        use_small_batches(session)
        sizes.append(session._jconf.arrowMaxBytesPerBatch())
    assert sizes == [4 << 20, 32 << 20]


def test_shuffle_cleanup_is_enabled_in_context_and_restored_on_error(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    with pytest.raises(RuntimeError, match="true"), releasing_shuffles(session):
        raise RuntimeError(session.conf.get(SHUFFLE_CLEANUP_KEY))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
