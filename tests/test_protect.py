"""Tests for value-level and column-level encryption and decryption."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sealframe import (
    ColumnRule,
    NoKey,
    Nonce,
    OnError,
    Table,
    decrypt,
    encrypt,
    protect,
    restore,
)
from sealframe.defaults import SCOPE
from sealframe.functions.cipher import is_well_formed, decrypt_from_base64
from sealframe.functions.entropy import random_code, random_key
from sealframe.functions.nonces import hmac_sha256, prepare_hmac_key
from sealframe.keys.keyring import read_keyring
from sealframe.plans.data_audits import check_bound_accounts
from sealframe.plans.encryption import BOUND_ACCOUNT
from sealframe.sources.inputs import read_stream
from tests.support import aes
from tests.support.books import as_rows, assert_same_rows
from tests.support.odd_rows import make_test_key


@pytest.fixture
def keyring(spark, odd):
    return read_keyring(spark, odd.folder, SCOPE)


def test_hmac_matches_standard_library(spark):
    cases = [
        (b"k" * key_length, b"m" * message_length)
        for key_length in (1, 32, 64)
        for message_length in (0, 200)
    ]
    cases.append((bytes(range(224, 256)), b"\x00\xff"))
    df = spark.createDataFrame(cases, "key binary, message binary")
    macs_df = df.select(hmac_sha256(prepare_hmac_key(df.key), df.message).alias("mac"))
    assert_same_rows(
        macs_df,
        [(hmac.digest(key, message, hashlib.sha256),) for key, message in cases],
    )


def test_decrypting_corrupted_ciphertext_does_not_raise(spark):
    # Synthetic corruption: every prefix of a ciphertext, plus single-character substitutions.
    key = make_test_key("damage")
    ciphertext = aes.seal("text", key)
    variants = [ciphertext[:n] for n in range(len(ciphertext) + 1)] + [f"{ciphertext}="]
    variants += [
        ciphertext[:n] + char + ciphertext[n + 1 :]
        for n in range(len(ciphertext) - 2)
        for char in "=é\n"
    ]
    df = spark.createDataFrame(
        [(text, key) for text in variants], "text string, key string"
    )
    result_df = df.select(
        "text",
        decrypt_from_base64("text", "key").alias("opened"),
        decrypt_from_base64("text", "key", F.lit("other")).alias("with_other_aad"),
        is_well_formed("text").alias("well_formed"),
    )
    assert_same_rows(
        result_df, [(t, aes.unseal(t, key), None, aes.well_formed(t)) for t in variants]
    )


def test_random_keys_differ_by_row_column_and_run(spark):
    keys_df = spark.range(2000).select(
        random_key().alias("a"), random_key().alias("b"), random_code(12).alias("code")
    )
    rows = keys_df.collect() + keys_df.collect()
    assert len({value for row in rows for value in row}) == 12_000
    char_counts = Counter("".join(row.code for row in rows))
    assert len(char_counts) == 36 and max(char_counts.values()) < 1.4 * min(
        char_counts.values()
    )


@pytest.mark.parametrize(
    "rule, ciphertexts, ivs",
    [
        (ColumnRule("value", Nonce.RANDOM), 100, 100),
        (ColumnRule("value", Nonce.DERIVED), 5, 5),
        (ColumnRule("value", Nonce.DERIVED, bound_to="id"), 100, 100),
        (ColumnRule("value", Nonce.STORED), 5, 1),
    ],
)
def test_distinct_ciphertext_and_iv_counts_per_nonce_mode(
    spark, keyring, rule, ciphertexts, ivs
):
    df = spark.range(100).selectExpr("id", "string(id div 20) AS value")
    encrypted_df = encrypt(df, [rule], keyring)
    values = [row.value for row in encrypted_df.collect()]
    assert (len(set(values)), len({value[:16] for value in values})) == (
        ciphertexts,
        ivs,
    )
    assert_same_rows(decrypt(encrypted_df, [rule], keyring), df.collect())


def test_random_iv_is_generated_once_when_column_is_reused(spark, keyring):
    encrypted_df = encrypt(
        spark.range(2000).selectExpr("'same' AS value"), ["value"], keyring
    )
    rows = (
        encrypted_df.where("value < 'M'")
        .selectExpr("value", "concat(value, '') AS again")
        .collect()
    )
    assert len(set(rows)) == len(rows) > 0
    assert all(row.value == row.again < "M" for row in rows)


def test_decrypt_on_error_modes(spark, keyring):
    df = spark.createDataFrame([("clear",), (None,)], "value string")
    assert_same_rows(decrypt(df, ["value"], keyring), [(None,), (None,)])
    assert_same_rows(
        decrypt(df, ["value"], keyring, OnError.PASSTHROUGH), [("clear",), (None,)]
    )
    assert_same_rows(
        decrypt(df.where("value IS NULL"), ["value"], keyring, OnError.FAIL), [(None,)]
    )
    with pytest.raises(Exception, match="a value of value does not decrypt"):
        decrypt(df, ["value"], keyring, OnError.FAIL).collect()


def test_encrypt_no_key_modes(spark, odd):
    keyring = read_keyring(spark, odd.folder)
    df = spark.createDataFrame(
        [("damaged", "x"), (None, None)], ["secret_scope", "value"]
    )
    with pytest.raises(Exception, match="a value of value has no usable key"):
        encrypt(df, ["value"], keyring).collect()
    assert_same_rows(
        encrypt(df.where("value IS NULL"), ["value"], keyring), [(None, None)]
    )
    nulled_df = encrypt(df, ["value"], keyring, no_key=NoKey.NULL)
    assert_same_rows(nulled_df, [("damaged", None), (None, None)])
    assert encrypt(df, ["value"], keyring, no_key=NoKey.DROP).isEmpty()


def test_row_bound_value_decrypts_only_in_original_row(spark, keyring):
    df = spark.range(3).selectExpr("id AS employee_id", "'same' AS bank_account")
    encrypted_df = encrypt(df, [BOUND_ACCOUNT], keyring)
    swapped_df = encrypted_df.withColumn("employee_id", 2 - F.col("employee_id"))
    result_df = check_bound_accounts(swapped_df, keyring).drop("sealed_account")
    assert_same_rows(result_df, [(0, False, None), (1, True, "same"), (2, False, None)])


def test_stored_policy_restores_scalar_and_nested_types(spark, keyring, out):
    df = spark.range(1).selectExpr(
        "id",
        "-128Y AS tiny",
        "array(-0.0D, double('-inf'), 1.7976931348623157E308D, NULL) AS doubles",
        "0.1F AS single",
        "CAST(0.00000001 AS decimal(38, 18)) AS exact",
        "X'00FF80' AS bytes",
        "TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS local_time",
        "array(named_struct('day', DATE'0001-01-01', 'tags', array(array(1, 2)))) AS nested",
    )
    policy = [
        *("tiny", "doubles", "single", "exact", "local_time", "nested.day"),
        ColumnRule("bytes", Nonce.DERIVED, bound_to="id", binary=True),
    ]
    Table(spark, out).replace(
        protect(protect(df, policy, keyring), ["nested.tags"], keyring)
    )
    stored_df = Table(spark, out).read()
    assert aes.well_formed(stored_df.first().nested[0].tags[0][1])
    restored_df = restore(stored_df, keyring)
    assert restored_df.dtypes == df.dtypes
    assert repr(as_rows(restored_df)) == repr(as_rows(df))
    round_trip_df = restore(protect(restored_df, policy, keyring), keyring)
    assert repr(as_rows(round_trip_df)) == repr(as_rows(df))


def test_rejects_invalid_column_rules(spark, keyring):
    df = spark.range(1).selectExpr(
        "id", "'text' AS value", "struct(1 AS part) AS whole"
    )
    with pytest.raises(ValueError, match="named twice"):
        protect(protect(df, ["value"], keyring), ["value"], keyring)
    with pytest.raises(ValueError, match="must stay clear"):
        encrypt(df, ["id", ColumnRule("value", bound_to="id")], keyring)
    with pytest.raises(ValueError, match="stored iv"):
        ColumnRule("value", Nonce.STORED, bound_to="id")
    with pytest.raises(TypeError, match="name its fields"):
        encrypt(df, ["whole"], keyring)
    with pytest.raises(ValueError, match="no policy"):
        restore(df, keyring)


def test_encrypt_supports_streaming_dataframes(spark, odd, out):
    profiles_df, _ = read_stream(
        spark, odd.folder, "employee_profiles", files_per_batch=1
    )
    stream_df = profiles_df.select("secret_scope", "hr_note")
    encrypted_df = encrypt(
        stream_df, ["hr_note"], read_keyring(spark, odd.folder), no_key=NoKey.DROP
    )
    writer = encrypted_df.writeStream.option("checkpointLocation", f"{out}-progress")
    writer.trigger(availableNow=True).start(out).awaitTermination()
    assert_same_rows(
        [(row[0], odd.keys.decrypt(*row)) for row in spark.read.parquet(out).collect()],
        [(profile.secret_scope, profile.hr_note) for profile in odd.usable_profiles],
    )
