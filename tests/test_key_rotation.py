"""Tests for KEK and DEK rotation, including interrupted jobs and concurrent reads."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from sealframe import KeyStore, OnError, Table, decrypt, encrypt, rotate
from sealframe.defaults import KEK_NAME, SCOPE
from sealframe.keys.rotation import iter_rotation_steps
from sealframe.plans import drills, key_rotation
from sealframe.plans.encryption import encrypt_salaries
from sealframe.plans.reads import masked_filtered_read
from sealframe.sources.schemas import PROTECTED_COLUMNS
from sealframe.streaming.ingest import stream_merge_changes
from tests.support import aes
from tests.support.books import (
    Keys,
    as_rows,
    assert_same_rows,
    group_by_key,
    read_stored_rows,
)


def test_kek_rotation_job(spark, books, out):
    result = as_rows(key_rotation.kek_rotation_job(spark, books.folder, out_dir=out))
    before = books.keys
    after = Keys.stored(spark, out)
    expected_secrets = before.under_any_enabled().values
    rewrap_counts = Counter(
        before.current[name].kek_name
        for name, value in expected_secrets.items()
        if value
    )
    versions = group_by_key(before.vault, lambda k: k.key_name)
    old_keks = {k.id: k for k in before.vault}

    assert_same_rows(
        [row for row in result if row.id in old_keks],
        [(k.id, k.key_name, k.key_version, False, k.key_type, 0) for k in before.vault],
    )
    assert_same_rows(
        [row[1:] for row in result if row.id not in old_keks],
        [
            (
                name,
                max(k.key_version for k in versions[name]) + 1,
                True,
                "KEK",
                rewrap_counts[name],
            )
            for name in before.active
        ],
    )
    assert len({row.id for row in result}) == len(result)
    assert after.values == expected_secrets
    assert all(
        after.current[name] == before.current[name]
        for name in expected_secrets
        if not expected_secrets[name]
    )
    for kek in (k for k in after.vault if k.id in old_keks):
        assert (
            kek.last_modified_time != old_keks[kek.id].last_modified_time
        ) == old_keks[kek.id].key_enabled


@pytest.mark.parametrize("last_step", ["key_added", "secrets_rewrapped"])
def test_interrupted_rotation_preserves_secrets_and_completes_on_retry(
    spark, odd, out, last_step
):
    store = KeyStore.copy_of(spark, odd.folder, out)
    expected_secrets = odd.keys.under_any_enabled().values
    steps = iter_rotation_steps(store)
    while next(steps) != last_step:
        pass
    store = KeyStore.copy_of(spark, odd.folder, out)
    intermediate_keys = Keys(as_rows(store.vault.read()), as_rows(store.secrets.read()))
    assert intermediate_keys.values == (
        odd.keys.values if last_step == "key_added" else expected_secrets
    )
    rotate(store)
    assert Keys.stored(spark, out).values == expected_secrets


def test_kek_rotation_resume(spark, books, out):
    keys = books.keys
    expected = []
    expected_secrets = {}
    history = group_by_key(keys.puts, lambda p: (p.secret_scope, p.secret_key))
    for name, put in keys.current.items():
        active_kek = keys.active.get(put.kek_name)
        valid_puts = [
            p
            for p in history[name]
            if active_kek and aes.unseal(p.string_value, active_kek.key)
        ]
        expected_secrets[name] = active_kek and keys.unwrap_with_any(put)
        if expected_secrets[name]:
            outcome = (
                "ok" if put in valid_puts else "rewrapped",
                put.put_id,
                active_kek.key_version,
            )
        elif valid_puts:
            latest_valid_put = max(valid_puts, key=lambda p: (p.put_time, p.put_id))
            expected_secrets[name] = aes.unseal(
                latest_valid_put.string_value, active_kek.key
            )
            outcome = ("restored", latest_valid_put.put_id, active_kek.key_version)
        else:
            outcome = ("lost" if active_kek else "no_active_kek", None, None)
        expected.append((*name, *outcome))

    assert_same_rows(
        key_rotation.kek_rotation_resume(spark, books.folder, out_dir=out), expected
    )
    assert keys.with_stored_secrets(spark, out).values == expected_secrets
    rerun_rows = as_rows(
        key_rotation.kek_rotation_resume(spark, books.folder, out_dir=out)
    )
    assert {row.outcome for row in rerun_rows} <= {"ok", "lost", "no_active_kek"}


def test_rewrap_scope_secrets(spark, books, out):
    result = as_rows(
        key_rotation.rewrap_scope_secrets(spark, books.folder, out_dir=out)
    )
    keys = books.keys
    target_kek = books.keys.active.get(KEK_NAME)
    assert_same_rows([row[:2] for row in result], keys.current.keys())
    for row in result:
        put = keys.current[row[:2]]
        plaintext = keys.values[row[:2]]
        if target_kek and plaintext:
            assert row[2:5] == (True, KEK_NAME, target_kek.key_version)
            assert aes.unseal(row.string_value, target_kek.key) == plaintext
            assert row.string_value != put.string_value
        else:
            assert row[2:] == (False, put.kek_name, put.kek_version, put.string_value)
    ivs = [row.string_value[:16] for row in result if row.moved]
    assert len(set(ivs)) == len(ivs)
    assert keys.with_stored_secrets(spark, out).usable == keys.usable


def test_disable_superseded_keks(spark, books, out):
    keys = books.keys
    puts_by_kek = group_by_key(keys.current.values(), lambda put: put.kek_name)
    superseded_ids = {
        kek.id
        for kek in keys.vault
        if kek.key_enabled and kek != keys.active[kek.key_name]
        if not any(
            aes.unseal(put.string_value, kek.key)
            for put in puts_by_kek.get(kek.key_name, [])
        )
    }
    expected_keks = [
        (k.id, k.key_name, k.key_version, k.key_enabled and k.id not in superseded_ids)
        for k in keys.vault
    ]
    for changed_ids in (superseded_ids, set()):
        assert_same_rows(
            key_rotation.disable_superseded_keks(spark, books.folder, out_dir=out),
            [(*row, row[0] in changed_ids) for row in expected_keks],
        )
    modified_times = {
        (k.id, k.last_modified_time)
        for k in read_stored_rows(spark, f"{out}/key_vault")
    }
    assert {
        k.id for k in keys.vault if (k.id, k.last_modified_time) not in modified_times
    } == superseded_ids


def expected_reencryption(books):
    for record in books.payroll_archive:
        plaintexts = [
            books.keys.decrypt(record.secret_scope, value) for value in record[-4:]
        ]
        yield record.record_id, 4 - plaintexts.count(None), plaintexts[0], False


def test_dek_rotation_reencrypt(spark, books, out):
    result_df = key_rotation.dek_rotation_reencrypt(spark, books.folder, out_dir=out)
    assert_same_rows(result_df, expected_reencryption(books))

    old_keys = books.keys
    new_keys = books.keys.with_stored_secrets(spark, out)
    assert new_keys.usable.keys() == old_keys.usable.keys()
    new_deks = {s.dek for s in new_keys.usable.values()} - {
        s.dek for s in old_keys.usable.values()
    }
    assert len(new_deks) == len(old_keys.usable)
    stored_rows = sorted(read_stored_rows(spark, f"{out}/payroll_archive"))
    iv_counts = Counter()
    for before, after in zip(sorted(books.payroll_archive), stored_rows, strict=True):
        assert before[:-4] == after[:-4]
        for column in PROTECTED_COLUMNS:
            old_value = getattr(before, column)
            new_value = getattr(after, column)
            plaintext = old_keys.decrypt(before.secret_scope, old_value)
            assert (
                new_value == old_value
                if plaintext is None
                else new_keys.decrypt(after.secret_scope, new_value) == plaintext
            )
            iv_counts.update([] if plaintext is None else [new_value[:16]])
    assert set(iv_counts.values()) <= {1}


@pytest.mark.parametrize("last_step", ["secrets_saved", "rekeyed"])
def test_dek_rotation_succeeds_after_interrupted_or_completed_run(
    spark, odd, out, last_step
):
    with pytest.raises(drills.SimulatedCrash):
        crash_hook = drills.stop_after(last_step)
        key_rotation.dek_rotation_reencrypt(
            spark, odd.folder, out_dir=out, on_step=crash_hook
        )
    intermediate_secrets = odd.keys.with_stored_secrets(spark, out).usable
    assert (intermediate_secrets == odd.keys.usable) == (last_step == "secrets_saved")

    folders = [out, odd.folder]
    result_df = key_rotation.dek_rotation_reencrypt(spark, folders, out_dir=out)
    assert_same_rows(result_df, expected_reencryption(odd))
    final_secrets = odd.keys.with_stored_secrets(spark, out).usable
    assert not set(final_secrets.values()) & set(intermediate_secrets.values())
    assert_same_rows(
        read_visible_salaries(spark, folders), read_visible_salaries(spark, odd.folder)
    )


def read_visible_salaries(spark, folders):
    return as_rows(masked_filtered_read(spark, folders).select("record_id", "salary"))


def test_jobs_preserve_salaries_at_every_rotation_step(spark, odd, out):
    def collect_job_results(folders):
        merged_df = stream_merge_changes(spark, folders).select("employee_id", "salary")
        batch_results = (
            read_visible_salaries(spark, folders),
            encrypt_salaries(spark, folders).collect(),
        )
        return [
            Counter(map(tuple, rows)) for rows in (*batch_results, merged_df.collect())
        ]

    baseline = collect_job_results(odd.folder)
    for _ in iter_rotation_steps(KeyStore.copy_of(spark, odd.folder, out), KEK_NAME):
        assert collect_job_results([out, odd.folder]) == baseline


def test_rotation_data_unchanged(spark, books, out):
    expected = []
    for scope, records in group_by_key(
        books.payroll_archive, lambda r: r.secret_scope
    ).items():
        readable_count = sum(
            books.keys.decrypt(scope, r.salary) is not None for r in records
        )
        expected += (
            []
            if scope is None
            else [(scope, len(records), readable_count, readable_count, 0)]
        )
    assert_same_rows(
        drills.rotation_data_unchanged(spark, books.folder, out_dir=out), expected
    )
    if KEK_NAME in books.keys.active:
        max_version = max(
            k.key_version for k in books.key_vault if k.key_name == KEK_NAME
        )
        rotated_keks = [
            k
            for k in read_stored_rows(spark, f"{out}/key_vault")
            if k.key_name == KEK_NAME
        ]
        assert [k.key_version for k in rotated_keks if k.key_enabled] == [
            max_version + 2
        ]


def test_rotation_steps_do_not_affect_other_sessions(spark, odd, out):
    step_results = sorted(
        as_rows(drills.rotation_under_live_reads(spark, odd.folder, out_dir=out))
    )
    keys = odd.keys
    readable_count = sum(
        keys.decrypt(r.secret_scope, r.salary) is not None for r in odd.payroll_archive
    )
    assert [row.step for row in step_results] == [0, 1, 2, 3]
    for row in step_results:
        assert (row.decrypted, row.disturbed_scopes, row.unreadable_writes) == (
            readable_count,
            0,
            0,
        )
        assert row.writes > 0
    assert Keys.stored(spark, f"{out}/keys").active[KEK_NAME].key_version == 3


def test_concurrent_reads_decrypt_during_repeated_rotations(spark, odd, out):
    store = KeyStore.copy_of(spark, odd.folder, out)
    encrypted_df = encrypt(spark.range(20), ["id"], store.keyring(SCOPE))
    stored_df = Table(spark, f"{out}-data").replace(encrypted_df)
    with ThreadPoolExecutor() as pool:
        rotation_future = pool.submit(
            lambda: [rotate(store, KEK_NAME) for _ in range(3)]
        )
        while not rotation_future.done():
            keyring = KeyStore(spark, out, odd.folder).keyring(SCOPE)
            decrypted_df = decrypt(stored_df, ["id"], keyring, OnError.FAIL)
            assert_same_rows(decrypted_df, [(str(n),) for n in range(20)])
    rotation_future.result()
