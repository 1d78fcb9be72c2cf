"""Load a data directory as Python rows and resolve encryption keys with a brute-force reference."""

import re
from collections import Counter, defaultdict, namedtuple
from functools import cached_property

import duckdb
import pyarrow.parquet as pq

from sealframe.sources.schemas import SCHEMAS
from sealframe.sources.tables import Table
from tests.support import aes

Secrets = namedtuple("Secrets", "dek iv aad")


def as_rows(table) -> list:
    """Convert an Arrow table or a DataFrame to a list of named tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    row_type = namedtuple("Row", table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def read_stored_rows(spark, location) -> list:
    return as_rows(Table(spark, str(location)).read())


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = Counter(
        map(tuple, as_rows(actual) if hasattr(actual, "toArrow") else actual)
    )
    expected = Counter(map(tuple, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"surplus: {extra[:5]}, missing: {missing[:5]}"


def group_by_key(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def get_latest_by_key(rows, key_fn, order_by) -> dict:
    return {
        key: max(group, key=order_by)
        for key, group in group_by_key(rows, key_fn).items()
    }


def bfs_distances(sources, adjacency: dict) -> dict:
    """Return each reachable node's hop count from the nearest source by breadth-first search."""
    distances, frontier, hops = {}, set(sources), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            n
            for node in frontier
            for n in adjacency.get(node, ())
            if n not in distances
        }
        hops += 1
    return distances


def number(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]{1,10}", text or "") else None


def as_text(value) -> str | None:
    return None if value is None else str(value)


class Keys:
    """Active KEKs and current scope secrets, resolved from the key vault and secret history."""

    def __init__(self, vault: list, versions: list, any_enabled: bool = False):
        self.vault, self.puts = vault, versions
        enabled_keks = [row for row in vault if row.key_enabled]
        self.active = get_latest_by_key(
            enabled_keks, lambda r: r.key_name, lambda r: (r.created_date, r.id)
        )
        self.current = get_latest_by_key(
            versions,
            lambda v: (v.secret_scope, v.secret_key),
            lambda v: (v.put_time, v.put_id),
        )
        self.values = {
            name: (
                self.unwrap_with_any(version, enabled_only=True)
                if any_enabled
                else self.unwrap(version)
            )
            for name, version in self.current.items()
        }
        self.usable = {}
        for scope, _ in self.current:
            secrets = Secrets(
                *(self.values.get((scope, name)) or "" for name in Secrets._fields)
            )
            if [len(value.encode()) for value in secrets] == [32, 12, 8]:
                self.usable[scope] = secrets

    @classmethod
    def stored(cls, spark, location) -> "Keys":
        table_paths = (f"{location}/{name}" for name in ("key_vault", "scope_secrets"))
        return cls(*(read_stored_rows(spark, path) for path in table_paths))

    def with_stored_secrets(self, spark, location) -> "Keys":
        """Resolve keys from a job's output secrets. The job must not modify or copy the vault."""
        assert not Table(spark, f"{location}/key_vault").exists()
        return Keys(self.vault, read_stored_rows(spark, f"{location}/scope_secrets"))

    def under_any_enabled(self) -> "Keys":
        """Return the secrets that any enabled KEK can unwrap, which key rotation preserves."""
        return Keys(self.vault, self.puts, any_enabled=True)

    def unwrap(self, version) -> str | None:
        kek = self.active.get(version.kek_name)
        return aes.unseal(version.string_value, kek and kek.key)

    def unwrap_with_any(self, version, enabled_only: bool = False) -> str | None:
        keks = [k for k in self.vault if k.key_name == version.kek_name]
        keys = [k.key for k in keks if k.key_enabled or not enabled_only]
        return next(
            filter(None, (aes.unseal(version.string_value, key) for key in keys)), None
        )

    def past_values(self, secret_key: str) -> dict[str, set]:
        """Return all current and past values of a secret that can still be unwrapped, by scope."""
        versions = [
            version for version in self.puts if version.secret_key == secret_key
        ]
        return {
            scope: set(map(self.unwrap_with_any, history)) - {None}
            for scope, history in group_by_key(
                versions, lambda v: v.secret_scope
            ).items()
        }

    def decrypt(self, scope: str | None, ciphertext: str | None) -> str | None:
        secrets = self.usable.get(scope)
        return secrets and aes.unseal(ciphertext, secrets.dek, secrets.aad)

    def shown(self, scope: str | None, stored_value: str | None) -> str | None:
        plaintext = self.decrypt(scope, stored_value)
        return stored_value if plaintext is None else plaintext

    def standard(self, scope: str | None, value) -> str | None:
        secrets = self.usable.get(scope)
        if secrets is None or value is None:
            return None
        return aes.seal(str(value), secrets.dek, secrets.aad, secrets.iv)


class ReferenceDataset:
    """Expose each table in a data directory as a lazily loaded attribute."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name: str) -> list:
        if name not in SCHEMAS:
            raise AttributeError(name)
        setattr(self, name, as_rows(pq.read_table(f"{self.folder}/{name}.parquet")))
        return getattr(self, name)

    @cached_property
    def keys(self) -> Keys:
        return Keys(self.key_vault, self.scope_secrets)

    @cached_property
    def live_grants(self) -> set:
        latest_acls = get_latest_by_key(
            self.scope_acls,
            lambda acl: (acl.secret_scope, acl.principal),
            lambda acl: (acl.put_time, acl.acl_id),
        )
        return {pair for pair, acl in latest_acls.items() if acl.permission != "NONE"}

    @cached_property
    def mappings(self) -> dict:
        valid_mappings = [m for m in self.employee_upn if m.employee_id is not None]
        return group_by_key(valid_mappings, lambda m: m.employee_id)

    @cached_property
    def deciding_changes(self) -> dict:
        return get_latest_by_key(
            self.employee_changes,
            lambda c: c.employee_id,
            lambda c: (c.changed_at, c.change_id),
        )

    @cached_property
    def usable_profiles(self) -> list:
        return [p for p in self.employee_profiles if p.secret_scope in self.keys.usable]

    def amount(self, record) -> int | None:
        return number(self.keys.shown(record.secret_scope, record.salary))

    def amounts(self, records) -> list[int]:
        return [amount for amount in map(self.amount, records) if amount is not None]

    def manages(self, principal: str, employee_id: int | None) -> bool:
        return any(
            m.manager_email == principal for m in self.mappings.get(employee_id, ())
        )

    def sql(self, statement: str) -> list:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            return connection.sql(statement).fetchall()
