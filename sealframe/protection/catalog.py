"""Named tables and views whose row filters and column masks apply to every query.

The catalog is stored beside the keys, so any later session can open it. Data, manager maps, keys,
grants, groups and rules are all looked up anew on each read.

Apache Spark has no access control of its own. So the storage system must keep readers from the
files, and whoever can run code in the application, rather than send it SQL, is an administrator.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.keys.keyring import read_keyring
from sealframe.operators.tuning import add_pushdown_barrier
from sealframe.protection.columns import OnError, decrypt
from sealframe.protection.governed import mask_by_grant, owned_by, join_reader_mappings
from sealframe.protection.policy import get_stored_rules, with_original_types
from sealframe.protection.rules import Rule, filter_by_rule, mask_by_rules
from sealframe.protection.statements import validate_query_relations
from sealframe.session import create_isolated_session
from sealframe.sources.inputs import (
    Folders,
    as_folders,
    find_table,
    read_location,
    read_table,
)
from sealframe.sources.tables import Table

_READER_SETTINGS = {
    "spark.sql.caseSensitive": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


@dataclass(frozen=True)
class TablePolicy:
    """The rules for reading the table at `location`; see `read_location`.

    Three things can hide rows. `manager_map` is the location of a manager map, and makes this a
    view that pairs each row with the map's rows that give its employee to the reader. `row_owner`
    is a column that must equal the reader. `row_filter` names a `Rule` over the `filter_columns`.

    Three things can reveal values. `masked` columns are decrypted in every visible row, with
    `on_error` for values that don't decrypt. `masked_by_grant` columns are decrypted only in scopes
    granted to the reader or one of their groups. `masks` names a `Rule` for each of some columns.
    Values from `protect` get their original types back.

    `scope` is the scope of all rows, or None if each row names its own. `columns` are those shown,
    by default all.
    """

    location: str
    row_owner: str | None = None
    masked: Sequence[str] = ()
    masked_by_grant: Sequence[str] = ()
    on_error: OnError = OnError.PASSTHROUGH
    scope: str | None = None
    manager_map: str | None = None
    row_filter: str | None = None
    filter_columns: Sequence[str] = ()
    masks: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ("*",)


class PolicyCatalog:
    """Named policies and rules, stored in a key location. Arguments are as for `KeyStore`."""

    def __init__(self, spark: SparkSession, key_location: str, inputs: Folders = ()):
        self.spark = spark
        self._key_folders = [key_location, *as_folders(inputs)]
        schema = "kind string, name string, definition string"
        self._entries = Table(spark, f"{key_location}/catalog", schema)

    def define(self, rules: Mapping[str, Rule]) -> None:
        """Create or replace named rules. Tables that use them follow from their next read on."""
        self._store(rules)

    def attach(self, name: str, policy: TablePolicy) -> None:
        """Create or replace a named table or view. No data is rewritten."""
        self.publish({name: policy})

    def publish(self, policies: Mapping[str, TablePolicy]) -> None:
        """Like `attach`, for several at once. Unknown rules and columns are refused."""
        for policy in policies.values():
            self._validate(policy)
        self._store({name.lower(): policy for name, policy in policies.items()})

    def definitions(self) -> tuple[dict[str, TablePolicy], dict[str, Rule]]:
        """Return the policies and the rules by their names."""
        entries = self._entries.read_or_empty().collect()

        def of_kind(kind: type) -> dict:
            own = (entry for entry in entries if entry.kind == kind.__name__)
            return {entry.name: kind(**json.loads(entry.definition)) for entry in own}

        return of_kind(TablePolicy), of_kind(Rule)

    def read(self, name: str, reader: str | None = None) -> DataFrame:
        """Return what a reader, or else the session's user, may see of a table now."""
        policies, rules = self.definitions()
        return self._apply(self.spark, policies[name.lower()], rules, reader)

    def query(self, statement: str, reader: str | None = None) -> DataFrame:
        """Run a reader's own SQL query over the tables as they are now, under their policies.

        It runs in a session of its own. Anything but a plain query of this catalog's tables with
        built-in functions raises a `PermissionError` before Spark looks up a single name.
        """
        session = create_isolated_session(self.spark)
        for setting, value in _READER_SETTINGS.items():
            session.conf.set(setting, value)
        policies, rules = self.definitions()
        for name in validate_query_relations(session, statement, policies):
            if name in policies:
                rows = self._apply(session, policies[name], rules, reader)
            else:
                # Outside its scope, the name of a WITH clause must not find one of Spark's tables.
                rows = add_pushdown_barrier(session.range(0).select())
            rows.createOrReplaceTempView(f"`{name.replace('`', '``')}`")
        return session.sql(statement)

    def _store(self, definitions: Mapping[str, TablePolicy | Rule]) -> None:
        entries = [
            {
                "kind": type(value).__name__,
                "name": name,
                "definition": json.dumps(asdict(value)),
            }
            for name, value in definitions.items()
        ]
        stored = self._entries.read_or_empty()
        parsed = F.from_json(
            F.lit(json.dumps(entries)), f"array<{stored.schema.simpleString()}>"
        )
        new = self.spark.range(1, numPartitions=1).select(F.inline(parsed))
        self._entries.replace(new.union(stored.join(new, ["kind", "name"], "anti")))

    def _validate(self, policy: TablePolicy) -> None:
        masked = [*policy.masked, *policy.masked_by_grant, *policy.masks]
        if len(set(masked)) < len(masked):
            raise ValueError("a column can have only one mask")
        if named := {policy.row_filter, *policy.masks.values()} - {None}:
            if unknown := named - self.definitions()[1].keys():
                raise ValueError(f"there is no rule {', '.join(sorted(unknown))}")
        paths = filter(None, (*masked, *policy.filter_columns, policy.row_owner))
        used = {path.split(".")[0] for path in paths}
        if used and (
            missing := used - set(read_location(self.spark, policy.location).columns)
        ):
            raise ValueError(f"the table has no column {', '.join(sorted(missing))}")

    def _apply(
        self,
        session: SparkSession,
        policy: TablePolicy,
        rules: dict[str, Rule],
        reader: str | None,
    ) -> DataFrame:
        rows = stored = read_location(session, policy.location)
        if policy.row_owner is not None:
            rows = owned_by(rows, reader, policy.row_owner)
        if policy.row_filter is not None:
            rows = filter_by_rule(
                rows, rules[policy.row_filter], policy.filter_columns, reader
            )
        if policy.manager_map is not None:
            manager_map = read_location(session, policy.manager_map)
            rows = join_reader_mappings(
                rows.drop("manager_id", "manager_email"), manager_map, reader
            )

        if policy.masked or policy.masked_by_grant or policy.masks:
            keyring = read_keyring(
                session, self._key_folders, policy.scope
            ).balanced_on(stored)
        if policy.masks:
            masks = {column: rules[rule] for column, rule in policy.masks.items()}
            rows = mask_by_rules(rows, masks, keyring, reader)
        if policy.masked:
            columns = get_stored_rules(stored.schema, policy.masked)
            rows = decrypt(rows, columns, keyring, policy.on_error)
        if policy.masked_by_grant:
            columns = get_stored_rules(stored.schema, policy.masked_by_grant)
            acls = read_table(session, self._key_folders, "scope_acls")
            rows = mask_by_grant(
                rows, columns, keyring, acls, reader, self._memberships(session)
            )
            rows = rows.drop("granted")
        typed = with_original_types(
            rows, stored.schema, [*policy.masked, *policy.masked_by_grant]
        )
        return add_pushdown_barrier(typed.select(*policy.columns))

    def _memberships(self, session: SparkSession) -> DataFrame | None:
        has_groups = find_table(session, self._key_folders, "group_members")
        return (
            read_table(session, self._key_folders, "group_members")
            if has_groups
            else None
        )
