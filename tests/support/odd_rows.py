"""Edge-case test data for a small fictional company.

All people, keys, statements and corrupted values are synthetic.
"""

import base64
import random
import textwrap
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sealframe.defaults import GRANTEE, KEK_NAME, READER, SCOPE
from sealframe.sources.schemas import SCHEMAS
from tests.support import aes
from tests.support.books import Secrets

START = datetime(2024, 1, 1, tzinfo=UTC)
TEXTS = [None, "", " pad ", "a,b", 'say "hi"', "back\\", "\\N", "x\r\ny"]
TEXTS += ["é", "e\N{COMBINING ACUTE ACCENT}", "😀"]
USERS = [READER, READER.title(), f"{READER} ", "ada@corp.example", "bo@corp.example"]
EMPLOYEES = [None, -7, 0, *range(1, 30), 2**63 - 1]

VALID_SCOPES = [
    SCOPE,
    "plain",
    "Plain",
    "twin_a",
    "twin_b",
    "same_dek",
    "random_iv",
    "ünï",
]
EDGE_CASE_SCOPES = [
    "chunked",
    "late",
    "tie",
    "future",
    "replaced",
    "gone",
    "undone",
    "other_name",
]
BROKEN_SCOPES = [
    "no_aad",
    "damaged",
    "halfway",
    "missed",
    "orphan",
    "locked",
    "short_iv",
]
SCOPES = [
    *VALID_SCOPES,
    *EDGE_CASE_SCOPES,
    *BROKEN_SCOPES,
    "only_note",
    "newcomer",
    None,
]


def write_table(path: Path, name: str, rows: list) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_folder(folder: Path, **overrides: list) -> Path:
    """Write all tables as Parquet, replacing a table's default rows with any given override."""
    for name, rows in (tables() | overrides).items():
        write_table(folder / f"{name}.parquet", name, rows)
    return folder


def tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "employee_hierarchy": _make_employees(rng),
        "employee_upn": _make_manager_map(rng),
        "employee_profiles": _make_profiles(rng),
        "employee_changes": _make_changes(rng),
        "staged_lines": _make_staged_lines(),
        "key_vault": _make_vault(),
        "scope_secrets": _make_secret_puts(),
        "scope_acls": _make_acls(rng),
        "group_members": _memberships(),
        "payroll_archive": _make_archive(rng),
        "access_log": _make_requests(rng),
    }


def make_test_key(seed: str) -> str:
    return base64.b64encode(random.Random(seed).randbytes(24)).decode()


def make_scope_secrets(scope: str | None) -> Secrets:
    owner = {"twin_b": "twin_a"}.get(scope, scope)
    dek_owner = {"same_dek": "twin_a", "gone": "plain"}.get(owner, owner)
    iv_and_aad = base64.b32encode(
        random.Random(f"codes {owner}").randbytes(15)
    ).decode()
    return Secrets(
        make_test_key(f"dek {dek_owner}"), iv_and_aad[:12], iv_and_aad[12:20]
    )


def _make_vault() -> list:
    keks = [
        (KEK_NAME, 1, False, 0, "main 1"),
        (KEK_NAME, 2, True, 5, "main 2"),
        ("two_enabled", 1, True, 0, "two 1"),
        ("two_enabled", 2, True, 0, "two 2"),
        ("none_enabled", 1, False, 0, "none 1"),
        ("newest_disabled", 1, True, 0, "newest 1"),
        ("newest_disabled", 4, False, 9, "newest 4"),
        ("repeated", 1, True, 8, "repeated a"),
        ("repeated", 1, True, 2, "repeated b"),
        ("copy", 7, True, 0, "main 2"),
    ]
    rows = []
    for kek_id, (name, version, enabled, day, seed) in enumerate(keks, start=10):
        created_at = START + timedelta(days=day)
        audit_values = (created_at.date(), created_at, created_at, "admin", "admin")
        rows.append(
            (kek_id, *audit_values, name, version, enabled, "KEK", make_test_key(seed))
        )
    return rows


def _make_secret_puts() -> list:
    rows = []

    def add_puts(
        scope,
        name=KEK_NAME,
        version=2,
        kek="main 2",
        day=10,
        only=None,
        source_scope=None,
        transform=str,
    ):
        values = make_scope_secrets(source_scope or scope)._asdict() | {
            "note": "not a key"
        }
        if scope == "short_iv":
            values["iv"] = "SHORT"
        for key in only or Secrets._fields:
            wrapped = transform(aes.seal(values[key], make_test_key(kek)))
            rows.append(
                (len(rows), scope, key, wrapped, name, version, START + timedelta(day))
            )

    add_puts(SCOPE, version=1, kek="main 1", day=1)
    for scope in (
        SCOPE,
        "plain",
        "Plain",
        "twin_a",
        "random_iv",
        "ünï",
        "gone",
        "short_iv",
    ):
        add_puts(scope)
    add_puts("plain", only=["note"])
    add_puts("twin_b", "two_enabled", 2, "two 2")
    add_puts("same_dek", "repeated", 99, "repeated a")
    add_puts("chunked", transform=_wrap_lines)
    add_puts("late", day=20)
    add_puts("late", day=15, source_scope="stale")
    add_puts("tie", source_scope="stale")
    add_puts("tie")
    add_puts("future", day=40_000)
    add_puts("replaced", version=1, kek="main 1", day=1, source_scope="former")
    add_puts("replaced")
    add_puts("undone", "newest_disabled", 1, "newest 1", day=1)
    add_puts("undone", "newest_disabled", 5, "never saved", only=["dek"])
    add_puts("other_name", "copy", 7, day=1)
    add_puts("other_name", kek="never saved", only=["aad"])
    add_puts("no_aad", only=["dek", "iv"])
    add_puts("damaged", transform=lambda text: text[:-9])
    add_puts("halfway", "two_enabled", 1, "two 1", day=1)
    add_puts("halfway", "two_enabled", 2, "two 2", only=["dek"])
    add_puts("missed", version=1, kek="main 1")
    add_puts("orphan", "unknown", 1, "unknown")
    add_puts("locked", "none_enabled", 1, "none 1")
    add_puts("only_note", only=["note"])
    return rows


def _wrap_lines(text: str) -> str:
    return "\r\n".join(textwrap.wrap(text, 30))


def _stored(rng: random.Random, scope: str | None, text: str) -> str | None:
    """Return valid ciphertext most of the time, otherwise a malformed or wrongly encrypted value."""

    def make_ciphertext(value=text, dek_of=scope, aad_of=scope):
        iv = None if scope == "random_iv" else make_scope_secrets(dek_of).iv
        return aes.seal(
            value, make_scope_secrets(dek_of).dek, make_scope_secrets(aad_of).aad, iv
        )

    valid = make_ciphertext()
    malformed = [
        *(None, "", text, valid[:-8], valid[:-3], valid[:20] + valid[20:].swapcase()),
        *(
            _wrap_lines(valid),
            f" {valid[:9]}é-{valid[9:]}\t",
            valid.rstrip("="),
            f"={valid[1:]}",
        ),
        *(
            make_ciphertext(valid),
            make_ciphertext(aad_of="stale"),
            make_ciphertext(dek_of="former"),
        ),
        *(
            make_ciphertext(dek_of=other_scope, aad_of=other_scope)
            for other_scope in ("twin_a", SCOPE, "former")
        ),
    ]
    return valid if rng.random() < 0.65 else rng.choice(malformed)


def _make_archive(rng: random.Random) -> list:
    salaries = ["4000", "4000", "6100", "7250", "-5", "0", "9999999999", "12345678901"]
    salaries += ["n/a", " 12", "12\n", "١٢", "+3"]
    rows = []
    for record_id in range(900):
        scope = rng.choice([SCOPE] * 12 + ["replaced"] * 2 + SCOPES)
        manager = rng.choice([READER] * 3 + USERS + [None])
        salary = "8888" if manager is None else rng.choice(salaries)
        plaintexts = (
            salary,
            f"G{rng.randint(3, 5)}",
            f"XX{rng.randint(1, 9)}",
            "né\n" * 40,
        )
        pay_date = date(rng.choice([2024, 2025]), rng.choice([1, 6, 12]), 26)
        written_at = START + timedelta(hours=rng.randint(-30, 70), microseconds=-1)
        stored_values = [_stored(rng, scope, text) for text in plaintexts]
        rows.append(
            (
                record_id,
                rng.choice(EMPLOYEES),
                1,
                manager,
                scope,
                pay_date,
                written_at,
                *stored_values,
            )
        )

    # Add two records with a line break inside the Base64 padding, one under the wrong scope.
    dek, iv, aad = make_scope_secrets(SCOPE)
    split_padding_values = [aes.seal("950", dek, aad, iv).replace("==", "=\r\n=")] * 4
    for scope in (SCOPE, "plain"):
        rows.append(
            (len(rows), 1, 1, READER, scope, START.date(), START, *split_padding_values)
        )
    return rows


def _make_employees(rng: random.Random) -> list:
    salaries = [None, 0, -1, 50_000, 50_000, 81_000, 2**31 - 1]
    rows = [
        (employee_id, rng.choice(TEXTS), rng.choice(TEXTS), rng.choice(salaries))
        for employee_id in [*EMPLOYEES, *EMPLOYEES[:8], *range(100, 150)]
    ]
    return [*rows, *rows[3:6], (None, None, None, None), (9, "long" * 9000, "long", 1)]


def _make_manager_map(rng: random.Random) -> list:
    chain = [(n, n + 1) for n in range(1, 12)]
    cycles = [
        (13, 13),
        (14, 15),
        (15, 14),
        (15, 16),
        (16, 14),
        (16, 17),
        (17, 18),
        (18, 17),
    ]
    diamond = [
        (2, 20),
        (2, 21),
        (20, 22),
        (21, 22),
        (22, 23),
        (22, 14),
        (1, 23),
        (18, 24),
    ]
    edge_cases = [
        (None, 25),
        (25, None),
        (None, None),
        (-7, 0),
        (0, 2**63 - 1),
        (1, 999),
        (14, 14),
    ]
    rows = [
        (*edge, rng.choice([READER, *USERS, None]))
        for edge in chain + cycles + diamond + edge_cases
    ]
    return [*rows, *rows[::5], (2, 3, READER), (2, 3, READER), (None, None, READER)]


def _make_profiles(rng: random.Random) -> list:
    def make_address():
        return {name: rng.choice(TEXTS) for name in ("street", "city", "postcode")}

    # The first timestamp is ambiguous in New York local time (DST fall-back).
    timestamps = [
        datetime(2024, 11, 3, 6, 30, 0, 1, UTC),
        datetime(1969, 1, 1, tzinfo=UTC),
        None,
    ]
    return [
        (
            employee_id,
            rng.choice([SCOPE] * 12 + SCOPES),
            rng.choice([None, "", "sales", "Sales"]),
            rng.choice([None, -(2**31), 1, 2, 3]),
            rng.choice(timestamps),
            rng.choice([*TEXTS, "ZQ-1", "ZQ-1", "zq-1"]),
            rng.choice([None, "", "XX1", "XX1", "XX2", "XX 2", "xx3"]),
            rng.choice([None, date(1900, 1, 1), date(2000, 2, 29)]),
            rng.choice(
                [None, Decimal("0.00"), Decimal("-0.10"), Decimal("9999999999.99")]
            ),
            rng.choice([None, 0.1 + 0.2, 1 / 3, 5e-324, 2e23, float("inf")]),
            rng.choice([None, True, False]),
            rng.choice([None, make_address(), make_address()]),
            rng.choice([None, [], [None], ["1", "1"], ["", None, "+999 1"]]),
            rng.choice([*TEXTS, "note 😀\n" * 2500]),
        )
        for employee_id in [*EMPLOYEES[1:25], *range(100, 190)]
    ]


def _make_changes(rng: random.Random) -> list:
    rows = []
    for change_id in range(160):
        state = (
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            rng.choice([None, -1, 777_777, 888_888]),
        )
        state += (rng.choice([None, 1]), rng.choice([*USERS, None]))
        operation, state = (
            ("delete", [None] * 5) if rng.random() < 0.3 else ("upsert", state)
        )
        timestamps = (
            START + timedelta(rng.randint(0, 4)),
            START + timedelta(change_id),
        )
        employee_id = rng.choice([*EMPLOYEES[1:20], *range(140, 160), 5000])
        rows.append((change_id, employee_id, operation, *state, *timestamps))
    return rows + rows[::6]


def _make_acls(rng: random.Random) -> list:
    principals = [*USERS, GRANTEE, GRANTEE, "team_0", "team_4", "ring_a"]
    entries = [
        (
            rng.choice([SCOPE] * 6 + VALID_SCOPES + ["damaged", "newcomer"]),
            rng.choice(principals),
            rng.choice(["READ", "WRITE", "MANAGE", "NONE", "NONE"]),
            START + timedelta(hours=rng.randint(0, 5)),
        )
        for _ in range(150)
    ]
    for scope in ("gone", "tie", "locked", "never_had_secrets"):
        entries += [(scope, GRANTEE, "READ", START), (scope, GRANTEE, "NONE", START)]
    return [(acl_id, *entry, None) for acl_id, entry in enumerate(entries)]


def _memberships() -> list:
    nested = [(f"team_{n}", f"team_{n + 1}") for n in range(9)]
    cycles = [("ring_a", "ring_b"), ("ring_b", "ring_a"), ("ring_b", "ring_b")]
    users = [
        ("team_9", "deep@corp.example"),
        ("team_2", USERS[3]),
        ("team_9", USERS[3]),
    ]
    others = [
        ("ring_b", USERS[4]),
        (GRANTEE, READER),
        (GRANTEE, READER),
        (GRANTEE, "team_7"),
    ]
    return nested + cycles + users + others


def _make_requests(rng: random.Random) -> list:
    kek = make_test_key("main 2")
    dek = make_scope_secrets("twin_a").dek
    previous_dek = make_scope_secrets("former").dek
    statements = [
        *(None, "", "select 1", kek, f"'{dek}'é'{dek}', {make_test_key('none 1')}="),
        *(
            f"x{kek} {dek}/ {dek.swapcase()}",
            f"{'-- ' * 5000}\n{previous_dek}",
            f"{kek}{kek} {kek}",
        ),
        make_scope_secrets("orphan").dek,
    ]
    request_ids, rows = count(), []

    def add_request_row(action, principal, employee=None, scope=None, statement=None):
        requested_at = START + timedelta(
            minutes=rng.choice([-1, 0, 59, 60, 120, 180, 400])
        )
        rows.append(
            (
                next(request_ids),
                principal,
                action,
                employee,
                scope,
                statement,
                requested_at,
                requested_at,
            )
        )

    principals = [*USERS, "deep@corp.example", "team_5", "ring_a", None]
    for _ in range(250):
        add_request_row(
            "read_row",
            rng.choice([READER] * 4 + principals),
            employee=rng.choice(EMPLOYEES),
        )
        add_request_row(
            "read_secret",
            rng.choice(principals),
            scope=rng.choice([*VALID_SCOPES, "gone", None]),
        )
    for statement in statements:
        add_request_row("run_sql", rng.choice(principals), statement=statement)
    add_request_row("read_row", READER, statement=kek)
    return rows + rows[::3]


def _make_staged_lines() -> list:
    files = {
        "employee_hierarchy/plain.csv": [
            "employee_id,first_name,last_name,salary",
            *(
                "1,Ada, Low ,100",
                "1,Ada, Low ,100",
                "",
                '2,"a,""b""",\\,""',
                ' 3 ,"",," -04 "',
            ),
            *(
                ",a,b,1",
                "4,a,b,2147483648",
                "5,a,b,1.0",
                "6,a,b, ",
                "+7,a,b,1",
                "8,a,b",
                " ",
            ),
            *(
                '9,a"b,c,1',
                '10,"a,b,1',
                '11,"a"b,c,1',
                '12, "a",b,1',
                "13,a,b,1,",
                "١,a,b,1",
            ),
            *(
                "employee_id,first_name,last_name,salary",
                '14,"' + 'x""' * 20_000 + '",b,1',
            ),
            *(
                "9223372036854775807,a,b,-2147483648",
                "9223372036854775808,a,b,1",
                "15\t,a,b,1",
            ),
        ],
        "employee_hierarchy/moved.csv": [
            '\N{BYTE ORDER MARK}"SALARY",extra,Last_Name,first_name,employee_id,extra',
            *("1,1.5,b,a,3000000000,", f"{'0' * 30}2,{'9' * 30},b,a,2,"),
        ],
        "employee_hierarchy/narrow.csv": ["employee_id,salary", "1,2."],
        "employee_hierarchy/alone.csv": ["employee_id,first_name,last_name,salary,"],
        "employee_upn/plain.csv": [
            "manager_id,employee_id,manager_email",
            *(
                "1,2,A@b ",
                ",3,",
                "x,4,a",
                "1,,a",
                '1,5,"a',
                "1,6",
                '"1","7","a""b"',
                "",
            ),
        ],
        "employee_upn/twice.csv": [
            "manager_id,employee_id,manager_email,Manager_ID",
            "1,2,a,1",
        ],
        "employee_upn/padded.csv": ["manager_id, employee_id,manager_email", "1,2,a"],
        "employee_upn/dotted.csv": ["manager_İd,employee_id,manager_email", "1,2,a"],
        "employee_upn/broken.csv": ['manager_id,"employee_id,manager_email', '1,2,"a'],
        "employee_upn/blank.csv": ["", "1"],
        "employee_upn/headless.csv": [None, "1,2,a"],
        "employee_upn_old/other.csv": ["manager_id", "", "-1", '""'],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
