"""Tests for loading staged CSV lines against a character-by-character reference parser."""

import re

from sealframe.plans.loading import (
    csv_schema_inference,
    load_employee_csv,
    load_manager_csv,
)
from tests.support.books import assert_same_rows, group_by_key, read_stored_rows


def split(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def iter_staged_files(books):
    for file_name, lines in group_by_key(
        books.staged_lines, lambda line: line.file_name
    ).items():
        header_line = "".join(line.line_text for line in lines if line.line_no == 1)
        header_line = header_line.removeprefix("\N{BYTE ORDER MARK}")
        yield file_name, (header_line and split(header_line)) or [], [
            line for line in lines if line.line_no != 1
        ]


def fits_signed_int(text, bits):
    return re.fullmatch("-?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    )


def parse_expected_line(text, header, bit_widths):
    column_names = [name.encode().lower().decode() for name in header]
    fields = split(text)
    if any(column_names.count(column) != 1 for column in bit_widths):
        return "bad_header", None
    if fields is None:
        return "bad_quoting", None
    if len(fields) != len(column_names):
        return "bad_field_count", None
    values = {
        column: fields[column_names.index(column)] or None for column in bit_widths
    }
    int_fields = {
        c: value.strip(" ") for c, value in values.items() if value and bit_widths[c]
    }
    if "employee_id" not in int_fields or not all(
        fits_signed_int(int_fields[c], bit_widths[c]) for c in int_fields
    ):
        return "bad_value", None
    return "loaded", [
        int(int_fields[c]) if c in int_fields else values[c] for c in bit_widths
    ]


def parse_expected_lines(books, prefix, bit_widths):
    return [
        (line, *parse_expected_line(line.line_text, header, bit_widths))
        for file_name, header, lines in iter_staged_files(books)
        for line in lines
        if file_name.startswith(prefix) and line.line_text
    ]


def test_load_employee_csv(spark, books, out):
    bit_widths = {
        "employee_id": 64,
        "first_name": None,
        "last_name": None,
        "salary": 32,
    }
    parsed_lines = parse_expected_lines(books, "employee_hierarchy/", bit_widths)
    assert_same_rows(
        load_employee_csv(spark, books.folder, out_dir=out),
        [(*line[:2], *values) for line, _, values in parsed_lines if values],
    )
    assert_same_rows(
        read_stored_rows(spark, f"{out}/employee_quarantine"),
        [(*line[:2], status) for line, status, values in parsed_lines if not values],
    )


def test_load_manager_csv(spark, books, out):
    bit_widths = {"manager_id": 64, "employee_id": 64, "manager_email": None}
    parsed_lines = [
        (line, status.replace("bad_value", "bad_id"), values)
        for line, status, values in parse_expected_lines(
            books, "employee_upn/", bit_widths
        )
    ]
    load_manager_csv(spark, books.folder, out_dir=out)
    assert_same_rows(
        load_manager_csv(spark, books.folder, out_dir=out),
        [
            (*line[:2], status, *(values or [None] * 3))
            for line, status, values in parsed_lines
        ],
    )
    assert_same_rows(
        read_stored_rows(spark, f"{out}/manager_quarantine"),
        [(*line, status) for line, status, values in parsed_lines if not values],
    )


def test_csv_schema_inference(spark, books):
    type_checks = {
        "int": lambda text: fits_signed_int(text, 32),
        "bigint": lambda text: fits_signed_int(text, 64),
        "double": lambda text: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text),
    }
    expected = []
    for file_name, header, lines in iter_staged_files(books):
        valid_rows = [
            f
            for line in lines
            if (f := split(line.line_text)) and len(f) == len(header)
        ]
        for index, column in enumerate(header):
            values = [fields[index] for fields in valid_rows if fields[index]]
            matching_types = (
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            )
            expected.append(
                (
                    file_name,
                    index + 1,
                    column,
                    next(matching_types, "string"),
                    len(values),
                )
            )
    assert_same_rows(csv_schema_inference(spark, books.folder), expected)
