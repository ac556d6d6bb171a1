"""Test staged CSV ingestion against a character-by-character reference parser."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.ingest import queries
from tallyhouse.sources.schemas import raw_schema
from tallyhouse.sources.store import TableStore
from tests.comparison import row_multiset, collect_as_map
from tests.exports import read_export

ORDERS = "raw_sales_orders"
LINES = "raw_sales_order_lines"
CUSTOMERS = "raw_customers"


def split(line):
    """Split a CSV record into fields, with None for empty ones. Return None on invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed" or character in '"\r\n':
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def parse_value(text, type_name):
    """Parse ``text`` as the given Spark SQL type, raising ValueError if it is invalid."""
    base_type, *type_params = re.findall(r"\w+", type_name)
    pattern, parser = {
        "string": (r"(?s).*", str),
        "int": (r"-?\d+", int),
        "bigint": (r"-?\d+", int),
        "decimal": (r"-?\d+(\.\d+)?", Decimal),
        "double": (r"[-+\d.eE]+", float),
        "boolean": (r"(?i)true|false", lambda token: token.lower() == "true"),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d",
            datetime.fromisoformat,
        ),
    }[base_type]
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    value = parser(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(base_type)
    if limit and not -limit <= value < limit:
        raise ValueError(text)
    if type_params:
        precision, scale = map(int, type_params)
        if -value.as_tuple().exponent > scale or abs(value) >= 10 ** (
            precision - scale
        ):
            raise ValueError(text)
    return value


def outcome(line, table):
    types = [field.dataType.simpleString() for field in raw_schema(table)]
    fields = split(line)
    if fields is None or len(fields) != len(types):
        return "shape", *[None] * len(types)
    try:
        return None, *(
            text and parse_value(text, dtype) for text, dtype in zip(fields, types)
        )
    except ValueError:
        return "type", *[None] * len(types)


def make_file_rows(path, table, *lines):
    return [
        {"file_path": path, "line_no": line_no, "table_name": table, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_csv_record(table, **fields):
    return ",".join(fields.get(name, "") for name in raw_schema(table).names)


@pytest.fixture(scope="module")
def staged(spark, sample_dir):
    """Return the sample's staged lines plus synthetic files of malformed and edge-case records."""
    notes = ['"a,""b"""', '""', '""""', '"open', 'a"b', '"a"b', ' "a"', "a\\", '"a\\"']
    notes += [" é😀 ", "a,b", '"a\nb"', "a\r", '"' + '""x' * 20_000 + '"']
    ids = [
        "-0",
        "007",
        '"7"',
        "+7",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "٧",
        str(2**63),
        str(-(2**63)),
    ]
    dates = ["2024-02-29", "2023-02-29", "2024-1-5", "2024", "0000-01-01", "1582-10-10"]
    timestamps = [
        "2024-03-31 02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    prices = [
        "1",
        "-1.5",
        "1.005",
        "1.",
        ".5",
        "1e2",
        "9" * 16 + ".99",
        "1" + "0" * 16,
        "NaN",
    ]
    fields = {
        "notes": notes,
        "order_id": ids,
        "order_date": dates,
        "created_at": timestamps,
    }
    edge_case_orders = [
        make_csv_record(ORDERS, **{column: text})
        for column in fields
        for text in fields[column]
    ]
    edge_case_lines = [
        make_csv_record(LINES, extended_price=price, quantity="2") for price in prices
    ]
    return [
        *read_export(sample_dir, "staged_csv_lines"),
        *make_file_rows(
            "odd/orders.csv",
            ORDERS,
            "header",
            "",
            " ",
            *edge_case_orders,
            *edge_case_orders[:2],
        ),
        *make_file_rows(
            "odd/lines.csv",
            LINES,
            "",
            "",
            make_csv_record(LINES, quantity=str(2**31)),
            *edge_case_lines,
        ),
        *make_file_rows("odd/no_lines.csv", LINES, "header"),
    ]


@pytest.fixture(scope="module")
def folder(make_exports, staged):
    return make_exports(staged_csv_lines=staged)


@pytest.mark.parametrize(
    "table, load",
    [(ORDERS, queries.csv_ingest_orders), (CUSTOMERS, queries.csv_ingest_customers)],
)
def test_each_record_is_parsed_or_rejected(
    spark, staged, folder, tmp_path, table, load
):
    records = {
        (row["file_path"], row["line_no"]): row["line_text"]
        for row in staged
        if row["table_name"] == table and row["line_no"] > 1 and row["line_text"]
    }
    parse_results = {
        location: outcome(text, table) for location, text in records.items()
    }
    assert {reason for reason, *_ in parse_results.values()} >= {None, "shape"}
    assert row_multiset(load(spark, folder, str(tmp_path))) == Counter(
        a + b for a, b in parse_results.items()
    )

    rejected_df = TableStore(spark, str(tmp_path)).read(f"{table}_rejected")
    assert row_multiset(rejected_df) == Counter(
        (*location, records[location], reason)
        for location, (reason, *_) in parse_results.items()
        if reason
    )


def test_control_totals_account_for_every_line(spark, staged, folder):
    lines_by_file = defaultdict(list)
    for row in staged:
        if row["table_name"] == LINES:
            lines_by_file[row["file_path"]] += (
                [row["line_text"]] if row["line_no"] > 1 else []
            )

    def compute_control_totals(path, lines):
        parse_results = [outcome(line, LINES) for line in lines if line]
        valid_rows = [
            dict(zip(raw_schema(LINES).names, row))
            for reason, *row in parse_results
            if not reason
        ]
        quantities, prices = (
            [row[column] for row in valid_rows if row[column] is not None]
            for column in ("quantity", "extended_price")
        )
        counts = len(valid_rows), len(parse_results) - len(valid_rows), lines.count("")
        return (
            path,
            *counts,
            sum(quantities) if quantities else None,
            float(sum(prices)) if prices else None,
        )

    expected = Counter(
        compute_control_totals(path, lines) for path, lines in lines_by_file.items()
    )
    assert row_multiset(queries.csv_ingest_order_lines(spark, folder)) == expected


def test_schema_inference_picks_narrowest_compatible_type(spark, make_exports):
    columns = {
        "signed": (["+007", str(-(2**31)), str(2**31 - 1)], "int"),
        "wide": (["1", str(2**31), ""], "bigint"),
        "too_wide": (["1", str(2**63), "2"], "double"),
        "fractions": (["1.5", "1e400", "-3"], "double"),
        "days": (["2024-02-29", '""', '"2024-01-01"'], "date"),
        "times": (["2024-02-29", "2024-01-01 23:59:59", ""], "timestamp"),
        "flags": (["True", "FALSE", "true"], "boolean"),
        "no_such_day": (["2024-02-29", "2023-02-29", ""], "string"),
        "padded": (["1", " 2", "3"], "string"),
        "mixed": (["1", "2024-01-01", "true"], "string"),
        "blank": (["", '""', ""], "string"),
    }
    data = [",".join(row) for row in zip(*(values for values, _ in columns.values()))]
    staged = [
        *make_file_rows("a.csv", "t", '"broken header', data[0]),
        *make_file_rows(
            "b.csv", "t", ",".join(columns), data[1], "", "too,short", '"' + data[1]
        ),
        *make_file_rows("c.csv", "t", "another,header", data[2]),
        *make_file_rows("d.csv", "headless", "", "1,2"),
    ]
    result_df = queries.csv_schema_inference(
        spark, make_exports(staged_csv_lines=staged)
    )
    assert sorted(result_df.collect()) == [
        ("t", position, name, expected_type, values.count("") + values.count('""'))
        for position, (name, (values, expected_type)) in enumerate(
            columns.items(), start=1
        )
    ]


def test_schema_inference_scans_every_sample_record(spark, sample_dir):
    lines = [
        r
        for r in read_export(sample_dir, "staged_csv_lines")
        if r["table_name"] == ORDERS
    ]
    column_names = raw_schema(ORDERS).names
    records = [split(row["line_text"]) for row in lines if row["line_no"] > 1]
    column_values = zip(
        *(fields for fields in records if fields and len(fields) == len(column_names))
    )
    result_df = queries.csv_schema_inference(spark, sample_dir).where(
        f"table_name = '{ORDERS}'"
    )
    expected = {
        name: values.count(None) for name, values in zip(column_names, column_values)
    }
    assert collect_as_map(result_df, "column_name", "empty_values") == expected
