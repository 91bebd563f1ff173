"""Compare the file ingestion jobs with a pure Python reference implementation."""

import json
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook.model import CLIENTS, ENTITIES
from duebook.plans.intake import discovery, inspection
from duebook.plans.intake.branch_report import files_to_overdue_report
from duebook.sources.inbox import filter_valid_file_names
from duebook.sources.tables import read_inbox
from tests.support import (
    assert_records_equal,
    at,
    client,
    loan,
    payment,
    query_duckdb,
    records,
    values,
    write_tables,
)

ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def to_json_array(*objects):
    return json.dumps(objects, default=lambda dt: dt.isoformat()[:10])


# The malformed JSON and invalid values are synthetic.
VALID_JSON = to_json_array(client(1))
MALFORMED_TEXTS = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    "[{}, null]",
    "[[{}]]",
    "[{},]",
    "[{'a': 1}]",
    '[{"a": NaN}]',
]
MALFORMED_TEXTS += [
    VALID_JSON[:-1],
    VALID_JSON[1:-1],
    VALID_JSON + " x",
    VALID_JSON + "]",
    VALID_JSON + VALID_JSON,
    f"{VALID_JSON},{VALID_JSON}",
]
MALFORMED_TEXTS += [
    f"{VALID_JSON[:-1]}, {element}]" for element in ("5", '""', '"x"', "[]", "true")
]
EDGE_CASE_FILES = [
    *(
        ("clients_1.json", text)
        for text in [*MALFORMED_TEXTS, " [ ]\n", "[{}]", VALID_JSON]
    ),
    (
        "clients_2.json",
        to_json_array(client(2, count_of_children=2.0, income="7", fio=12, address="")),
    ),
    (
        "clients_3.json",
        to_json_array(
            client(3, count_of_children=True, income=2**31, birth_date=19900515)
        ),
    ),
    (
        "clients_03.json",
        '[{"client_id": 1, "client_id": 6000000005.0, "Income": 1, "x": null, "x": 2}]',
    ),
    (
        "clients_4.json",
        to_json_array(client(4, loan_amount="not ours", nested={"client_id": "x"})),
    ),
    ("clients_5.json\n", VALID_JSON),
    ("loans_10.json", to_json_array(loan(1, "A", amount=1), loan(3, "NO CLIENT"))),
    (
        "loans_9.json",
        to_json_array(
            loan(1, "A", term=2.5), loan(1, "A", amount=500_000), loan(1, "A")
        ),
    ),
    (
        "payments_1.json",
        to_json_array(
            payment(1, "A", 1, amount=5), payment(1, "A", 1), payment(3, "NO CLIENT", 1)
        ),
    ),
    (
        "payments_2.json",
        to_json_array(
            payment(1, "A", 2) | {"payment_date": "2024-02-30", "gender": "x"}
        ),
    ),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("medium_dir")
    branch_files = [(1, *file) for file in EDGE_CASE_FILES] + [
        (2, *file) for file in EDGE_CASE_FILES[-4:]
    ]
    files = [
        {
            "file_id": file_id,
            "branch_id": branch_id,
            "file_name": name,
            "file_text": text,
        }
        | {"received_at": at(f"2025-07-01T00:{59 - file_id}")}
        for file_id, (branch_id, name, text) in enumerate(branch_files)
    ]
    return write_tables(tmp_path_factory.mktemp("inbox"), inbox_files=files)


def convert(value, data_type):
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    if data_type == "string":
        return text
    if data_type.endswith("int"):
        limit = 2 ** {"smallint": 15, "int": 31, "bigint": 63}[data_type]
        is_valid_int = (
            re.fullmatch(r"-?[0-9]+(\.0+)?", text) and -limit <= Decimal(text) < limit
        )
        return int(Decimal(text)) if is_valid_int else None
    try:
        parse = date.fromisoformat if data_type == "date" else datetime.fromisoformat
        return parse(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def parse_json_objects(text):
    try:
        objects = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    is_object_array = isinstance(objects, list) and all(
        isinstance(item, dict) for item in objects
    )
    return objects if is_object_array else None


def parse_record(fields, entity):
    typed = {
        name: convert(fields.get(name), data_type)
        for name, data_type in entity.columns.items()
    }
    invalid_fields = [
        name
        for name, value in typed.items()
        if value is None and fields.get(name) is not None
    ]
    missing_required = any(typed[name] is None for name in entity.required)
    invalid_category = any(
        typed[name] not in [None, *allowed]
        for name, allowed in entity.categories.items()
    )
    return {
        "fields": fields,
        "typed": typed,
        "bad": invalid_fields,
        "faulty": bool(invalid_fields) or missing_required or invalid_category,
    }


@pytest.fixture(scope="module")
def files(data_dir):
    """Return each inbox file with its entity, batch number and records (None if unavailable)."""
    rows = query_duckdb(data_dir, "FROM inbox_files")
    for file in rows:
        match = re.fullmatch(
            r"(clients|loans|payments)_([0-9]{1,9})\.json", file["file_name"]
        )
        objects = match and parse_json_objects(file["file_text"])
        file["entity"], file["batch_no"] = (
            (match[1], int(match[2])) if match else (None, None)
        )
        file["records"] = objects and [
            parse_record(item, ENTITIES_BY_NAME[match[1]]) for item in objects
        ]
    return rows


def iter_records(files):
    nonempty_files = (file for file in files if file["records"])
    for file in sorted(
        nonempty_files, key=lambda file: (file["batch_no"], file["file_id"])
    ):
        for record_no, record in enumerate(file["records"], start=1):
            yield file, record_no, record


def test_parses_client_files_into_typed_rows(spark, data_dir, files):
    expected = [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "file_name": file["file_name"],
        }
        | {
            "load_ts": file["received_at"],
            **record["typed"],
            "bad_values": len(record["bad"]),
        }
        for file, record_no, record in iter_records(files)
        if file["entity"] == CLIENTS.name
    ]
    assert_records_equal(
        records(inspection.read_client_files(spark, data_dir)), expected
    )


def test_reports_all_type_errors(spark, data_dir, files):
    def normalize_float(text):
        return repr(float(text)) if re.fullmatch(r"-?\d+\.\d+(E-?\d+)?", text) else text

    expected = [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "field_name": name,
            "entity": file["entity"],
        }
        | {"expected": "date" if name.endswith("date") else "integer"}
        | {"raw_value": normalize_float(convert(record["fields"][name], "string"))}
        for file, record_no, record in iter_records(files)
        for name in record["bad"]
    ]
    assert expected
    actual = records(inspection.landing_type_errors(spark, data_dir))
    assert_records_equal(
        [row | {"raw_value": normalize_float(row["raw_value"])} for row in actual],
        expected,
    )


def test_assigns_validation_status_to_every_file(spark, data_dir, files):
    def classify_file(file):
        if file["records"] is None:
            return ("unreadable" if file["entity"] else "stray", None, None)
        invalid_count = sum(record["faulty"] for record in file["records"])
        return (
            "rejected" if invalid_count else "accepted",
            len(file["records"]),
            invalid_count,
        )

    result_df = inspection.file_intake_verdicts(spark, data_dir)
    expected = [
        (file["file_id"], file["entity"], file["batch_no"], *classify_file(file))
        for file in files
    ]
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_counts_unknown_fields(spark, data_dir, files):
    occurrences_by_field = defaultdict(list)
    for file, _, record in iter_records(files):
        for name in record["fields"].keys() - record["typed"].keys():
            occurrences_by_field[file["entity"], name].append(
                (file["file_id"], file["branch_id"], file["received_at"])
            )
    expected = []
    for field, occurrences in occurrences_by_field.items():
        file_ids, branch_ids, timestamps = zip(*occurrences)
        expected.append(
            (
                *field,
                len(occurrences),
                len(set(file_ids)),
                len(set(branch_ids)),
                min(timestamps),
            )
        )
    result_df = inspection.unknown_json_fields(spark, data_dir)
    assert expected and values(result_df, *result_df.columns) == sorted(expected)


def test_report_uses_first_valid_record_per_key(
    spark, data_dir, files, tmp_path, as_on_a_cluster
):
    valid_records = {name: {} for name in ENTITIES_BY_NAME}
    invalid_count = 0
    for file, _, record in iter_records(files):
        key = (
            file["branch_id"],
            *(record["typed"][name] for name in ENTITIES_BY_NAME[file["entity"]].key),
        )
        invalid_count += record["faulty"]
        if not record["faulty"]:
            valid_records[file["entity"]].setdefault(key, record["typed"])

    groups = defaultdict(lambda: (set(), set(), []))
    labels = ["До 50 000", "До 100 000", "До 500 000", "От 500 000"]
    for key, payment_row in valid_records["payments"].items():
        loan_row = valid_records["loans"].get(key[:3])
        if loan_row and key[:2] in valid_records["clients"]:
            label = labels[
                sum(
                    loan_row["loan_amount"] >= bound
                    for bound in (50_000, 100_000, 500_000)
                )
            ]
            loans, overdue_loans, amounts = groups[
                payment_row["payment_date"].date().replace(day=1), label
            ]
            loans.add(key[:3])
            is_late = payment_row["payment_fact_date"] > payment_row["payment_date"]
            if is_late or payment_row["paid_fact_amount"] < loan_row["paid_amount"]:
                overdue_loans.add(key[:3])
                amounts.append(payment_row["paid_fact_amount"])
    expected = [
        (*group_key, len(loans), len(overdue), sum(amounts))
        for group_key, (loans, overdue, amounts) in groups.items()
    ]

    report_df = files_to_overdue_report(spark, data_dir, output=str(tmp_path))
    assert expected and values(report_df, *report_df.columns) == sorted(expected)
    unreadable_count = sum(
        file["entity"] is not None and file["records"] is None for file in files
    )
    assert (
        spark.read.parquet(f"{tmp_path}/set_aside").count()
        == invalid_count + unreadable_count
    )


def test_release_times_are_independent_of_chunk_size(spark, medium_dir, monkeypatch):
    files_df = filter_valid_file_names(read_inbox(spark, medium_dir))
    arrivals_df = files_df.groupBy(*discovery.DELIVERY_KEY).agg(
        *discovery.arrival_times()
    )
    single_chunk_rows = records(discovery.with_release_times(arrivals_df))
    monkeypatch.setattr(discovery, "DELIVERIES_PER_STRETCH", 2)
    assert any(row["batch_no"] > 3 and row["released_at"] for row in single_chunk_rows)
    assert_records_equal(
        records(discovery.with_release_times(arrivals_df)), single_chunk_rows
    )
