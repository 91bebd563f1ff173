"""Test that JSON parsing gives the same result for any file size, layout or number of tasks."""

import json

import pytest
from pyspark.sql import functions as F

from duebook.model import CLIENTS, INBOX_COLUMNS
from duebook.plans.intake.inspection import parse_typed_records, classify_files
from duebook.sources.json_files import land_json, read_json
from tests.support import client, make_dataframe, records, settings, values

# Adversarial input: strings that look like record boundaries, and nested objects.
CLIENT_RECORDS = [
    client(number, address='},\n  {"client_id": 0.5}\n]' * (number % 3))
    for number in range(60)
]
SOURCE_RECORDS = [
    row | {"remarks": [{"client_id": "a"}, {"client_id": "b"}]}
    for row in CLIENT_RECORDS
]


def as_json(value, **layout):
    return json.dumps(value, default=str, ensure_ascii=False, **layout)


LAYOUTS = {
    "indented": lambda rows: as_json(rows, indent=2),
    "from Windows": lambda rows: f"\ufeff{as_json(rows, indent=1)}\n".replace(
        "\n", "\r\n"
    ),
    "a record per line": lambda rows: "[\n" + ",\n".join(map(as_json, rows)) + "\n]",
    "partly indented": lambda rows: as_json(rows, indent=2).replace(
        "},\n  {", "}, {", 5
    ),
    "padded": lambda rows: " " * 9_000 + as_json(rows, indent=2) + "\n" * 9_000,
    "JSON Lines": lambda rows: "\n".join(map(as_json, rows)),
    "one line": as_json,
    "flush left": lambda rows: as_json(rows, indent=0),
    "minified": lambda rows: "\ufeff" + as_json(rows, separators=(",", ":")),
    "one line between the brackets": lambda rows: f"[\n{as_json(rows)[1:-1]}\n]",
}

# These corruption cases are synthetic.
CORRUPTIONS = {
    "cut inside a record": lambda serialize, rows: serialize(rows)[:-40],
    "cut at the last bracket": lambda serialize, rows: serialize(rows)[:-1],
    "a broken record": lambda serialize, rows: serialize(rows).replace(
        '_id": 1,', '_id": 1', 1
    ),
    "a string left open": lambda serialize, rows: serialize(rows).replace(
        'Клиент 1"', "Клиент 1\t", 1
    ),
    "the text twice": lambda serialize, rows: serialize(rows) * 2,
    "a null element": lambda serialize, rows: serialize([*rows, None]),
    "trailing text": lambda serialize, rows: serialize(rows) + ",[]]",
}


@pytest.fixture
def saved(spark, tmp_path):
    """Yield a helper that writes text to a file, with input splits limited to 1,000 bytes."""

    def write_file(text):
        (tmp_path / "clients.json").write_bytes(text.encode())
        return str(tmp_path / "clients.json")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield write_file


@pytest.fixture
def landed(spark, tmp_path_factory):
    def ingest_text(text):
        folder = tmp_path_factory.mktemp("landed")
        (folder / "clients.json").write_bytes(text.encode())
        return land_json(
            spark, f"{folder}/clients.json", CLIENTS, CLIENTS.columns, f"{folder}/table"
        )

    return ingest_text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_parallel_read_preserves_record_order(spark, saved, layout):
    df = read_json(spark, saved(LAYOUTS[layout](SOURCE_RECORDS)), CLIENTS.columns)
    num_partitions = df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions > 10
    assert records(df) == CLIENT_RECORDS


# Adversarial input: braces, whitespace and escapes on both sides of a split boundary.
@pytest.mark.parametrize("address", ["plain", ' } }}\\"},{"}]{\\'])
def test_reads_single_line_flat_records_in_parallel(spark, saved, address):
    clients = [row | {"address": address} for row in CLIENT_RECORDS]
    df = read_json(spark, saved(LAYOUTS["minified"](clients)), CLIENTS.columns)
    assert df.select(F.spark_partition_id()).distinct().count() > 10
    assert records(df) == clients


def test_validates_delimiters_in_single_line_array(landed):
    # These malformed inputs are synthetic.
    for text in (
        "[{}{}]",
        "[{},,{}]",
        "[{},]",
        "[{}]}",
        "[{}[{}]",
        ",{}[{}]",
        "[{},1,{}]",
        "[]}",
    ):
        assert landed(text).damage, text
    assert landed(" [ ] ").damage is None


@pytest.mark.parametrize("layout", ["indented", "one line", "flush left", "JSON Lines"])
@pytest.mark.parametrize("megabytes", [0, 9])
def test_rejects_entire_corrupt_file_at_any_size(landed, layout, megabytes):
    serialize = LAYOUTS[layout]
    rows = (
        SOURCE_RECORDS + [SOURCE_RECORDS[0] | {"address": "x" * 2**14}] * 64 * megabytes
    )
    accepted = landed(serialize(rows))
    assert accepted.damage is None
    actual = values(accepted.numbered(), "record_no", "client_id")
    assert actual == [
        (record_no, row["client_id"]) for record_no, row in enumerate(rows, start=1)
    ]
    for name, corrupt in CORRUPTIONS.items():
        rejected = landed(corrupt(serialize, rows))
        assert rejected.damage and rejected.records.isEmpty(), name


@pytest.mark.parametrize(
    "text", ["", " \n", "null", "[1]", "[\n {}],\n {}]", "[\n {}],\n {"]
)
def test_rejects_input_that_is_not_an_object_array(landed, text):
    assert landed(text).damage


def test_landing_scans_indented_array_once(spark, landed, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    text = LAYOUTS["indented"](
        [row | {"remarks": "x" * 2**12} for row in CLIENT_RECORDS * 10]
    )
    (tmp_path / "copy.json").write_bytes(text.encode())
    bytes_before = get_bytes_read()
    spark.read.text(str(tmp_path / "copy.json")).count()
    bytes_after_scan = get_bytes_read()
    assert values(landed(text).numbered(), "record_no") == list(
        range(1, 10 * len(CLIENT_RECORDS) + 1)
    )
    assert (
        round((get_bytes_read() - bytes_after_scan) / (bytes_after_scan - bytes_before))
        == 1
    )


def test_preserves_positions_of_nulls_duplicates_and_empty_objects(
    spark, saved, tmp_path
):
    rows = [
        CLIENT_RECORDS[1],
        CLIENT_RECORDS[1],
        {},
        dict.fromkeys(CLIENTS.columns),
        {"fio": ""},
    ] * 5
    path = saved(LAYOUTS["partly indented"](rows))
    landing = land_json(spark, path, CLIENTS, CLIENTS.columns, str(tmp_path / "table"))
    assert landing.records.columns == [*CLIENTS.columns, "fault", "place"]
    expected = [
        (n, row.get("client_id"), row.get("fio")) for n, row in enumerate(rows, start=1)
    ]
    assert values(landing.numbered(), "record_no", "client_id", "fio") == expected


def test_nested_objects_at_record_indentation_are_not_parsed_as_records(landed):
    landing = landed(
        '[\n {"client_id": 1, "remarks": [\n {},\n {}]},\n {"client_id": 2}\n]'
    )
    assert values(landing.numbered(), "record_no", "client_id") == [(1, 1), (2, 2)]


# These malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("[\n {},\n {[],\n {}\n]", "opened or closed more than once"),
        ("[\n {}],\n {}\n]", "opened or closed more than once"),
        ("[\n {},\n {}\n", "does not end with the array's closing bracket"),
        ("[\n {},\n {}, null\n]", "}, null"),
    ],
)
def test_reports_rejection_reason_for_malformed_array(landed, text, reason):
    rejected = landed(text)
    assert reason in rejected.damage and rejected.numbered().isEmpty()


NUMBERS = {
    "9007199254740993.0": 9007199254740993,
    "9223372036854775807.0": 2**63 - 1,
    "-922337203685477580.8e1": -(2**63),
    "9223372036854775808.0": None,
    "2.00000000000000001": None,
    "1e-30": None,
    "2.000000000000000000000000001e0": None,
    "0.99999999999999999999e0": None,
    "1e400": None,
    "0.0e400": 0,
    "1200E-2": 12,
    "0.05e2": 5,
    '"2.0"': 2,
    '"2.5"': None,
}


def make_inbox_df(spark, texts):
    files = (
        {"file_id": file_id, "file_text": text} for file_id, text in enumerate(texts)
    )
    return make_dataframe(
        spark, [file | {"file_name": "clients_1.json"} for file in files], INBOX_COLUMNS
    )


def test_parses_integers_exactly_without_rounding(spark, landed):
    objects = [
        f'{{"fio": "1.0,\\"", "client_id": {number}, "phone": 1.50}}'
        for number in NUMBERS
    ]
    json_array = "[\n" + ",\n".join(objects) + "\n]"
    inbox_df = make_inbox_df(spark, [json_array])
    expected = [
        (n, value, '1.0,"', "1.50") for n, value in enumerate(NUMBERS.values(), start=1)
    ]
    landed_dfs = (landed(text).numbered() for text in (json_array, "\n".join(objects)))
    for df in (parse_typed_records(inbox_df, CLIENTS), *landed_dfs):
        assert values(df, "record_no", "client_id", "fio", "phone") == expected


def test_quoting_numbers_does_not_make_malformed_json_valid(spark):
    texts = [
        '[{"client_id":1}],[]]',
        '[{"income": 01.5}]',
        '[{"income": 1.}]',
        "[{1.5: 2.5}]",
    ]
    assert set(values(classify_files(make_inbox_df(spark, texts)), "verdict")) == {
        "unreadable"
    }
