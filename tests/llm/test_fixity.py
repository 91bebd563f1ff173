"""Fixity tests that use synthetic pages and simulated archive corruption."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from itertools import accumulate

import pytest

from duebook.llm.fixity import (
    MerkleTreeShape,
    audit_replicas,
    build_merkle_trees,
    find_mismatched_ranges,
)
from duebook.llm.warc import scan_records, iter_segments, write_archives
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import values

SHAPE = MerkleTreeShape(range_bytes=1_000, fanout=4, levels=3)


def record(record_id, block=None):
    block = generate_text(record_id, 40).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(60)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
FILE_CONTENT = b"".join(RECORDS)


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write_replicas(base_dir, **replicas):
    for replica, files in replicas.items():
        (base_dir / replica).mkdir()
        for name, content in files.items():
            (base_dir / replica / name).parent.mkdir(exist_ok=True)
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in replicas}


@pytest.mark.parametrize("compressed", [False, True])
def test_corruption_at_any_offset_affects_only_one_record(compressed):
    records = [
        gzip.compress(rec, mtime=0) if compressed else rec for rec in RECORDS[:5]
    ]
    content = b"".join(records)
    digests = [hashlib.sha256(rec).digest() for rec in records]
    for offset in range(len(records[0]), len(records[0]) + len(records[1])):
        segments = list(
            iter_segments(io.BytesIO(flip_bit(content, offset)), compressed)
        )
        assert [row.length for row in segments] == list(map(len, records))
        assert [row.digest in digests for row in segments] == [
            True,
            False,
            True,
            True,
            True,
        ]


def test_parses_nested_empty_and_large_blocks():
    records = [
        record(1, RECORDS[0]),
        record(2, b""),
        record(3, random.Random(1).randbytes(3 << 20)),
    ]
    segments = iter_segments(io.BytesIO(b"".join(records)), compressed=False)
    assert [(row.length, row.intact) for row in segments] == [
        (len(rec), True) for rec in records
    ]


@pytest.mark.parametrize("compressed", [False, True])
def test_split_at_any_offset_yields_each_segment_once(compressed):
    records = [
        gzip.compress(rec, mtime=0) if compressed else rec for rec in RECORDS[:3]
    ]
    stream = io.BytesIO(
        b"".join([b"junk", records[0], records[1], b"junk", records[2], b"junk"])
    )
    expected = list(iter_segments(stream, compressed))
    for offset in range(1, len(stream.getvalue())):
        actual = [
            *iter_segments(stream, compressed, 0, offset),
            *iter_segments(stream, compressed, offset),
        ]
        assert actual == expected


@pytest.mark.parametrize("split_bytes", [300, 2_000])
def test_split_scan_matches_sequential_scan(
    spark, tmp_path, split_bytes, as_on_a_cluster
):
    nested = record(100, b"".join(RECORDS[40:50]))
    records = [*RECORDS[:3], nested, *RECORDS[3:9], nested, nested, *RECORDS[9:12]]
    files = {
        "sub/a b%20+é.warc": FILE_CONTENT,
        "quoting.warc": b"".join(records),
        "zeroed.warc": FILE_CONTENT[:5_000] + bytes(7_000) + FILE_CONTENT[12_000:-7],
        "members.warc.gz": flip_bit(
            b"".join(gzip.compress(rec, mtime=0) for rec in records), 500
        ),
        "junk.warc": b"junk" * 2_000,
        "empty.warc": b"",
    }
    expected = [
        ("x", name, *segment)
        for name, content in files.items()
        for segment in iter_segments(io.BytesIO(content), name.endswith(".gz"))
    ]
    records_df = scan_records(spark, write_replicas(tmp_path, x=files), split_bytes)
    assert sorted(map(tuple, records_df.collect())) == sorted(expected)


def test_written_archives_are_deterministic_and_contain_every_page(spark, tmp_path):
    rows = [
        (1, "https://example.org/a b\r\n", "é" * 99_999),
        (2, None, None),
        (None, "x:y", ""),
    ]
    pages = spark.createDataFrame(
        rows + rows[:1], "page_id bigint, url string, html string"
    )
    replicas = {name: str(tmp_path / name) for name in ("one", "two é")}
    for replica_dir, source_df in zip(replicas.values(), (pages, pages.repartition(3))):
        write_archives(
            add_conflicting_columns(source_df, "archive"),
            replica_dir,
            2,
            datetime(2025, 1, 1),
        )
    assert set(values(audit_replicas(spark, replicas), "finding")) == {"sound"}
    records_df = scan_records(spark, replicas).where("replica = 'one' AND intact")
    escaped = "https://example.org/a%20b%0D%0A"
    assert values(records_df, "target_uri") == ["about:blank", escaped, escaped, "x:y"]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "one").iterdir()
    )
    assert decompressed.count(rows[0][2].encode()) == 2
    with pytest.raises(FileExistsError):
        write_archives(pages, replicas["one"], 2, datetime(2025, 1, 1))


def test_merkle_comparison_returns_only_the_corrupted_range(spark, tmp_path):
    corrupted = {
        "a.warc": flip_bit(FILE_CONTENT, OFFSETS[31] - 10),
        "b.warc": FILE_CONTENT,
    }
    replicas = write_replicas(
        tmp_path, x=dict.fromkeys(corrupted, FILE_CONTENT), y=corrupted
    )
    levels = build_merkle_trees(scan_records(spark, replicas), SHAPE)
    assert find_mismatched_ranges(levels, 2, SHAPE).collect() == [
        ("a.warc", OFFSETS[30] // 1_000)
    ]


def test_audit_locates_each_type_of_corruption(spark, tmp_path, as_on_a_cluster):
    forged = record(5, generate_text(5, 40).upper().encode())
    corrupted = {
        "sub/sound.warc": FILE_CONTENT,
        "rotten.warc": flip_bit(FILE_CONTENT, OFFSETS[31] - 10),
        "cut.warc": FILE_CONTENT[:-7],
        "forged.warc": FILE_CONTENT.replace(RECORDS[5], forged),
        "shifted.warc": FILE_CONTENT.replace(RECORDS[58], b""),
    }
    intact = dict.fromkeys(corrupted, FILE_CONTENT) | {"lost.warc": RECORDS[0]}
    common = {"junk.warc.gz": b"no archive at all"}
    replicas = write_replicas(
        tmp_path, x=intact | common, y=intact | common, z=corrupted | common
    )
    report = audit_replicas(spark, replicas, SHAPE).collect()
    assert sorted(
        (*row[:2], *row[3:5]) for row in report if row.finding != "sound"
    ) == [
        ("cut.warc", "z", "damaged", OFFSETS[59]),
        ("cut.warc", "z", "missing", OFFSETS[59]),
        ("forged.warc", "z", "altered", OFFSETS[5]),
        *(("junk.warc.gz", replica, "damaged", 0) for replica in "xyz"),
        ("lost.warc", "z", "missing", 0),
        ("rotten.warc", "z", "damaged", OFFSETS[30]),
        ("rotten.warc", "z", "missing", OFFSETS[30]),
        ("shifted.warc", "z", "missing", OFFSETS[58]),
        ("shifted.warc", "z", "moved", OFFSETS[58]),
    ]
    assert len({row.root for row in report if row.archive == "sub/sound.warc"}) == 1


def test_empty_replicas_produce_empty_report(spark, tmp_path):
    assert audit_replicas(spark, write_replicas(tmp_path, x={}, y={})).collect() == []
