import json
import math

import pytest

from duebook.model import ENTITIES, PAYMENTS
from duebook.plans.exports import extracts
from duebook.plans.warehouse.staged_migration import split_load_report
from duebook.sources.json_files import read_json_book
from duebook.sources.tables import read_dataset
from tests import golden
from tests.support import (
    assert_records_equal,
    client,
    read_gzipped_lines,
    query_duckdb,
    records,
    values,
    write_json_array,
    write_tables,
)


@pytest.fixture
def raw_dir(tmp_path):
    for entity, rows in zip(ENTITIES, (golden.CLIENTS, golden.LOANS, golden.PAYMENTS)):
        write_json_array(tmp_path / "raw" / f"{entity.name}.json", rows)
    return tmp_path / "raw"


def read_part_lines(folder):
    return [
        line
        for file in folder.glob("part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def count_rows_per_part(folder, entity, num_parts):
    return [
        len(read_part_lines(folder / f"part_{n}" / f"{entity}_{n}.json"))
        for n in range(1, num_parts + 1)
    ]


def test_migration_loads_compressed_parts(spark, golden_dir, tmp_path):
    assert not split_load_report(
        spark, golden_dir, parts=1, output=str(tmp_path)
    ).isEmpty()
    lines_per_file = read_gzipped_lines(tmp_path / "parts/part_1/payments_1.json")
    mart_df = spark.read.parquet(str(tmp_path / "warehouse/mart/data_mart"))
    assert sum(map(len, lines_per_file)) == mart_df.count() == len(golden.PAYMENTS)


def test_invalid_value_fails_read_instead_of_becoming_null(spark, raw_dir):
    write_json_array(raw_dir / "clients.json", [client(1, count_of_children=2.5)])
    with pytest.raises(Exception, match=r"bad record in .*clients\.json.*2\.5"):
        read_json_book(spark, str(raw_dir)).clients.select("client_id").collect()


@pytest.mark.parametrize("max_top_k", [extracts.MAX_TOP_K, 1])
def test_extract_includes_payments_and_clients_of_selected_loans(
    spark, golden_dir, tmp_path, monkeypatch, max_top_k
):
    monkeypatch.setattr(extracts, "MAX_TOP_K", max_top_k)
    extract_df = extracts.earliest_loans_extract(
        spark, golden_dir, count=3, output=str(tmp_path)
    )
    assert values(extract_df, "position", "client_id", "extract_clients") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 2, 2),
    ]
    assert [df.count() for df in read_dataset(spark, str(tmp_path)).frames()] == [
        2,
        3,
        7,
    ]


@pytest.mark.parametrize(
    ("tables", "share"), [("medium_dir", 0.1), ("awkward_dir", 0.5)]
)
def test_sample_includes_all_records_of_sampled_clients(spark, request, tables, share):
    data_dir = request.getfixturevalue(tables)
    all_clients = query_duckdb(
        data_dir,
        """
        SELECT client_id, count(DISTINCT loan_name) AS loan_count,
            count(payment_number) AS payment_count,
            coalesce(sum(paid_fact_amount), 0) AS paid_total
        FROM borrowers LEFT JOIN loans USING (client_id)
        LEFT JOIN payments USING (client_id, loan_name)
        GROUP BY client_id
        """,
    )
    sample = records(extracts.sample_portfolio(spark, data_dir, share=share))
    sampled_ids = {row["client_id"] for row in sample}
    stddev = math.sqrt(len(all_clients) * share * (1 - share))
    assert abs(len(sampled_ids) - share * len(all_clients)) <= 4 * stddev
    assert_records_equal(
        sample, [row for row in all_clients if row["client_id"] in sampled_ids]
    )


def test_sample_is_determined_by_seed(spark, small_dir):
    dataset = read_dataset(spark, small_dir)
    first_ids, same_seed_ids, other_seed_ids = (
        values(extracts.sample_clients(dataset, 0.3, seed).clients, "client_id")
        for seed in (1, 1, 2)
    )
    assert first_ids == same_seed_ids != other_seed_ids


@pytest.mark.parametrize(
    "job", [extracts.sample_portfolio, extracts.earliest_loans_extract]
)
def test_extract_does_not_overwrite_source_dataset(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, borrowers=golden.CLIENTS, loans=golden.LOANS)
    with pytest.raises(FileExistsError, match="never replaced"):
        job(spark, data_dir, output=data_dir)
    assert read_dataset(spark, data_dir).loans.count() == len(golden.LOANS)
