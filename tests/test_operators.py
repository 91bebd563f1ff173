import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook.model import PAYMENT_KEY, PAYMENTS
from duebook.operators import sizing
from duebook.operators.components import component_roots
from duebook.operators.merge import (
    first_per_key,
    last_per_key,
    new_rows,
    unlisted,
    find_missing_keys_up_to,
    unseen,
)
from duebook.operators.ordering import write_sorted
from duebook.operators.packing import (
    lowest_number_in_mask,
    mask_up_to,
    pack_bitmask,
    unpack_bitmask,
)
from duebook.operators.portfolio import payment_outcomes
from duebook.operators.runs import payment_runs
from duebook.operators.skew import join_skewed, split_by_parent
from duebook.sources.folders import write_table
from duebook.sources.tables import read_dataset
from tests.support import (
    make_dataframe,
    make_feed_batch,
    payment,
    get_physical_plan,
    settings,
    values,
)

FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}

# The smallint min and max, plus values on both sides of the bitmask block boundaries.
EDGE_NUMBERS = [-32_768, -65, -64, -1, 0, 1, 31, 32, 62, 63, 64, 127, 128, 32_767]


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where half have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 700 END AS key"
    return spark.range(6_000).selectExpr("id", key_expr)


@pytest.fixture
def parents(spark):
    return spark.range(500).selectExpr("id AS key", "id * 2 AS value")


def get_max_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, parents, how, as_on_a_cluster):
    salted_df = join_skewed(skewed, parents, ["key"], how, spread_by=["id"])
    unsalted_df = skewed.join(parents, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df, *salted_df.columns) == values(
        unsalted_df, *unsalted_df.columns
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, parents, as_on_a_cluster
):
    with settings(spark, FIXED_PARTITIONS):
        assert get_max_partition_fraction(skewed.join(parents, "key")) > 0.5
        assert (
            get_max_partition_fraction(
                join_skewed(skewed, parents, ["key"], spread_by=["id"])
            )
            < 0.25
        )


def test_hot_key_counts_are_cached_per_table(
    spark, skewed, parents, tmp_path, as_on_a_cluster
):
    def build_join():
        df = spark.read.schema(skewed.schema).parquet(str(tmp_path / "rows"))
        return join_skewed(df, parents, ["key"], spread_by=["id"])

    skewed.write.parquet(str(tmp_path / "rows"))
    build_join()
    for file in (tmp_path / "rows").glob("*.parquet"):
        # Corrupt the file so that recounting the hot keys would fail.
        file.write_bytes(bytes(file.stat().st_size))
    assert "_salt" in get_physical_plan(build_join())


def test_small_parent_table_is_broadcast_without_salting(skewed, parents):
    plan = get_physical_plan(join_skewed(skewed, parents, ["key"], spread_by=["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_skew_join_rejects_full_outer_join(skewed, parents):
    with pytest.raises(ValueError):
        join_skewed(skewed, parents, ["key"], "full", spread_by=["id"])


def test_split_by_parent_separates_matched_and_unmatched_rows(
    skewed, parents, as_on_a_cluster
):
    matched_df, unmatched_df = split_by_parent(
        skewed, parents, ["key"], spread_by=["id"]
    )
    assert values(matched_df, "id") == values(skewed.where("key < 500"), "id")
    assert values(unmatched_df, "id") == values(
        skewed.where("key >= 500 OR key IS NULL"), "id"
    )


def test_deduplication_orders_by_batch_then_row_and_preserves_nulls(spark):
    schema = {"key": "int", "batch_no": "int", "row_id": "bigint", "value": "string"}
    rows = [(1, 1, 9, "b"), (1, 2, 1, "c"), (1, 1, 8, None)]
    feed_df = make_dataframe(spark, [dict(zip(schema, row)) for row in rows], schema)
    assert values(first_per_key(feed_df, ["key"]), "value") == [None]
    assert values(last_per_key(feed_df, ["key"]), "value") == ["c"]


def test_small_increment_prefilters_history_with_broadcast_semi_join(spark):
    increment_df = spark.range(99_998, 100_002)
    history_df = spark.range(100_000).select((F.col("id") + 0).alias("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        new_df = unseen(increment_df, history_df, ["id"])
        assert "LeftSemi, BuildRight" in get_physical_plan(new_df)
        assert values(new_df, "id") == [100_000, 100_001]


def test_write_sorted_orders_globally_and_splits_skewed_value_across_files(
    spark, tmp_path
):
    df = spark.range(4_000).selectExpr(
        "IF(id % 4 = 0, id % 7, 3) AS day", "(id * 7919) % 4000 AS key"
    )
    with settings(spark, FIXED_PARTITIONS):
        positions_df = write_sorted(
            df, ["day", "key"], str(tmp_path / "sorted"), ["key"]
        )
    expected = [key for _, key in values(df, "day", "key")]
    assert values(positions_df, "position", "key") == list(enumerate(expected, start=1))
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(tmp_path.glob("sorted/part-*"))
    ]
    assert sum(keys_per_file, []) == expected
    assert max(map(len, keys_per_file)) < 1_000


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(-50, 150), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(1_100, leaf) for leaf in range(1_000, 1_100)]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    )
    expected = dict.fromkeys(range(-49, 150), -50) | dict.fromkeys(
        range(1_001, 1_101), 1_000
    )
    assert values(component_roots(edges_df), "node", "root") == [
        *expected.items(),
        (2_001, 2_000),
        (2_002, 2_000),
    ]


def make_payments_df(spark, payment_numbers, loan_name="A"):
    return make_dataframe(
        spark,
        [payment(1, loan_name, number) for number in payment_numbers],
        PAYMENTS.columns,
    )


def test_bitmask_pack_unpack_round_trip(spark):
    df = make_payments_df(spark, EDGE_NUMBERS).union(
        make_payments_df(spark, [0, 63], None)
    )
    packed_df = pack_bitmask(df, "payment_number")
    assert packed_df.count() == 8
    assert values(unpack_bitmask(packed_df, "payment_number"), *df.columns) == values(
        df, *df.columns
    )


def test_lowest_number_in_mask_matches_span_lower_bound(spark):
    tagged_df = make_payments_df(spark, EDGE_NUMBERS).withColumn(
        "tag", F.col("payment_number")
    )
    packed_df = pack_bitmask(
        tagged_df.union(tagged_df.withColumn("tag", F.lit(None))), "payment_number"
    )
    assert values(packed_df, lowest_number_in_mask("mask")) == values(
        packed_df, "span.low"
    )


def test_mask_up_to_sets_bits_from_one_to_upper_bound(spark):
    upper_bounds_df = make_payments_df(spark, EDGE_NUMBERS)
    blocks_df = upper_bounds_df.withColumn(
        "block", F.explode(F.lit([-512, -1, 0, 1, 2, 511, 512]))
    )
    masks = values(blocks_df, "payment_number", "block", mask_up_to("payment_number"))
    for upper_bound, block, mask in masks:
        block_numbers = range(block * 64, block * 64 + 64)
        numbers_in_mask = [
            number for number in block_numbers if mask >> number % 64 & 1
        ]
        assert numbers_in_mask == [
            number for number in block_numbers if 1 <= number <= upper_bound
        ]


def test_anti_join_excludes_only_exact_payment_key_matches(spark, as_on_a_cluster):
    incoming_df = make_payments_df(spark, EDGE_NUMBERS).union(
        make_payments_df(spark, [0], "A ")
    )
    existing_df = make_payments_df(spark, EDGE_NUMBERS[::2] * 2)
    expected = [*(("A", number) for number in EDGE_NUMBERS[1::2]), ("A ", 0)]
    assert (
        values(
            unseen(incoming_df, existing_df, PAYMENT_KEY), "loan_name", "payment_number"
        )
        == expected
    )


def test_finds_missing_payment_numbers_across_blocks(spark):
    masks_df = pack_bitmask(
        make_payments_df(spark, EDGE_NUMBERS).select(*PAYMENT_KEY), "payment_number"
    )
    terms = [(1, "A", 130), (1, "B", 64), (1, "C", 0), (1, "D", None)]
    loans_df = spark.createDataFrame(
        terms, "client_id bigint, loan_name string, term int"
    )
    unpaid_df = find_missing_keys_up_to(loans_df, F.col("term"), masks_df)
    assert values(unpaid_df, "loan_name", "payment_number") == [
        *(("A", number) for number in range(1, 131) if number not in EDGE_NUMBERS),
        *(("B", number) for number in range(1, 65)),
    ]


def test_hot_payment_key_is_salted_and_deduplicated(spark, as_on_a_cluster):
    skewed_payments = [
        payment(1, "A", number) for number in [7] * 600 + list(range(300))
    ]
    feed_df = make_dataframe(
        spark, make_feed_batch(1, *skewed_payments), PAYMENTS.feed_columns
    )
    new_df = new_rows(feed_df, make_payments_df(spark, range(8, 300)), PAYMENT_KEY)
    assert "_salt" in get_physical_plan(new_df)
    expected = [*((number, 1_600 + number) for number in range(7)), (7, 1_000)]
    assert values(new_df, "payment_number", "row_id") == expected


def test_payment_outcomes_match_with_and_without_bitmask_packing(spark, awkward_dir):
    dataset = read_dataset(spark, awkward_dir)
    baseline_df = payment_outcomes(dataset.payments, dataset.loans)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_df = payment_outcomes(dataset.payments, dataset.loans)
    assert "bit_or" in get_physical_plan(
        packed_df
    ) and "bit_or" not in get_physical_plan(baseline_df)
    assert dict(packed_df.dtypes) == dict(baseline_df.dtypes)
    assert values(packed_df, *baseline_df.columns) == values(
        baseline_df, *baseline_df.columns
    )


def test_payment_runs_reduce_row_count_on_typical_dataset(spark, medium_dir):
    dataset = read_dataset(spark, medium_dir)
    assert (
        payment_runs(dataset.payments, dataset.loans).count()
        < dataset.payments.count() / 5
    )


@pytest.mark.parametrize(
    ("share", "join"), [(1 << 20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_existing_payments_are_excluded_by_hash_join_when_keys_fit_in_memory(
    spark, tmp_path, monkeypatch, as_on_a_cluster, share, join
):
    monkeypatch.setattr(sizing, "HASHED_BYTES_PER_TASK", share, raising=False)
    payments_df = make_dataframe(
        spark, [payment(1, "A", number) for number in (1, 2, 70)], PAYMENTS.columns
    )
    existing_keys_df = pack_bitmask(
        payments_df.where("payment_number = 2").select(*PAYMENT_KEY), "payment_number"
    )
    new_df = unlisted(
        payments_df, write_table(existing_keys_df, str(tmp_path / "keys"))
    )
    assert join in get_physical_plan(new_df)
    assert values(new_df, "payment_number") == [1, 70]
