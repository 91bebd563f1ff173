"""Detect identity conflicts: one person with multiple ids, or one id with multiple passports.

Clients are keyed by passport in staging and by id in core, so a new id for an existing passport
duplicates that person in core and orphans their earlier loans in staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.measures import total, totals
from duebook.functions.validity import all_not_null
from duebook.model import CLIENT_KEY, CLIENTS, PASSPORT_KEY
from duebook.operators.components import component_roots
from duebook.operators.skew import join_skewed
from duebook.plans.quality.constraints import get_first_batch_per_key
from duebook.sources.folders import materialize
from duebook.sources.tables import read_exported, read_feed, read_feeds

_IDENTITY = ["client_id", "passport"]


def _get_previous_values(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """For each key and batch, return ``value_col`` from the key's last row in any earlier batch."""
    per_batch = df.groupBy(key_col, "batch_no").agg(
        F.max_by(value_col, "row_id").alias("last")
    )
    previous_value = (
        F.lag("last")
        .over(Window.partitionBy(key_col).orderBy("batch_no"))
        .alias(f"old_{value_col}")
    )
    return per_batch.select(key_col, "batch_no", previous_value).where(
        F.isnotnull(f"old_{value_col}")
    )


def find_identity_changes(clients: DataFrame, loans: DataFrame) -> DataFrame:
    """Find client rows where a passport's id or an id's passport changed since its last batch."""
    identities = clients.where(all_not_null(_IDENTITY)).select(
        "row_id", "batch_no", *_IDENTITY
    )
    first_loan_batches = get_first_batch_per_key(loans, CLIENT_KEY, "first_loan").toDF(
        "old_client_id", "first_loan"
    )

    def find_changes(key_col: str, value_col: str) -> DataFrame:
        previous_values = _get_previous_values(identities, key_col, value_col)
        joined = join_skewed(
            identities, previous_values, [key_col, "batch_no"], spread_by=["row_id"]
        )
        return joined.where(F.col(f"old_{value_col}") != F.col(value_col))

    new_ids = find_changes("passport", "client_id")
    new_passports = find_changes("client_id", "passport")
    conflicts = materialize(
        new_ids.join(new_passports, identities.columns, "full"), "identity-changes"
    )
    has_orphaned_loans = F.coalesce(
        F.col("first_loan") < F.col("batch_no"), F.lit(False)
    )
    with_loans = join_skewed(
        conflicts, first_loan_batches, ["old_client_id"], "left", spread_by=["row_id"]
    )
    return with_loans.select(
        *identities.columns,
        "old_client_id",
        "old_passport",
        has_orphaned_loans.alias("strands_loans"),
    )


def identity_groups(identities: DataFrame) -> DataFrame:
    """Group client ids into connected components, linked transitively by shared passports.

    Ids sharing a passport are linked to their minimum id rather than pairwise, so n ids produce
    n - 1 edges. Nearly all ids have no edges and skip the connected components iteration.
    """
    pairs = identities.select(*_IDENTITY).where(all_not_null(_IDENTITY))
    pairs = materialize(pairs.distinct(), "identities")
    passport_stats = pairs.groupBy(*PASSPORT_KEY).agg(
        F.min("client_id").alias("lowest_id"), F.count("*").alias("ids")
    )
    edges = join_skewed(
        pairs,
        passport_stats.where(F.col("ids") > 1),
        PASSPORT_KEY,
        spread_by=CLIENT_KEY,
    )
    roots = component_roots(edges.select("client_id", "lowest_id")).toDF(
        "client_id", "root"
    )

    # Attribute each passport to its minimum id so that summing per group does not double count.
    passport_counts = passport_stats.select(
        F.col("lowest_id").alias("client_id"), F.lit(1).alias("passports")
    )
    members = (
        passport_counts.unionByName(pairs.select(*CLIENT_KEY), allowMissingColumns=True)
        .groupBy(*CLIENT_KEY)
        .agg(*totals("passports"))
        .join(roots, CLIENT_KEY, "left")
        .select(
            "client_id", F.coalesce("root", "client_id").alias("group_id"), "passports"
        )
    )
    members = materialize(members, "identity-groups")
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_ids"), total("passports").alias("group_passports")
    )
    with_group_sizes = join_skewed(
        members, group_sizes, ["group_id"], spread_by=CLIENT_KEY
    )
    return with_group_sizes.select("client_id", *group_sizes.columns)


def passport_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client rows with a new id for a known passport, or a new passport for a known id."""
    feeds = read_feeds(spark, data_dir)
    return find_identity_changes(feeds.clients, feeds.loans)


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client ids from the export and the feed by shared passports."""
    exported = read_exported(spark, data_dir, CLIENTS).select(*_IDENTITY)
    return identity_groups(
        exported.union(read_feed(spark, data_dir, CLIENTS).select(*_IDENTITY))
    )
