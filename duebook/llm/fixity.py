"""Fixity audits of replicated WARC files using Merkle trees.

One tree is built per file replica: records are hashed by the byte range in which they start, and
ranges are hashed in order into progressively wider ones. Matching roots verify the whole file.
Otherwise, only mismatched branches are traversed and only their records are compared. Trees are
small enough to store and transfer between sites, so a replica can also be checked against its own
earlier snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.warc import scan_records
from duebook.sources.folders import materialize

_NODE_KEY = ["archive", "node"]
_LOCATION_COLUMNS = ["offset", "length", "record_id", "target_uri"]


@dataclass(frozen=True)
class MerkleTreeShape:
    """Merkle tree dimensions.

    The default four levels with a fanout of 64 cover 16 GiB. Larger files add children to the root.
    """

    range_bytes: int = 1 << 16
    fanout: int = 64
    levels: int = 4

    def parent(self, level: int) -> Column:
        """Return the parent at ``level`` of each child ``node``. A record's node is its offset."""
        if level == self.levels - 1:
            return F.lit(0).cast("bigint")
        return F.expr(f"node DIV {self.fanout if level else self.range_bytes}")


def build_merkle_trees(
    records: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> list[DataFrame]:
    """Build one DataFrame per tree level, from the leaf ranges up to the roots.

    The columns are ``replica``, ``archive``, ``node`` and ``digest``. Each aggregation group holds
    only the records of one range or the children of one node, regardless of file size. Duplicate
    rows count once.
    """
    levels = []
    current_nodes = records.withColumn("node", F.col("offset"))
    for level in range(shape.levels):
        children = F.to_json(F.sort_array(F.collect_set(F.struct("node", "digest"))))
        parents = current_nodes.groupBy(
            "replica", "archive", shape.parent(level).alias("parent")
        ).agg(
            F.unhex(F.sha2(F.concat(F.lit(f"{level}:"), children), 256)).alias("digest")
        )
        current_nodes = materialize(
            parents.withColumnRenamed("parent", "node"), "merkle-level"
        )
        levels.append(current_nodes)
    return levels


def find_mismatched_ranges(
    levels: Sequence[DataFrame],
    n_replicas: int,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return ``archive`` and ``node`` for leaf ranges that differ or are missing in any replica."""
    is_mismatch = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    mismatches = None
    for level in reversed(range(shape.levels)):
        nodes = levels[level]
        if mismatches is not None:
            nodes = _filter_by_parent(nodes, mismatches, shape.parent(level + 1))
        compared = nodes.groupBy(*_NODE_KEY).agg(is_mismatch.alias("differs"))
        mismatches = compared.where("differs").select(*_NODE_KEY)
    return mismatches


def audit_records(
    records: DataFrame,
    replicas: Sequence[str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Audit the stored output of one or more runs of :func:`~duebook.llm.warc.scan_records`.

    Returns one row per ``archive``, ``replica`` and ``finding``, with the replica's ``root`` hash
    and the affected ``offset``, ``length``, ``record_id`` and ``target_uri``. The findings are:

    - ``sound``: this copy of the file has no issues, and this is its only row;
    - ``damaged``: the bytes are not a valid record, or fail the record's own checksums;
    - ``missing``: the record is intact in another replica, at the given location, but not here;
    - ``altered``: the record is intact, but its bytes differ from most replicas that have it;
    - ``moved``: the bytes match, but their offset differs from most replicas.

    If there is no majority, every version is reported. A replica that lacks a file has a null root
    and all of the file's records are reported missing. Records without an ID are matched by digest
    alone. Corruption that is identical in all replicas leaves the roots equal but is still
    reported.
    """
    records = records.where(
        F.col("replica").isin(*replicas) & F.col("archive").isNotNull()
    )
    levels = build_merkle_trees(records, shape)
    ranges = find_mismatched_ranges(levels, len(replicas), shape)
    candidates = _filter_by_parent(
        records.withColumn("node", F.col("offset")), ranges, shape.parent(0)
    )

    damaged = records.where("intact IS NOT TRUE").withColumn(
        "finding", F.lit("damaged")
    )
    findings = _find_record_mismatches(candidates.where("intact"), replicas)
    findings = findings.union(damaged.select(findings.columns)).distinct()

    roots = levels[-1].select(
        "archive", "replica", F.lower(F.hex("digest")).alias("root")
    )
    finding = F.coalesce("finding", F.lit("sound")).alias("finding")
    expected_copies = _explode_replicas(roots.select("archive").distinct(), replicas)
    return (
        expected_copies.join(roots, ["archive", "replica"], "left")
        .join(findings, ["archive", "replica"], "left")
        .select("archive", "replica", "root", finding, *_LOCATION_COLUMNS)
    )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Scan the WARC files in each replica's directory once and run :func:`audit_records`."""
    return audit_records(scan_records(spark, replicas), list(replicas), shape)


def _explode_replicas(df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    return df.withColumn("replica", F.explode(F.lit(list(replicas))))


def _filter_by_parent(
    df: DataFrame, parent_nodes: DataFrame, parent: Column
) -> DataFrame:
    parent_keys = parent_nodes.toDF("archive", "parent")
    return df.withColumn("parent", parent).join(
        parent_keys, ["archive", "parent"], "left_semi"
    )


def _find_record_mismatches(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare replicas record by record. Each record's group has at most one row per replica."""
    record_key = F.coalesce("record_id", F.hex("digest")).alias("identity")
    first_occurrence = F.min(F.struct(*_LOCATION_COLUMNS, "digest", "replica"))
    versions = (
        records.select("archive", record_key, "replica", *_LOCATION_COLUMNS, "digest")
        .distinct()
        .groupBy("archive", "identity", "replica")
        .agg(
            first_occurrence.withField(
                "places", F.bit_xor(F.xxhash64("offset", "digest"))
            ).alias("version")
        )
        .groupBy("archive", "identity")
        .agg(F.sort_array(F.collect_list("version")).alias("versions"))
    )
    replica_version = F.get(
        F.filter("versions", lambda version: version.replica == F.col("replica")), 0
    )

    def lacks_majority(field: str) -> Column:
        matching = F.filter(
            "versions", lambda version: version[field] == F.col("own")[field]
        )
        return 2 * F.size(matching) <= F.size("versions")

    finding = (
        F.when(F.col("own").isNull(), "missing")
        .when(lacks_majority("digest"), "altered")
        .when(lacks_majority("places"), "moved")
    )
    reported_version = F.coalesce("own", F.col("versions")[0])
    return (
        _explode_replicas(versions, replicas)
        .withColumn("own", replica_version)
        .select(
            "archive",
            "replica",
            finding.alias("finding"),
            *(reported_version[name].alias(name) for name in _LOCATION_COLUMNS),
        )
        .where("finding IS NOT NULL")
    )
