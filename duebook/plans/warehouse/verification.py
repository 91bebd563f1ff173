"""Data integrity checks for a stored warehouse.

Parquet does not enforce key constraints, so a missing, duplicated or manually edited file would
otherwise go undetected. Layers are reconciled by checksum to avoid joining their large tables.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.overdue import is_overdue
from duebook.functions.validity import is_well_formed
from duebook.model import CLIENTS, ENTITIES, LOANS, PAYMENTS, Entity
from duebook.operators.merge import union_all
from duebook.plans.warehouse.layers import CORE, MART, STAGING, Warehouse
from duebook.sources.store import Table

Check = tuple[Table, str, DataFrame]


def _find_missing_parents(
    warehouse: Warehouse, child: Table, parent: Entity
) -> DataFrame:
    foreign_keys = warehouse.read(child).select(*parent.key).distinct()
    return foreign_keys.join(warehouse.read(CORE[parent]), parent.key, "left_anti")


def _find_mismatched_loads(
    warehouse: Warehouse, target: Table, source: Table
) -> DataFrame:
    """Return the loads whose checksums over the common columns differ between the two tables."""
    common_columns = (name for name in target.columns if name in source.columns)
    row_hash = F.xxhash64(*common_columns).cast("decimal(28, 0)")
    target_hashes = warehouse.read_loads(target).select(
        "load_no", row_hash.alias("digest")
    )
    negated_source_hashes = warehouse.read_loads(source).select("load_no", -row_hash)
    checksum_diffs = (
        target_hashes.union(negated_source_hashes)
        .groupBy("load_no")
        .agg(F.sum("digest").alias("balance"))
    )
    return checksum_diffs.where(F.col("balance") != 0)


def _build_checks(warehouse: Warehouse) -> Iterator[Check]:
    for entity in ENTITIES:
        df = warehouse.read(CORE[entity])
        yield CORE[entity], "malformed rows", df.where(~is_well_formed(entity))
        yield CORE[entity], "repeated keys", df.groupBy(*entity.key).count().where(
            "count > 1"
        )

    parents = {STAGING[CLIENTS]: CLIENTS, CORE[LOANS]: CLIENTS, CORE[PAYMENTS]: LOANS}
    for child, parent in parents.items():
        yield child, f"{parent.name} missing in core", _find_missing_parents(
            warehouse, child, parent
        )

    sources = {
        CORE[LOANS]: STAGING[LOANS],
        CORE[PAYMENTS]: STAGING[PAYMENTS],
        MART: CORE[PAYMENTS],
    }
    for target, source in sources.items():
        yield target, f"loads unlike {source.name}", _find_mismatched_loads(
            warehouse, target, source
        )

    status_mismatches = warehouse.read(MART).where(
        ~F.col("status").eqNullSafe(is_overdue())
    )
    yield MART, "rows with a wrong status", status_mismatches


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and check, with its violation count in ``cases`` (0 on a pass)."""
    return union_all(
        violations.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(check_name).alias("fault"),
            F.count("*").alias("cases"),
        )
        for table, check_name, violations in _build_checks(warehouse)
    )
