"""Dashboard panels built solely from the stored mart, using attributes captured at load time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bands import in_buckets, text_or_unknown
from duebook.functions.dates import in_date_range
from duebook.functions.measures import total, totals
from duebook.model import CLIENT_KEY, LOAN_KEY
from duebook.operators.portfolio import mart_loan_totals
from duebook.plans.dashboard.debtors import PROFILE_DIMENSIONS
from duebook.plans.warehouse.layers import MART, Warehouse
from duebook.plans.warehouse.tolerant_load import load_feeds
from duebook.sources.folders import new_scratch_path
from duebook.sources.tables import read_feeds

_PANEL_KEY = ["year", "panel", "label"]
_PAYMENT_SUMS = ["overdue_count", "overdue_paid", "shortfall"]


def build_dashboard_panels(
    mart: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    buckets: Sequence[str] | None = None,
) -> DataFrame:
    """Build each year's KPI cards, debtor list and debtor profile in a single scan of the mart.

    ``panel`` is ``cards``, ``debtor`` or a client attribute, and ``label`` is ``all``, the client
    ID or the attribute value, respectively. A client who moved is counted in both regions, with
    each payment attributed to the region at load time. Loan and client counts are distinct within
    each row. Rows with no overdue payments are kept only for the ``cards`` panel.
    """
    filtered = mart.where(
        in_date_range("payment_date", first_day, last_day) & in_buckets(buckets)
    )
    with_year = filtered.withColumn("year", F.year("payment_date"))
    labels = {"cards": F.lit("all"), "debtor": text_or_unknown("client_id")}
    labels |= {name: text_or_unknown(name) for name in PROFILE_DIMENSIONS}
    has_overdue = F.col("overdue_count") > 0
    return (
        mart_loan_totals(with_year, ["year", *PROFILE_DIMENSIONS])
        .withColumns(labels)
        .unpivot(
            ["year", *LOAN_KEY, "loan_amount", *_PAYMENT_SUMS],
            list(labels),
            "panel",
            "label",
        )
        .groupBy(*_PANEL_KEY, *LOAN_KEY, "loan_amount")
        .agg(*totals(*_PAYMENT_SUMS))
        .groupBy(*_PANEL_KEY, *CLIENT_KEY)
        .agg(
            F.count("*").alias("total_loans"),
            F.count_if(has_overdue).alias("overdue_loans"),
            total("loan_amount").alias("principal"),
            *totals(*_PAYMENT_SUMS),
        )
        .groupBy(*_PANEL_KEY)
        .agg(
            *totals("total_loans", "overdue_loans"),
            F.count_if(has_overdue).alias("debtor_count"),
            *totals("principal", *_PAYMENT_SUMS),
        )
        .where(has_overdue | (F.col("panel") == "cards"))
    )


def dashboard_from_mart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the feeds and build the KPI cards, debtor list and debtor profile from the mart."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    load_feeds(warehouse, read_feeds(spark, data_dir))
    return build_dashboard_panels(warehouse.read(MART))
