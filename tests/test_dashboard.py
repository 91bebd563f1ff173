from datetime import date
from decimal import Decimal

import pytest

from duebook.functions.bands import Band
from duebook.model import PAYMENTS
from duebook.plans.dashboard import debtors, estimates, panels, report
from duebook.plans.dashboard.refresh import STORED_REPORT, refresh_report
from duebook.sources.store import Store
from duebook.sources.tables import read_dataset
from tests import golden
from tests.support import (
    make_dataframe,
    make_feed_batch,
    payment,
    query_duckdb,
    records,
    values,
)

FACTS_SQL = """
    SELECT *, date_trunc('month', payment_date)::DATE AS period,
        payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments JOIN loans USING (client_id, loan_name) JOIN borrowers USING (client_id)
"""


def assert_close_estimates(pairs):
    assert pairs
    for estimate, exact in pairs:
        assert abs(estimate - exact) <= (max(0.03 * exact, 2) if exact else 0)


def test_report_matches_golden_rows_in_order(spark, golden_dir):
    report_df = report.overdue_by_month_and_amount(spark, golden_dir)
    assert [tuple(row) for row in report_df.collect()] == golden.EXPECTED_REPORT
    assert (
        spark.sql(f"SELECT * FROM {report.REPORT_VIEW}").collect()
        == report_df.collect()
    )


def test_report_accepts_custom_buckets(spark, golden_dir):
    runs_df = report.book_runs(read_dataset(spark, golden_dir))
    report_df = report.overdue_report(runs_df, [Band("any", None, None)])
    assert values(report_df, "month", "total_loans", "total_overdue_loans") == [
        (1, 1, 0),
        (2, 3, 2),
        (3, 5, 3),
    ]


def test_trend_divides_summed_counts_instead_of_averaging_buckets(spark, golden_dir):
    trend_df = panels.overdue_trend(
        spark, golden_dir, buckets=["До 50 000", "До 100 000"]
    )
    assert values(trend_df, "period", "pct_overdue_loans", "month_change") == [
        (date(2024, 1, 1), Decimal("0.00"), None),
        (date(2024, 2, 1), Decimal("66.67"), Decimal("66.67")),
        (date(2024, 3, 1), Decimal("66.67"), Decimal("0.00")),
    ]


def test_trend_rejects_unknown_bucket(spark, golden_dir):
    with pytest.raises(ValueError, match="unknown amount bucket"):
        panels.overdue_trend(spark, golden_dir, buckets=["small"])


def test_kpis_count_distinct_loans_across_months(spark, golden_dir):
    date_range = {"first_day": date(2024, 1, 31), "last_day": date(2024, 3, 31)}
    kpis_df = panels.period_kpis(spark, golden_dir, **date_range, buckets=["До 50 000"])
    assert tuple(kpis_df.first()) == (1, 1, Decimal("100.00"), 49_999, 33_331, 1)


def test_refresh_rewrites_only_affected_months_and_is_idempotent(
    spark, golden_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    dataset = read_dataset(spark, golden_dir)
    second_feb_payment = payment(1, "BBB-00002", 3, "2024-02-20", "2024-02-21", 25_000)
    resent_payment = golden.PAYMENTS[0] | {"paid_fact_amount": 1}
    feed_df = make_dataframe(
        spark,
        make_feed_batch(1, second_feb_payment, resent_payment),
        PAYMENTS.feed_columns,
    )

    refreshed = records(
        refresh_report(store, dataset, feed_df).where("added_payments > 0")
    )
    assert [tuple(row.values()) for row in refreshed] == [
        (date(2024, 2, 1), "До 100 000", 2, 2, 25_000, 1)
    ]
    assert set(values(store.read_loads(STORED_REPORT, [1]), "period")) == {
        date(2024, 2, 1)
    }

    assert (
        records(refresh_report(store, dataset, feed_df).where("added_payments > 0"))
        == refreshed
    )
    assert store.read_loads(STORED_REPORT, [2]).isEmpty()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_report_is_within_tolerance_of_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_duckdb(
        data_dir,
        f"""
        SELECT count(*) AS payments, count(DISTINCT (client_id, loan_name)) AS approx_loans,
            count(DISTINCT (client_id, loan_name)) FILTER (status) AS approx_overdue_loans,
            count(DISTINCT client_id) AS approx_clients
        FROM ({FACTS_SQL})
        GROUP BY period, loan_amount >= 500000, loan_amount >= 100000, loan_amount < 50000
        ORDER BY period, loan_amount >= 500000, loan_amount >= 100000, loan_amount < 50000
        """,
    )
    estimated = records(
        estimates.approx_overdue_report(spark, data_dir).orderBy(*report.REPORT_KEY)
    )
    assert [row["payment_count"] for row in estimated] == [
        row.pop("payments") for row in exact
    ]
    assert_close_estimates(
        [
            (actual[name], row[name])
            for actual, row in zip(estimated, exact)
            for name in row
        ]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_estimates_month_ranges_from_stored_sketches(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    exact = query_duckdb(
        data_dir,
        f"""
        WITH facts AS ({FACTS_SQL})
        SELECT ends.period, count(*) AS payment_count, count(DISTINCT client_id) AS approx_clients,
            count(DISTINCT client_id) FILTER (status) AS approx_debtors
        FROM (SELECT DISTINCT period FROM facts) ends
        JOIN facts ON facts.period BETWEEN ends.period - INTERVAL 11 MONTH AND ends.period
        GROUP BY 1 ORDER BY 1
        """,
    )
    trailing_df = estimates.approx_debtors_any_period(
        spark, data_dir, output=str(tmp_path)
    )
    estimated = records(trailing_df.orderBy("period"))
    for name in ("period", "payment_count"):
        assert [row[name] for row in estimated] == [row[name] for row in exact]
    for name in ("approx_clients", "approx_debtors"):
        assert_close_estimates(
            [(actual[name], row[name]) for actual, row in zip(estimated, exact)]
        )

    sketches_df = spark.read.parquet(f"{tmp_path}/monthly_sketches")
    annual = estimates.estimate_range(
        sketches_df, date(2023, 1, 15), date(2023, 12, 15)
    ).first()
    december = next(row for row in exact if row["period"] == date(2023, 12, 1))
    assert_close_estimates(
        [(value, december[name]) for name, value in annual.asDict().items()]
    )


def test_debtor_summary_filters_by_amount_bucket(spark, golden_dir):
    debtors_df = debtors.debtor_summary(
        spark, golden_dir, buckets=["До 100 000", "От 500 000"]
    )
    assert values(debtors_df, "client_id", "overdue_count") == [(2, 2)]
