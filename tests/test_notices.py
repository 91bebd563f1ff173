import random
from datetime import date, timedelta

import pytest

from duebook.functions.measures import totals
from duebook.plans.notices.outbox import daily_notification_run
from duebook.plans.notices.policy import (
    CHANNELS,
    action_rates,
    notification_policy,
    notification_policy_backtest,
)
from duebook.plans.notices.reminders import upcoming_reminders
from duebook.plans.notices.trial import notice_trial_effects
from duebook.sources.tables import read_dataset
from tests import awkward
from tests.support import (
    at,
    client,
    loan,
    payment,
    query_duckdb,
    records,
    values,
    write_tables,
)

DUE_DATE = at("2024-01-10")
YOUNG, OLD = date(2003, 1, 1), date(1960, 1, 1)
NEW_YOUNG, NEW_OLD, OLD_WITHOUT_PHONE, YOUNG_WITHOUT_APP = range(9_000, 9_004)


def test_payment_is_queued_once_on_next_daily_run(spark, golden_dir, tmp_path):
    def run_job(*days):
        messages_df = daily_notification_run(
            spark, golden_dir, days=days, output=str(tmp_path)
        )
        return values(messages_df, "run_day", "client_id", "payment_count")

    march, april = date(2024, 3, 1), date(2024, 4, 30)
    assert run_job(march) == run_job(march) == [(march, 1, 1), (march, 2, 1)]
    assert run_job(april)[2:] == [(april, 1, 1), (april, 2, 1), (april, 3, 2)]


def notice(notice_id, client_id, channel, delay_days, outcome="delivered"):
    sent_at = DUE_DATE + timedelta(days=delay_days, hours=12)
    return {
        "notice_id": notice_id,
        "client_id": client_id,
        "loan_name": "A",
        "payment_number": 1,
        "channel": channel,
        "outcome": outcome,
        "sent_at": sent_at,
        "logged_at": sent_at,
    }


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    """Return recommendations by client ID from a policy trained on synthetic history.

    Young clients respond best to an early push notification, older clients to a later SMS.
    """
    rng = random.Random(4)
    clients = [
        client(NEW_YOUNG, birth_date=YOUNG),
        client(NEW_OLD, birth_date=OLD),
        client(OLD_WITHOUT_PHONE, birth_date=OLD, phone=" "),
        client(YOUNG_WITHOUT_APP, birth_date=YOUNG),
    ]
    payments = [payment(row["client_id"], "A", 1, paid="2024-03-01") for row in clients]
    notices = [notice(-i, YOUNG_WITHOUT_APP, "push", 1, "failed") for i in range(1, 40)]
    for i in range(4_000):
        birth_date = rng.choice([YOUNG, OLD])
        channel = rng.choice(CHANNELS)
        delay_days = rng.choice([1, 2, 5])
        is_effective = (birth_date, channel, delay_days) in [
            (YOUNG, "push", 1),
            (OLD, "sms", 5),
        ]
        responds = rng.random() < (0.7 if is_effective else 0.25)
        clients.append(client(i, birth_date=birth_date))
        payments.append(
            payment(i, "A", 1, paid="2024-01-20" if responds else "2024-03-01")
        )
        notices += [notice(i, i, channel, delay_days)] * rng.choice([1, 2])
    loans = [loan(row["client_id"], "A") for row in clients]
    tmp_dir = tmp_path_factory.mktemp("policy")
    data_dir = write_tables(
        tmp_dir, borrowers=clients, loans=loans, payments=payments, notices=notices
    )
    return {
        row.client_id: row for row in notification_policy(spark, data_dir).collect()
    }


def test_policy_falls_back_to_age_group_for_debtors_without_history(learned):
    assert (learned[NEW_YOUNG].channel, learned[NEW_YOUNG].delay_days) == ("push", 1)
    assert (learned[NEW_OLD].channel, learned[NEW_OLD].delay_days) == ("sms", 4)


def test_policy_avoids_undeliverable_channels(learned):
    assert learned[OLD_WITHOUT_PHONE].channel != "sms"
    assert learned[YOUNG_WITHOUT_APP].channel != "push"


def test_policy_deduplicates_notice_log(learned):
    assert max(row.earlier_notices for row in learned.values()) == 1


def test_ineffective_notices_are_counted_and_show_no_uplift(spark, tmp_path):
    """Payment dates in this synthetic history are sampled independently of the notices."""
    rng = random.Random(6)
    payments = []
    notices = []
    expected_notified = 0
    for client_id in range(30_000):
        days_late = rng.randint(1, 28)
        delay_days = rng.choice([None, -2, 1, 3, 7, 10, 20])
        payments.append(
            payment(
                client_id, "A", 1, paid=(DUE_DATE + timedelta(days_late)).isoformat()
            )
        )
        if delay_days is not None:
            notices.append(notice(client_id, client_id, "sms", delay_days))
            expected_notified += delay_days <= days_late
    clients = [
        client(client_id, birth_date=YOUNG) for client_id in range(len(payments))
    ]
    loans = [loan(client_id, "A", term=1) for client_id in range(len(payments))]
    data_dir = write_tables(
        tmp_path, borrowers=clients, loans=loans, payments=payments, notices=notices
    )
    notices_df = spark.read.parquet(f"{data_dir}/notices.parquet")
    rates_df = action_rates(read_dataset(spark, data_dir), notices_df, date(2025, 1, 1))
    rates_by_delay = {row.delay_days: row for row in rates_df.collect() if row.notified}
    assert sum(row.notified for row in rates_by_delay.values()) == expected_notified
    assert rates_by_delay[1].response_rate > rates_by_delay[4].response_rate + 0.1
    assert all(abs(row.gain) < 0.025 for row in rates_by_delay.values())


def test_reminders_use_per_loan_payment_interval(spark, tmp_path):
    def make_late_payments(loan_name, *due_days):
        return [
            payment(1, loan_name, n, day, f"{day}T12:00")
            for n, day in enumerate(due_days, start=1)
        ]

    data_dir = write_tables(
        tmp_path,
        borrowers=[client(1)],
        loans=[
            loan(1, "FORTNIGHTLY", start="2025-05-09", term=12, end="2025-10-31"),
            loan(1, "MONTHLY", start="2025-03-31", term=6, end="2025-08-31"),
            loan(1, "NEW", start="2025-06-27", term=2, end="2025-07-11"),
        ],
        payments=[
            *make_late_payments(
                "FORTNIGHTLY", "2025-05-09", "2025-05-30", "2025-06-06", "2025-06-20"
            ),
            *make_late_payments("MONTHLY", "2025-03-31", "2025-04-28", "2025-05-31"),
            *make_late_payments("NEW", "2025-06-27"),
        ],
    )
    reminders_df = upcoming_reminders(spark, data_dir, days=31)
    assert values(reminders_df, "loan_name", "payment_number", "due_day") == [
        ("FORTNIGHTLY", 5, date(2025, 7, 4)),
        ("FORTNIGHTLY", 6, date(2025, 7, 18)),
        ("MONTHLY", 5, date(2025, 7, 31)),
        ("NEW", 2, date(2025, 7, 11)),
    ]


def test_trial_compares_assigned_treatment_arm_with_control(spark, tmp_path):
    due_day = date(2026, 1, 1)
    outcomes = [
        ("none", 14),
        ("none", 15),
        *(("sms", days_late) for days_late in (2, 9, 14, 40, 0)),
    ]
    cases = [
        {"case_id": case_id, "client_id": 1, "due_day": due_day, "delay_days": 3}
        | {"channel": channel, "paid_day": due_day + timedelta(days_late)}
        for case_id, (channel, days_late) in enumerate(outcomes)
    ]
    effects_df = notice_trial_effects(
        spark, write_tables(tmp_path, notice_trial=cases * 2)
    )
    assert values(
        effects_df, "channel", "delay_days", "case_count", "gain", "std_error"
    ) == [
        ("none", 0, 2, None, None),
        ("sms", 3, 4, 0.25, pytest.approx((0.25 / 2 + 0.1875 / 4) ** 0.5)),
    ]


def test_every_debtor_gets_one_recommendation(
    spark, awkward_dir, golden_dir, as_on_a_cluster
):
    for data_dir in (awkward_dir, golden_dir):
        debtors = query_duckdb(
            data_dir,
            """
            SELECT DISTINCT client_id
            FROM payments JOIN loans USING (client_id, loan_name) JOIN borrowers USING (client_id)
            WHERE payment_fact_date > payment_date OR paid_fact_amount < paid_amount ORDER BY 1
            """,
        )
        policy_df = notification_policy(spark, data_dir).where(
            "success_rate BETWEEN 0 AND 1"
        )
        assert values(policy_df, "client_id") == [row["client_id"] for row in debtors]


def test_backtest_excludes_holdout_notices_from_training(spark, tmp_path):
    """Only an early push is effective in the training period, and only a late SMS in the holdout."""
    actions = [
        (channel, delay_days) for channel in CHANNELS for delay_days in (1, 5)
    ] * 50
    holdout_due_date = DUE_DATE + timedelta(days=182)
    payments, notices = [], []
    for i, (channel, delay_days) in enumerate(actions):
        train_row = notice(i, i, channel, delay_days)
        sent_at = holdout_due_date + timedelta(days=delay_days)
        holdout_row = train_row | {
            "notice_id": -i - 1,
            "payment_number": 7,
            "sent_at": sent_at,
        }
        notices += [
            train_row,
            holdout_row,
            holdout_row,
            holdout_row | {"notice_id": 999 + i, "outcome": None},
        ]
        paid_date = (
            "2024-01-20" if (channel, delay_days) == ("push", 1) else "2024-03-01"
        )
        payments.append(payment(i, "A", 1, paid=paid_date))
        if (channel, delay_days) == ("sms", 5):
            payments.append(
                payment(i, "A", 7, holdout_due_date.isoformat(), "2024-07-20")
            )
    clients = [client(i) for i in range(len(actions))]
    loans = [loan(i, "A", term=12) for i in range(len(actions))]
    data_dir = write_tables(
        tmp_path, borrowers=clients, loans=loans, payments=payments, notices=notices
    )
    result_df = notification_policy_backtest(spark, data_dir)
    assert values(
        result_df, "same_channel", "same_delay", "notice_count", "success_count"
    ) == [
        (False, False, 100, 50),
        (False, True, 100, 0),
        (True, False, 50, 0),
        (True, True, 50, 0),
    ]


def test_backtest_counts_only_first_notice_per_payment(
    spark, tmp_path, as_on_a_cluster
):
    rng, tables = random.Random(5), awkward.tables()
    for notice_id, payment_row in enumerate(tables["payments"] * 2, start=1_000):
        overrides = {
            "notice_id": notice_id,
            "sent_at": payment_row["payment_date"] + timedelta(notice_id % 9),
        }
        tables["notices"] += [
            rng.choice(tables["notices"]) | payment_row | overrides
        ] * rng.choice([1, 2])
    data_dir = write_tables(tmp_path, **tables)
    expected = query_duckdb(
        data_dir,
        """
        WITH debtors AS (
            SELECT client_id
            FROM payments JOIN loans USING (client_id, loan_name) JOIN borrowers USING (client_id)
            WHERE payment_fact_date::DATE <= '2023-06-30'
                AND (payment_fact_date > payment_date OR paid_fact_amount < paid_amount)
        ),
        firsts AS (
            SELECT *, payment_fact_date::DATE AS paid, sent_at::DATE AS sent,
                coalesce(payment_date, loan_start_date + to_months(payment_number - 1))::DATE AS due
            FROM notices JOIN loans USING (client_id, loan_name)
            LEFT JOIN payments USING (client_id, loan_name, payment_number)
            WHERE channel IN ('sms', 'push', 'email') AND outcome IN ('delivered', 'failed')
            QUALIFY 1 = row_number() OVER (
                PARTITION BY client_id, loan_name, payment_number ORDER BY sent_at, channel, outcome
            )
        )
        SELECT count(*) AS notice_count,
            count(*) FILTER (outcome = 'delivered' AND paid - due <= 14) AS success_count
        FROM firsts SEMI JOIN debtors USING (client_id)
        WHERE sent > '2023-06-30' AND due <= '2025-06-16' AND (paid IS NULL OR paid >= sent)
        """,
    )
    result_df = notification_policy_backtest(spark, data_dir, cutoff=date(2023, 6, 30))
    assert expected[0]["notice_count"] > 0
    assert records(result_df.agg(*totals("notice_count", "success_count"))) == expected
