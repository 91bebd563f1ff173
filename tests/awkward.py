"""Synthetic edge-case tables that satisfy the key and nullability constraints of the real ones.

They cover extreme and negative values, non-midnight timestamps, near-identical names, gaps in batch
numbers, row IDs out of batch order, and skew in clients, dates, passports and duplicate keys.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from dateutil.relativedelta import relativedelta

from duebook.model import ALLOWED_VALUES
from tests.support import at, client

INT_MAX = 2**31 - 1
SKEWED_CLIENT_ID = 7
CLIENT_IDS = [-5, 0, *range(1, 38), 2**62]
BATCHES = [-1, 0, 2, 10]
LOAN_NAMES = ["A-1", "A-1 ", "a-1", "", "Я-1", "Ａ-1", "😀", "x|y", "B-2", "B-10"]
REGIONS = [
    None,
    "",
    "(unknown)",
    "Москва",
    "москва",
    "Москва ",
    "Казань",
    *["Тверь"] * 7,
]
AMOUNTS = [-1, 0, 49_999, 50_000, 99_997, 100_000, 499_999, 500_000, INT_MAX]
START_DATES = [
    *["2023-01-31"] * 6,
    "2009-08-31",
    "2017-10-15",
    "2018-11-04T00:30:00",
    "2022-11-30T23:59:59.999999",
    "2023-12-31T12:00:00",
    "2024-02-29",
    "2024-10-31",
    "2025-02-28",
    "2025-03-30",
    "2025-04-27",
    "2025-06-30T08:00:00",
    "2026-01-01",
]


def _generate_client(rng, client_id):
    return client(
        client_id,
        fio=rng.choice(["", " Имя ", 'Имя "в кавычках"\nи\\ещё 😀', "Имя"]),
        birth_date=rng.choice(
            [date(1900, 1, 1), date(2026, 1, 1), date(1950 + client_id % 58, 7, 4)]
        ),
        count_of_children=rng.choice([None, -1, 0, 1, 4, 5]),
        region=rng.choice(REGIONS),
        address=rng.choice([None, "", "Адрес"]),
        phone=rng.choice([None, " ", "000-0000"]),
        income=rng.choice([-1, 0, 1_000, 10_000, 50_000, INT_MAX]),
        **{name: rng.choice(values) for name, values in ALLOWED_VALUES.items()},
    ) | rng.choice([{}, {"family_status": None}])


def _generate_loan(rng, client_id, name):
    start = at(rng.choice(START_DATES))
    return {
        "client_id": client_id,
        "loan_name": name,
        "loan_amount": rng.choice(AMOUNTS),
        "loan_start_date": start,
        "loan_end_date": rng.choice(
            [at("2025-06-30T10:00"), start + timedelta(rng.randint(-60, 1200))]
        ),
        "payment_numbers": rng.choice([-2, 0, 1, 2, 6, 14, 14, 30]),
        "paid_amount": rng.choice([-5, 0, 1, 1_000, 1_000, 3_000, 5_000, INT_MAX]),
    }


def _generate_payment(rng, loan, payment_number):
    due_date = loan["loan_start_date"] + relativedelta(
        months=min(payment_number, 40) - 1
    )
    due_date += timedelta(rng.choice([0] * 8 + [-16, 3]))
    delays = [*map(timedelta, (-3, 0, 0, 0, 1, 2, 35, 130)), timedelta(microseconds=1)]
    instalment = loan["paid_amount"]
    return {
        "client_id": loan["client_id"],
        "loan_name": loan["loan_name"],
        "payment_number": payment_number,
        "payment_date": due_date,
        "payment_fact_date": due_date + rng.choice(delays),
        "paid_fact_amount": rng.choice(
            [instalment] * 8 + [instalment - 1, 0, -INT_MAX, INT_MAX]
        ),
    }


def _generate_payments(rng, loan):
    numbers = [
        number for number in range(-1, rng.choice([0, 4, 9, 16])) if rng.random() < 0.8
    ]
    numbers += [32_766, 32_767] if rng.random() < 0.05 else []
    return [_generate_payment(rng, loan, number) for number in numbers]


def _generate_dataset(rng, client_ids):
    loan_keys = {
        (rng.choice([*client_ids[3:], 999]), rng.choice(LOAN_NAMES)) for _ in range(70)
    }
    loan_keys |= {(SKEWED_CLIENT_ID, f"HOT-{number}") for number in range(30)}
    loans = [_generate_loan(rng, *key) for key in sorted(loan_keys)]
    payments = [row for loan in loans for row in _generate_payments(rng, loan)]
    clients = [_generate_client(rng, client_id) for client_id in client_ids]
    return clients, rng.sample(loans, len(loans) - 5), payments


def _generate_feed(rng, records, updates):
    """Sample records into batches with duplicates, updates and rows with one column nulled."""
    rows = []
    for batch_no in BATCHES:
        sampled = rng.choices(records, k=len(records) // 2) + [records[0]] * (
            len(records) // 5
        )
        for record in sampled:
            nulled = {rng.choice(list(record)): None}
            rows.append(
                record
                | rng.choice([{}] * 12 + [nulled, *updates])
                | {"batch_no": batch_no}
            )
    rng.shuffle(rows)
    return [row | {"row_id": index - 20} for index, row in enumerate(rows)]


def _generate_passport_chain(rng, first_row_id):
    """Generate feed rows for 40 shuffled client IDs, each sharing a passport with the next."""
    ids = rng.sample(range(5_000, 5_040), 40)
    links = [
        (client_id, index)
        for index in range(39)
        for client_id in ids[index : index + 2]
    ]
    return [
        client(
            client_id,
            passport=f"chain {index}",
            batch_no=rng.choice(BATCHES),
            row_id=row_id,
        )
        for row_id, (client_id, index) in enumerate(links, first_row_id)
    ]


def _generate_notices(rng, payments):
    rows = []
    for notice_id, payment in enumerate(rng.choices(payments, k=300)):
        sent_at = rng.choice(
            [
                payment["payment_date"] + timedelta(rng.randint(0, 8)),
                at("2025-06-28T23:59"),
            ]
        )
        rows += [
            {
                "notice_id": notice_id,
                "client_id": payment["client_id"],
                "loan_name": rng.choice([payment["loan_name"]] * 9 + [None]),
                "payment_number": rng.choice([payment["payment_number"]] * 9 + [None]),
                "channel": rng.choice(
                    ["sms", "push", "email", "SMS", "(unknown)", None]
                ),
                "outcome": rng.choice(
                    ["delivered", "delivered", "failed", "Delivered", None]
                ),
                "sent_at": sent_at,
                "logged_at": sent_at + timedelta(rng.choice([0, 0, 20, 900])),
            }
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_inbox(rng):
    batch_numbers = ["0", "1", "01", "2", "3", "10", "999999999"]
    file_names = [
        f"{entity}_{batch_no}.json"
        for entity in ("clients", "loans", "payments")
        for batch_no in batch_numbers
    ]
    file_names += [
        "Clients_1.json",
        "loans_1.json\n",
        "loans_1234567890.json",
        "loans_١.json",
        "loans_.json",
    ]
    return [
        {
            "file_id": file_id,
            "branch_id": rng.choice([1, 1, 1, 2, 3, file_id % 40]),
            "file_name": rng.choice(file_names),
            "received_at": at("2025-07-01") + timedelta(hours=rng.randint(0, 900)),
            "file_text": rng.choice([None, "", "[]"]),
        }
        for file_id in range(200)
    ]


def _generate_trial_cases(rng):
    def make_case(case_id):
        due_day = date(2026, 1, 1) + timedelta(rng.randint(0, 300))
        return {
            "case_id": case_id,
            "client_id": rng.choice([SKEWED_CLIENT_ID, 5_000, rng.choice(CLIENT_IDS)]),
            "due_day": due_day,
            "channel": rng.choice(["sms", "push", "email", "none", "SMS", None]),
            "delay_days": rng.choice([1, 3, 7, 0, None]),
            "sent_at": rng.choice([None, at("2026-11-01")]),
            "paid_day": rng.choice(
                [None, *(due_day + timedelta(days) for days in (0, 1, 14, 15))]
            ),
        }

    return [
        row
        for case_id in range(400)
        for row in [make_case(case_id)] * rng.choice([1, 1, 3])
    ]


def tables(seed=1):
    rng = random.Random(seed)
    clients, loans, payments = _generate_dataset(rng, CLIENT_IDS)
    later_clients, later_loans, later_payments = _generate_dataset(
        rng, [*CLIENT_IDS[::2], SKEWED_CLIENT_ID + 100, 999]
    )
    client_updates = [
        {"income": 5},
        {"gender": "мужчина"},
        {"passport": "shared"},
        {"client_id": 3},
    ]
    borrower_feed = _generate_feed(
        rng, [client(SKEWED_CLIENT_ID), *clients, *later_clients], client_updates
    )
    return {
        "borrowers": [*clients, client(998, gender="другой", passport="shared")],
        "loans": loans,
        "payments": payments,
        "borrower_feed": borrower_feed
        + _generate_passport_chain(rng, len(borrower_feed)),
        "loan_feed": _generate_feed(rng, loans + later_loans, [{"paid_amount": 2_000}]),
        "payment_feed": _generate_feed(
            rng, payments + later_payments, [{"paid_fact_amount": 999}]
        ),
        "notices": _generate_notices(rng, payments + later_payments),
        "inbox_files": _generate_inbox(rng),
        "notice_trial": _generate_trial_cases(rng),
    }
