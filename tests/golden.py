"""A synthetic portfolio of ten payments, small enough to compute the expected results by hand."""

from datetime import date
from decimal import Decimal

from tests.support import client, loan, payment

AS_OF = date(2024, 3, 31)

CLIENTS = [
    client(1),
    client(
        2,
        gender="Женщина",
        birth_date=date(2001, 1, 10),
        education="Среднее",
        income=20_000,
    )
    | {"job_type": "Безработный", "count_of_children": None, "region": None}
    | {"family_status": None, "address": None, "phone": None},
    client(3, birth_date=date(1975, 3, 1), education="Среднее", count_of_children=2)
    | {
        "job_type": "ИП",
        "region": "Казань",
        "family_status": "Не в браке",
        "income": 300_000,
    },
    client(
        4,
        gender="Женщина",
        birth_date=date(1960, 7, 20),
        education="Два высших",
        phone=None,
    )
    | {"count_of_children": 1, "job_type": "Самозанятый"}
    | {"region": "Новосибирск", "income": 60_000},
]

LOANS = [
    loan(1, "AAA-00001", 49_999, "2024-01-31", 3, 16_666, end="2024-03-31"),
    loan(1, "BBB-00002", 50_000, "2024-02-10", 2, 25_000, end="2024-03-31"),
    loan(2, "BBB-00002", 99_997, "2024-02-15", 2, 49_998, end="2024-03-31"),
    loan(3, "CCC-00003", 100_000, "2024-03-01", 2, 50_000, end="2024-03-31"),
    loan(3, "DDD-00004", 500_000, "2024-03-20", 1, 500_000, end="2024-03-31"),
]

PAYMENTS = [
    payment(
        1, "AAA-00001", 1, "2024-01-31", "2024-01-31", 16_666
    ),  # in full on the due date
    payment(
        1, "AAA-00001", 2, "2024-02-29", "2024-03-01", 16_666
    ),  # late, in the next month
    payment(
        1, "AAA-00001", 3, "2024-03-31", "2024-03-20", 16_665
    ),  # early, but underpaid by 1
    payment(
        1, "BBB-00002", 1, "2024-02-10", "2024-01-25", 25_000
    ),  # before the loan starts
    payment(1, "BBB-00002", 2, "2024-03-10", "2024-03-10", 26_000),  # overpaid
    payment(
        2, "BBB-00002", 1, "2024-02-15", "2024-02-10", 0
    ),  # overdue, but adds 0 to the amount
    payment(
        2, "BBB-00002", 2, "2024-03-15", "2024-04-14", 20_000
    ),  # late and underpaid
    payment(
        3, "CCC-00003", 1, "2024-03-01", "2024-03-05", 50_000
    ),  # first of two in a month
    payment(
        3, "CCC-00003", 2, "2024-03-29", "2024-03-29", 40_000
    ),  # second of two in a month
    payment(
        3, "DDD-00004", 1, "2024-03-20", "2024-03-19", 500_000
    ),  # top bucket's lower bound
]

EXPECTED_REPORT = [
    (date(2024, 1, 1), 2024, 1, "До 50 000", 1, 0, Decimal("0.00"), 49_999, 0),
    (date(2024, 2, 1), 2024, 2, "До 100 000", 2, 1, Decimal("50.00"), 149_997, 0),
    (date(2024, 2, 1), 2024, 2, "До 50 000", 1, 1, Decimal("100.00"), 49_999, 16_666),
    (date(2024, 3, 1), 2024, 3, "До 100 000", 2, 1, Decimal("50.00"), 149_997, 20_000),
    (date(2024, 3, 1), 2024, 3, "До 50 000", 1, 1, Decimal("100.00"), 49_999, 16_665),
    (date(2024, 3, 1), 2024, 3, "До 500 000", 1, 1, Decimal("100.00"), 200_000, 90_000),
    (date(2024, 3, 1), 2024, 3, "От 500 000", 1, 0, Decimal("0.00"), 500_000, 0),
]
