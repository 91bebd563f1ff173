"""A bitmap index of stored payment keys, so incremental loads avoid scanning existing payments.

The index has about one row per loan, compared with dozens in the payments table. Its size does not
grow with the number of loads because the store compacts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.model import LOAN_KEY, LOANS, PAYMENT_KEY, pick_columns
from duebook.operators.packing import pack_bitmask
from duebook.sources.store import Table


def loan_bitmask_table(name: str, *mask_cols: str) -> Table:
    """Define a table of per-loan bitmasks in the :mod:`duebook.operators.packing` format."""
    schema = (
        pick_columns(LOANS.columns, LOAN_KEY)
        | {"block": "int"}
        | dict.fromkeys(mask_cols, "bigint")
    )
    return Table(name, schema, masks=mask_cols)


PAYMENT_KEYS = loan_bitmask_table("payment_keys", "mask")


def pack_payment_keys(payments: DataFrame) -> DataFrame:
    """Pack payment keys into bitmask rows for :data:`PAYMENT_KEYS`."""
    return pack_bitmask(payments.select(*PAYMENT_KEY), "payment_number")
