"""Row-level validation rules: data types, required columns and allowed categorical values.

Unvalidated input is first read as strings, into one ``raw_`` column per field, to distinguish
invalid values from missing ones. The rules are generated from the schemas as SQL strings because
building each one with the Column API would take thousands of JVM calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.model import ALLOWED_VALUES, Columns, Entity

# Expected format of a raw value, by column type. String columns accept any value.
EXPECTED_TYPE_LABELS = {
    "smallint": "integer",
    "int": "integer",
    "bigint": "integer",
    "date": "date",
    "timestamp_ntz": "date",
}

# Accepted integer formats. An in-range value in scientific notation has at most 19 significant
# digits. A decimal stores those exactly, so the only possible rounding is underflow to zero.
_INTEGER_PATTERN = r"-?[0-9]+(\.0+)?"
_SCIENTIFIC_ZERO_PATTERN = r"-?0+(\.0+)?[eE][-+]?[0-9]+"
_SCIENTIFIC_PATTERN = (
    r"-?(?=[0.]*+(\.?[0-9]){0,19}+[0.]*+[eE])[0-9]+(\.[0-9]+)?[eE][-+]?0*[0-9]{1,4}"
)
_WHOLE_DECIMAL_PATTERN = r"(-?[1-9][0-9]*)\.0+"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"


def raw(name: str) -> str:
    """Return the name of the column that holds a field's unparsed string."""
    return f"raw_{name}"


def non_string_columns(columns: Columns) -> Columns:
    """Return the non-string columns, which are the ones that can fail to parse."""
    return {
        name: data_type
        for name, data_type in columns.items()
        if data_type in EXPECTED_TYPE_LABELS
    }


def _strict_cast_sql(name: str, data_type: str, allow_time: bool) -> str:
    raw_col = raw(name)
    if data_type not in EXPECTED_TYPE_LABELS:
        return raw_col
    if EXPECTED_TYPE_LABELS[data_type] == "date":
        pattern = _DATE_PATTERN + _TIME_PATTERN if allow_time else _DATE_PATTERN
        return rf"CASE WHEN {raw_col} RLIKE r'^{pattern}\z' THEN try_cast({raw_col} AS {data_type}) END"
    decimal_sql = f"string(try_cast({raw_col} AS decimal(38, 19)))"
    # Fast path: most numbers are already in Spark's canonical format and need no regex.
    # Failed casts are slow, so skip the cast for common values such as 2.0.
    is_canonical_sql = f"NOT contains({raw_col}, '.') AND string(try_cast({raw_col} AS bigint)) <=> {raw_col}"
    return rf"""
        try_cast(CASE
            WHEN {is_canonical_sql} THEN {raw_col}
            WHEN {raw_col} RLIKE r'^{_INTEGER_PATTERN}\z' THEN substring_index({raw_col}, '.', 1)
            WHEN {raw_col} RLIKE r'^{_SCIENTIFIC_ZERO_PATTERN}\z' THEN '0'
            WHEN {raw_col} RLIKE r'^{_SCIENTIFIC_PATTERN}\z'
                THEN regexp_extract({decimal_sql}, r'^{_WHOLE_DECIMAL_PATTERN}\z')
        END AS {data_type})"""


def parse_raw_columns(
    raw_df: DataFrame, columns: Columns, allow_time: bool = False
) -> DataFrame:
    """Add a typed column for each ``raw_`` column, with null where parsing fails.

    The format is validated first because Spark's casts are both too lenient (they parse ``2024-03``
    as a date and round ``2.5``) and too strict (they reject ``2.0``, which sources send for 2).
    """
    cast_exprs = (
        f"{_strict_cast_sql(name, data_type, allow_time)} AS {name}"
        for name, data_type in columns.items()
    )
    return raw_df.selectExpr("*", *cast_exprs)


def _bad_value_sql(name: str) -> str:
    return f"({raw(name)} IS NOT NULL AND {name} IS NULL)"


def _invalid_category_sql(name: str) -> str:
    allowed = ", ".join(f"'{value}'" for value in ALLOWED_VALUES[name])
    return f"({name} IS NOT NULL AND {name} NOT IN ({allowed}))"


def _all_not_null_sql(col_names: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in col_names)


def is_bad_value(name: str) -> Column:
    """Check whether the field has a non-null raw value that failed to parse."""
    return F.expr(_bad_value_sql(name))


def count_bad_values(columns: Columns) -> Column:
    """Count the fields in a record whose non-null raw values failed to parse."""
    return F.expr(
        " + ".join(
            f"CAST({_bad_value_sql(name)} AS int)"
            for name in non_string_columns(columns)
        )
    )


def is_invalid_category(name: str) -> Column:
    """Check whether a categorical column has a non-null value outside its allowed set."""
    return F.expr(_invalid_category_sql(name))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(_all_not_null_sql(col_names))


def is_well_formed(entity: Entity) -> Column:
    """Check whether a typed record has all required fields and only allowed categorical values."""
    return F.expr(
        " AND NOT ".join(
            [
                _all_not_null_sql(entity.required),
                *map(_invalid_category_sql, entity.categories),
            ]
        )
    )


def describe_validation_errors(entity: Entity, from_text: bool = False) -> Column:
    """Return a typed record's validation errors as one string, or null if the record is valid.

    With ``from_text``, parse failures are also reported, which requires the ``raw_`` columns.
    """
    error_rules = {
        f"{raw(name) if from_text else name} IS NULL": f"'missing {name}'"
        for name in entity.required
    }
    error_rules |= {
        _invalid_category_sql(name): f"'unknown {name}: ' || {name}"
        for name in entity.categories
    }
    if from_text:
        typed_columns = non_string_columns(entity.columns)
        error_rules |= {
            _bad_value_sql(name): f"'bad {name}: ' || {raw(name)}"
            for name in typed_columns
        }
    messages = ", ".join(
        f"IF({condition}, {message}, NULL)"
        for condition, message in error_rules.items()
    )
    return F.expr(f"IF({' OR '.join(error_rules)}, concat_ws('; ', {messages}), NULL)")
