"""Compare the synthetic generator's attribute distributions with those of a client table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import UNKNOWN, Band, band_label, text_or_unknown
from duebook.functions.dates import age_in_years
from duebook.model import CLIENTS, EXPORT_DAY, OPTIONAL_COLUMNS
from duebook.plans.synthetic.population import TYPICAL_POPULATION, Population
from duebook.sources.literals import literal_frame
from duebook.sources.tables import read_exported

# Catch-all category for values that are not in the population config.
UNLISTED = "(other)"


def _age_bands(population: Population) -> list[Band]:
    return [Band(f"{low}-{high}", low, high) for low, high in population.age_weights]


def configured_shares(population: Population) -> dict[str, dict[str, float]]:
    """Return the probability of each attribute value, including null and unlisted values."""
    labels = (band.label for band in _age_bands(population))
    age_weights = dict(zip(labels, population.age_weights.values()))
    shares = {}
    for name, weights in {
        **population.attribute_weights,
        "age_band": age_weights,
    }.items():
        null_share = population.null_chance if name in OPTIONAL_COLUMNS else 0.0
        scale = (1 - null_share) / sum(weights.values())
        value_shares = {str(value): weight * scale for value, weight in weights.items()}
        shares[name] = value_shares | {UNKNOWN: null_share, UNLISTED: 0.0}
    return shares


def _value_or_unlisted(name: str, shares: Mapping[str, float]) -> Column:
    value = text_or_unknown(name)
    return F.when(value.isin(*shares), value).otherwise(UNLISTED).alias(name)


def compare_distributions(
    clients: DataFrame, as_of: date, population: Population = TYPICAL_POPULATION
) -> DataFrame:
    """Compare the observed and configured share of each attribute value.

    ``z_score`` is the difference in standard deviations. An absolute value above about 4 is very
    unlikely to be sampling noise.
    """
    shares = configured_shares(population)
    schema = {
        "attribute": "string",
        "attribute_value": "string",
        "configured_share": "double",
    }
    rows = [(name, *item) for name, values in shares.items() for item in values.items()]
    band = band_label(age_in_years(as_of), _age_bands(population), otherwise=UNLISTED)
    observed = (
        clients.withColumn("age_band", band)
        .select(*(_value_or_unlisted(name, values) for name, values in shares.items()))
        .unpivot([], list(shares), "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(F.count("*").alias("client_count"))
    )
    count = F.col("client_count")
    share = F.col("configured_share")
    total_clients = F.sum(count).over(Window.partitionBy("attribute"))
    stddev = F.sqrt(total_clients * share * (1 - share))
    return (
        literal_frame(clients.sparkSession, rows, schema)
        .join(observed, ["attribute", "attribute_value"], "left")
        .fillna(0, ["client_count"])
        .withColumn("observed_share", F.try_divide(count, total_clients))
        .withColumn("z_score", F.try_divide(count - total_clients * share, stddev))
    )


def population_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    population: Population = TYPICAL_POPULATION,
) -> DataFrame:
    """Compare real clients with the generator's distributions to help recalibrate its weights."""
    return compare_distributions(
        read_exported(spark, data_dir, CLIENTS), as_of, population
    )
