import json
import math
import re
from collections import Counter
from datetime import date

import pytest
from duebook.model import CLIENTS, EXPORT_DAY
from duebook.plans.risk.scoring import risk_score
from duebook.plans.synthetic import calibration
from tests.support import client, make_dataframe, records, values


def assert_binomial_count(count, trials, probability):
    assert abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_matches_distribution(samples, probabilities):
    counts = Counter(samples)
    assert counts.keys() <= probabilities.keys()
    for value, probability in probabilities.items():
        assert_binomial_count(counts[value], counts.total(), probability)


def assert_uniform(samples, low, high):
    assert_matches_distribution(
        ((value - low) * 10 // (high - low + 1) for value in samples),
        dict.fromkeys(range(10), 0.1),
    )


def test_compare_distributions_counts_each_client_once_per_attribute(spark):
    regions = ["Казань", "Казань", "казань", "", None]
    clients_df = make_dataframe(
        spark, [client(1, region=region) for region in regions], CLIENTS.columns
    )
    distribution_df = calibration.compare_distributions(clients_df, EXPORT_DAY).where(
        "attribute = 'region'"
    )
    observed_df = distribution_df.where("client_count > 0")
    assert values(observed_df, "attribute_value", "observed_share", "z_score") == [
        ("(other)", 0.4, None),
        ("(unknown)", 0.2, 0),
        ("Казань", 0.4, pytest.approx((2 - 5 * 0.08) / math.sqrt(5 * 0.08 * 0.92))),
    ]
