import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from probeloom.functions.normal import (
    truncated_normal_mean,
    scaled_tail,
    scaled_tail_numpy,
)
from probeloom.functions.numeric import zero_small_values
from probeloom.functions.student import two_sided_tail
from probeloom.functions.text import parse_decimal, portable_file_name
from tests.support import INF


def evaluate(spark, column_func, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_func(F.col("x"))).collect()]


def test_scaled_normal_tail_matches_erfc_reference(spark):
    points = np.linspace(0, 30, 241)
    expected = [math.erfc(y / math.sqrt(2)) / 2 * math.exp(y * y / 2) for y in points]
    assert evaluate(spark, scaled_tail, points.tolist(), "double") == pytest.approx(
        expected, 1e-10
    )
    assert scaled_tail_numpy(points) == pytest.approx(expected, 1e-10)


def test_truncated_normal_mean_matches_erfc_reference(spark):
    points = np.linspace(-30, 12, 337).tolist()
    expected = [
        z + math.sqrt(2 / math.pi) * math.exp(-z * z / 2) / math.erfc(-z / math.sqrt(2))
        for z in points
    ]
    assert evaluate(spark, truncated_normal_mean, points, "double") == pytest.approx(
        expected, 1e-9
    )


def test_truncated_normal_mean_is_stable_for_extreme_z_scores(spark):
    means = evaluate(spark, truncated_normal_mean, [-1e12, -1e4, 1e4, 1e200], "double")
    assert means == pytest.approx([1e-12, 1e-4, 1e4, 1e200], rel=1e-7, abs=0)


def test_student_t_tails_match_closed_forms():
    t = np.array([0, 0.01, 0.9, -2.5, 40, 1e9])
    root = np.sqrt(2 + t * t)
    np.testing.assert_allclose(
        two_sided_tail(t, np.ones(6)), np.arctan2(1, abs(t)) * 2 / np.pi
    )
    np.testing.assert_allclose(
        two_sided_tail(t, np.full(6, 2.0)), 2 / (root * (root + abs(t)))
    )


def test_near_zero_values_are_set_to_zero(spark):
    values = [1e-10, -1e-12, 2e-9, None]
    assert evaluate(spark, lambda _: zero_small_values("x"), values, "double") == [
        0,
        0,
        2e-9,
        None,
    ]


def test_only_decimal_numbers_are_parsed(spark):
    cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0, "1e999": INF}
    cases |= dict.fromkeys(
        ["", ".", "1d", "inf", "NaN", "0x1p3", " 1", "1\n", "1e", "١"]
    )
    assert evaluate(spark, parse_decimal, cases, "string") == list(cases.values())


def test_portable_file_names_are_unique_non_hidden_and_length_limited(spark):
    names = ["a b,c.tsv", "_a", ".a", "-a", "a/b", "a:b", "ü.csv", "ö.csv", ""]
    names += ["x" * 300, "x" * 301]
    sanitized_names = evaluate(spark, portable_file_name, names, "string")
    assert sanitized_names[0] == names[0] and sanitized_names[6].endswith(".csv")
    assert len(set(sanitized_names)) == len(names)
    for name in sanitized_names:
        assert (
            name.isascii()
            and len(name) <= 200
            and name[0] not in "_."
            and "/" not in name
        )
