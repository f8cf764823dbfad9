"""Test column expressions against plain Python results. Malformed inputs are synthetic."""

import math
import random
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from careloom.functions import codes, dates, numbers, scores, sparse
from tests.odd_rows import INVALID_DATES


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates a column expression on values of a given data type."""

    def evaluate_expression(expression, values, data_type="string"):
        df = table([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(F.col("x"))).collect()]

    return evaluate_expression


def test_parse_day_matches_python_on_corrupted_dates(evaluate):
    rng = random.Random(0)
    date_strings = list(INVALID_DATES)
    for _ in range(4000):
        chars = list(
            f"{rng.randrange(2100):04}-{rng.randrange(14):02}-{rng.randrange(33):02}"
        )
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(10)] = rng.choice(
                ["", " ", "\t", "-", "+", "T", "1", "11", "é"]
            )
        date_strings.append("".join(chars))

    def parse_iso_date(text):
        try:
            format_match = re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            return date.fromisoformat(text) if format_match else None
        except ValueError:
            return None

    assert evaluate(dates.parse_day, date_strings) == [
        parse_iso_date(text) for text in date_strings
    ]


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp_strings = [
        "2016-02-29",
        "2016-02-29 08:00:00",
        "2016-12-31T23:30:00-05:30",
        "2016-01-01T25:00:00Z",
    ]
    assert evaluate(dates.parse_moment, timestamp_strings) == [
        datetime(2016, 2, 29),
        datetime(2016, 2, 29, 8),
        datetime(2017, 1, 1, 5),
        None,
    ]
    assert evaluate(dates.moment_layout, timestamp_strings) == [
        "date",
        "timestamp",
        "zoned",
        "invalid",
    ]


def test_parse_measurement_accepts_only_finite_decimals(evaluate):
    raw_values = [
        " 1,234.5 ",
        "-.5e1",
        "",
        None,
        "NaN",
        "Infinity",
        "1e999",
        ">300",
        "7-12",
        "5f",
    ]
    assert (
        evaluate(numbers.parse_measurement, raw_values) == [1234.5, -5.0] + [None] * 8
    )


@pytest.mark.parametrize("places, ties", [(3, "up"), (6, "even")])
def test_rounded_ratio_matches_exact_fraction_rounding(table, places, ties):
    pairs = [
        (Fraction(n, scale), Fraction(d, scale))
        for scale in (1, 10)
        for d in (16, 128, 400, 640, 2001, 3200, -80_000)
        for n in range(-50, 250)
    ]
    df = table([(float(n), float(d)) for n, d in pairs], "n double, d double")
    actual = df.select(
        numbers.rounded_ratio(F.col("n"), F.col("d"), places, ties)
    ).collect()
    for (n, d), (value,) in zip(pairs, actual):
        scaled_ratio = n / d * 10**places
        rounded_half_up = math.copysign(
            math.floor(abs(scaled_ratio) + Fraction(1, 2)), scaled_ratio
        )
        assert (
            value
            == (round(scaled_ratio) if ties == "even" else rounded_half_up) / 10**places
        )
        assert str(value) != "-0.0"


def test_exact_sum_preserves_decimal_precision_and_extreme_values(table):
    rows = [("tenths", 0.1)] * 30 + [("tiny", 1e-20)] * 2 + [("huge", 1e305)] * 2
    sums = (
        table(rows, "kind string, x double")
        .groupBy("kind")
        .agg(numbers.exact_sum(F.col("x")))
    )
    assert dict(sums.collect()) == {"tenths": 3.0, "tiny": 2e-20, "huge": 2e305}


def test_code_expressions(evaluate):
    categories = evaluate(codes.icd9_category, ["E8790", "V3001", "0389", "42"])
    assert categories == ["E879", "V30", "038", "42"]
    assert evaluate(codes.event_domain, ["LAB1", "lab1", " DRUG1"]) == [
        "LAB",
        None,
        None,
    ]
    matched = evaluate(
        lambda c: codes.matches_codes(c, {"a"}, ["250"]), ["a", "A", "250.1", None]
    )
    assert matched == [True, False, True, False]
    assert evaluate(lambda c: codes.matches_codes(c, set()), ["a", None]) == [
        False,
        False,
    ]


def test_scores_do_not_overflow(evaluate):
    assert evaluate(scores.sigmoid, [-1e308, 0.0, 1e308], "double") == [0.0, 0.5, 1.0]
    logits = [[5000.0, -5000.0, 5000.0]]
    assert evaluate(scores.softmax, logits, "array<double>")[0] == pytest.approx(
        [0.5, 0, 0.5]
    )
    assert evaluate(scores.first_argmax, logits, "array<double>") == [0]
    loss = evaluate(
        lambda x: scores.cross_entropy(x, F.lit(1)), logits, "array<double>"
    )
    assert loss == pytest.approx([10_000 + math.log(2)])


def test_sparse_rows_convert_to_lines_and_vectors(table):
    schema = "label int, feature_indices array<int>, feature_values array<double>"
    df = table([(1, [0, 7], [1.0, 0.063]), (0, [], [])], schema)
    line_col = sparse.format_sparse_line(
        "label", sparse.format_sparse_tokens(3, index_base=1)
    )
    actual = df.select(line_col, sparse.sparse_vector(8)).collect()
    assert [text for text, _ in actual] == ["1 1:1.000 8:0.063", "0"]
    assert [list(vector.toArray()) for _, vector in actual] == [
        [1.0, *[0] * 6, 0.063],
        [0] * 8,
    ]


def test_multi_hot_encoding_ignores_duplicates(evaluate):
    visits = [[2, 0, 2], []]
    dense = evaluate(lambda x: sparse.multi_hot(x, 3), visits, "array<int>")
    assert dense == [[1, 0, 1], [0, 0, 0]]
    assert evaluate(sparse.active_positions, visits, "array<int>") == [[0, 2], []]
