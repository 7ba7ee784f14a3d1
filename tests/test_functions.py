from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnlens.functions import scoring, text, times, vectors
from churnlens.functions.scoring import SeverityBands


@pytest.fixture
def apply(spark):
    def evaluate(function, *columns):
        table = pa.table(
            {f"c{index}": list(values) for index, values in enumerate(columns)}
        )
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        return (
            df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()
        )

    return evaluate


def test_severity_band_lower_bounds_are_inclusive(apply):
    expected = {
        39: "low",
        40: "medium",
        74: "medium",
        75: "high",
        89: "high",
        90: "critical",
        None: "low",
    }
    assert apply(SeverityBands().classify, expected) == list(expected.values())
    assert apply(SeverityBands(critical=80, high=50).classify, [49, 50, 80]) == [
        "medium",
        "high",
        "critical",
    ]


def test_severity_thresholds_must_be_ascending():
    with pytest.raises(ValueError, match="milder"):
        SeverityBands(critical=70, high=75)


def test_risk_scores_stay_within_0_and_100(apply):
    assert apply(scoring.incident_risk, [5, 8, 9, 10**12]) == [60, 96, 100, 100]
    assert apply(scoring.support_risk, [3, 3, 3, 4, 5], [24, None, 25, 25, 0]) == [
        60,
        60,
        80,
        100,
        100,
    ]
    assert apply(scoring.silent_churn_risk, [1, 3, 21]) == [95, 85, 0]


def test_priority_score_weights_risk_by_log_revenue(apply):
    actual = apply(
        scoring.priority_score, [60, 100, 100, 100], map(Decimal, (15_000, 190, 0, -1))
    )
    assert actual == [
        pytest.approx(576.95, abs=0.01),
        pytest.approx(525.23, abs=0.01),
        0,
        None,
    ]


def test_confidence_is_parsed_from_first_integer_after_keyword(apply):
    expected = {
        "CONFIDENCE: 85": 0.85,
        "confidence 150": 1.5,
        "Confidence: 0.85": 0,
        "**Confidence:** 85": 0.75,
        "low confidence here, confidence\n60, confidence 70": 0.6,
        "": 0.75,
    }
    actual = apply(
        lambda draft: text.confidence_or_default(text.extract_confidence(draft)),
        expected,
    )
    assert actual == list(expected.values())


def test_label_formatting(apply):
    assert apply(text.title_case, ["ENTERPRISE", "pro-plus 2x", "éco_plan", ""]) == [
        "Enterprise",
        "Pro-Plus 2X",
        "Éco_Plan",
        "",
    ]
    assert apply(text.money_label, map(Decimal, ("12500.00", "0.00", "-125.00"))) == [
        "$12,500.00",
        "$0.00",
        "$-125.00",
    ]
    assert apply(lambda value: text.preview(value, 2), ["😀😀😀", None]) == [
        "😀😀...",
        "...",
    ]


def test_templates_insert_values_verbatim(apply):
    assert apply(
        lambda value: text.format_template("<{v}>", v=value), ["%s {v} $1 \\", None]
    ) == ["<%s {v} $1 \\>", "<>"]


def test_iso_timestamps_are_parsed_strictly(apply):
    expected = {
        "2025-01-25T00:00:00Z": datetime(2025, 1, 25),
        "2025-01-25T00:00:00.1234567": datetime(2025, 1, 25, 0, 0, 0, 123456),
        "2025-01-24T16:00:00.5-08:00": datetime(2025, 1, 25, 0, 0, 0, 500000),
        "2025-01-25T05:30:00+0530": datetime(2025, 1, 25),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = [
        "2025-02-29T00:00:00",
        "2025-01-25T24:00:00",
        "2025-01-25T00:00:60",
        "2025-01-25T00:00:00+25:00",
    ]
    malformed = [
        "2025-01-25 00:00:00",
        "2025-01-25",
        "2025-01-25T00:00:00Z\n",
        "2025-01-25T00:00:00.",
        "now",
        None,
    ]
    expected |= dict.fromkeys(out_of_range + malformed)
    assert apply(times.parse_iso, expected) == list(expected.values())


def test_timestamp_conversions_round_trip(apply):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 6, 30, 0, 120000)
    timestamps = [
        dst_gap,
        dst_overlap,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 31),
        None,
    ]
    assert (
        apply(lambda ts: times.from_instant(times.to_instant(ts)), timestamps)
        == timestamps
    )
    assert (
        apply(lambda ts: times.parse_iso(times.format_iso(ts)), timestamps)
        == timestamps
    )
    assert apply(times.format_iso, [dst_overlap]) == ["2024-11-03T06:30:00.120000Z"]
    assert apply(times.epoch_seconds, timestamps[2:3]) == [-1]


def test_timezone_aware_datetime_is_converted_to_utc():
    assert times.as_utc(
        datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 1, 1)


def test_euclidean_distance_and_cosine_similarity(apply):
    left = [[1.0, 0.0]] * 4
    right = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, 0.0]]
    assert apply(vectors.euclidean_distance, left, right) == [0, 2**0.5, 2, 1]
    assert apply(vectors.cosine_similarity, left, right) == [1, 0, -1, None]


def test_valid_vectors_have_expected_dimension_and_finite_values(apply):
    invalid_vectors = [
        [1.0, value] for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    actual = apply(
        lambda vector: vectors.is_valid_vector(vector, 2),
        [[0.0, -3e38], None, [], [1.0], *invalid_vectors],
    )
    assert actual == [True] + [False] * 7
