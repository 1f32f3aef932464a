"""Test column functions against exact arithmetic and hand-computed results."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import numbers, scoring, text, times


@pytest.fixture
def apply(spark):
    """Evaluate an expression over columns ``a``, ``b``, ... of the given types, for each input."""

    def evaluate(expression, inputs, *types):
        rows = [value if len(types) > 1 else (value,) for value in inputs]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} {dtype}" for name, dtype in zip("abcd", types))
        )
        return [value for (value,) in df.select(expression).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(expression, cases, *types):
        assert dict(zip(cases, apply(expression, cases, *types))) == cases

    return assert_cases


@pytest.mark.parametrize("unit", numbers.UNIT_SIZES)
def test_unit_conversion_is_exact_at_and_near_rounding_ties(apply, unit):
    size = numbers.UNIT_SIZES[unit]
    rng = random.Random(1)
    values = [
        size * eighths // 8 + offset
        for eighths in range(-40, 400)
        for offset in (-1, 0, 1)
    ]
    values += [*range(5, 5000, 10), *(rng.randrange(10**14) for _ in range(1000))]
    assert apply(numbers.in_unit("a", unit), values, "long") == [
        float(round(Fraction(v, size), 2)) for v in values
    ]


def test_percentages_are_exact_for_small_and_large_counts(apply):
    pairs = [
        (part, total) for total in (8, 160, 20_000, 1440) for part in range(-50, 200)
    ]
    pairs += [(5 * 10**8 + offset, 10**13) for offset in (-1, 0, 1)]
    actual = apply(numbers.percent("a", "b"), pairs, "long", "long")
    assert actual == [round(Fraction(100 * part, total), 2) for part, total in pairs]


def test_rates_are_exact(apply):
    pairs = [
        (hundredths, seconds)
        for hundredths in range(600)
        for seconds in (60, 120, 240, 2400)
    ]
    actual = apply(
        numbers.rate_per_second(F.col("a") / 100, "b"), pairs, "long", "long"
    )
    assert actual == [
        float(round(Fraction(hundredths, 100 * seconds), 4))
        for hundredths, seconds in pairs
    ]


def test_non_finite_numbers_become_null_and_clamp_preserves_null(check):
    cases = {
        float("inf"): None,
        float("-inf"): None,
        float("nan"): None,
        None: None,
        -1.0: 0,
        7.5: 7.5,
        101.0: 100,
    }
    check(numbers.clamp(numbers.finite("a"), 0, 100), cases, "double")


def test_capture_timestamps_are_parsed_strictly(check):
    valid = {
        "29-02-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "08-03-2026 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "29-02-2026 10:00:00",
        "01-13-2026 10:00:00",
        "01-01-2026 24:00:00",
        "01-01-2026 10:60:00",
        None,
        "",
    ]
    invalid += [
        "01-01-2026 10:00:60",
        "1-01-2026 10:00:00",
        "01-01-2026 10:00:00\n",
        "01-01-0000 10:00:00",
    ]
    check(times.parse_time("a"), {**valid, **dict.fromkeys(invalid)}, "string")
    check(times.parse_time("a", to_minute=True), dict.fromkeys(invalid), "string")


def test_fallback_timestamps_are_parsed_day_first(check):
    expected_time = datetime(2026, 2, 1, 10, 5)
    cases = {
        "01/02/2026 10:05": ("dd/MM/yyyy HH:mm", expected_time),
        "2026-02-01 10:05:59": ("yyyy-MM-dd HH:mm:ss", expected_time),
        "02/13/2026 10:05": None,
    }
    check(times.parse_fallback_time("a"), cases, "string")


def test_tracker_timestamps_are_converted_to_utc(check):
    cases = {
        "2025-12-31T22:45:26.209-0300": datetime(2026, 1, 1, 1, 45, 26, 209_000),
        "2026-01-01T05:00:00.000+0530": datetime(2025, 12, 31, 23, 30),
        "2026-01-01T05:00:00.000-0030": datetime(2026, 1, 1, 5, 30),
        "2026-01-01T05:00:00.000+0575": None,
        "2026-01-01T05:00:00.000Z": None,
        "2026-01-01T05:00:00-0300": None,
    }
    check(times.parse_tracker_time("a"), cases, "string")


def test_time_arithmetic_ignores_daylight_saving(check):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    check(
        times.time_diff("a", "b"),
        {(datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4)): 180},
        *["timestamp_ntz"] * 2,
    )
    check(
        times.hour_start("a"), {dst_gap_time: datetime(2026, 3, 8, 2)}, "timestamp_ntz"
    )
    check(
        times.from_event_time(times.to_event_time("a")),
        {dst_gap_time: dst_gap_time},
        "timestamp_ntz",
    )
    check(
        times.format_datetime("a", seconds=True),
        {dst_gap_time: "08-03-2026 02:30:00"},
        "timestamp_ntz",
    )
    check(
        times.timestamp_literal(
            datetime(2026, 3, 7, 23, 30, tzinfo=timezone(timedelta(hours=-3)))
        ),
        {0: dst_gap_time},
        "int",
    )


def test_extracts_zone_id_from_text(check):
    cases = {
        "ZONA:  007": 7,
        "Zona: ? Zona: 4, Zona: 5": 4,
        "Zona 3": None,
        "Zona: " + "9" * 24: None,
        None: None,
    }
    check(text.extract_zone_id("a"), cases, "string")


def test_boot_changed_compares_only_day_and_hour(check):
    cases = {
        ("3, 13, 34", "3, 13, 35"): False,
        ("3, 13, 34", "3, 14, 34"): True,
        (None, None): False,
        ("3", None): True,
    }
    check(text.boot_changed("a", "b"), cases, "string", "string")


def test_health_score_thresholds_are_inclusive(check):
    cases = {
        (99.0, 0.01, 35.0, 0): 100,
        (97.0, 0.03, 60.0, 2): 78,
        (95.0, 0.05, 120.0, 5): 52,
        (90.0, 0.0501, 120.1, 6): 29,
        (89.99, 1.0, -5.0, 1): 42,
    }
    check(scoring.health_score(*"abcd"), cases, "double", "double", "double", "long")
    check(
        scoring.health_status("a"),
        {85: "saudável", 70: "degradada", 50: "crítica", 49: "colapso"},
        "int",
    )


def test_link_and_zone_status_thresholds(check):
    check(
        scoring.link_status("a"),
        {99.0: "Excelente", 95.0: "Normal", 90.0: "Degradado", 89.9: "Crítico"},
        "double",
    )
    cases = {
        (Decimal("93.1"), 90.1): "Estável",
        (Decimal("90.1"), 90.1): "Em Risco",
        (Decimal("90.09"), 90.1): "Crítico",
    }
    check(scoring.zone_status("a", "b"), cases, "decimal(5,2)", "double")


def test_imminent_breach_raises_risk_level(check):
    cases = {
        (70, None): "alto",
        (40, None): "médio",
        (39, None): "baixo",
        (0, 3): "alto",
        (0, 7): "médio",
        (0, 8): "baixo",
    }
    check(scoring.risk_level("a", "b"), cases, "int", "long")


def test_days_to_breach_are_exact(check):
    days_left = scoring.days_to_breach(
        "a", scoring.allowed_downtime("b", F.lit(10_080)), F.lit(7)
    )
    # In double precision, (1 - 0.9) * 10080 is slightly below 1008, which would make the result one day too low.
    cases = {
        (0, 95.0): None,
        (62, 95.0): 49,
        (504, 95.0): 0,
        (900, 95.0): 0,
        (504, 90.0): 7,
    }
    check(days_left, cases, "long", "double")


def test_projection_extrapolates_last_delta_within_bounds(apply):
    actual = apply(
        scoring.project_series("a", 0, 100),
        [[], [5], [1, 9, 6], [80, 88]],
        "array<long>",
    )
    assert actual == [[], [], [3, 0, 0, 0], [96, 100, 100, 100]]
