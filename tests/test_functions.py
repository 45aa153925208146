"""Tests for column functions, using known cases and Python references on random text."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentloom.functions import (
    amenities,
    availability,
    codes,
    descriptions,
    numeric,
    text,
)
from rentloom.functions.distributions import student_two_sided_p
from rentloom.functions.geodesy import distances_km, geodesic_distance
from rentloom.plans.rooms import with_description_fields, with_repaired_rooms
from rentloom.sources.tables import create_small_df
from tests.helpers import evaluate, collect_rows


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def generate_texts(fragments: list[str], n: int = 3000) -> list[str]:
    """Generate ``n`` strings by concatenating randomly chosen fragments."""
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(n)]


def test_availability_date_parses_day_first_and_rejects_invalid_dates(spark):
    cases = {
        "available from 01/02/2024": date(2024, 2, 1),
        " AVAILABLE FROM\xa01/2/2024\t": date(2024, 2, 1),
        "available from 12/25/2023": date(2023, 12, 25),
        "available from 29/02/2024": date(2024, 2, 29),
        "available from 29/02/2023": None,
        "available from 31/04/2024": None,
        "available from 01/02/24": None,
        "available from 2024-02-01": None,
        "not available from 01/06/2024": None,
        "01/02/2024": None,
        None: None,
    }
    assert_cases(spark, availability.availability_date, cases)


def test_availability_flag_ignores_case_and_padding_but_code_does_not(spark):
    texts = ["available", " Available\xa0", "not available", "unknown", None]
    assert evaluate(spark, availability.is_available, texts) == [1, 1, 0, 0, 0]
    assert evaluate(spark, availability.availability_code, texts) == [2, 0, 0, 1, 1]


def test_codes_match_text_exactly(spark):
    assert_cases(
        spark,
        codes.energy_score,
        {"a": 7, "g": 1, "A": None, "unknown": None, None: None},
    )
    assert_cases(
        spark,
        codes.floor_level,
        {"Mezzanine": 0.5, "Semi-basement": -1, "9": 9, "10": None},
    )


def test_rounding(spark):
    cases = {4.5: 4, 5.5: 6, 0.2: 1, 9.0: 7, None: None}
    assert_cases(
        spark, lambda number: numeric.round_clip(number, 1, 7), cases, "double"
    )
    assert_cases(
        spark,
        lambda price: numeric.quantize(price, 50),
        {1299.0: 1250, 1300.0: 1300},
        "double",
    )
    assert_cases(
        spark,
        lambda price: numeric.quantize(price, 100, "nearest"),
        {1299.0: 1300},
        "double",
    )


def test_safe_multiply_never_returns_negative_zero_or_infinity(spark):
    zero, overflow = evaluate(
        spark, lambda x: numeric.safe_multiply(x, F.lit(-2)), [0.0, 1e308], "double"
    )
    assert math.copysign(1, zero) == 1
    assert overflow is None


@pytest.mark.parametrize(
    ("description", "parsed", "repaired", "flags"),
    [
        (
            "3 (2 bedrooms, 1 other), 1 bathroom, kitchen diner",
            (3, 2, 1),
            (3, 2, 1),
            "diner",
        ),
        ("1 room, 1 bathroom, kitchen nook", (None, 0, 0), (1, 1, 0), "nook"),
        (
            "2 rooms, 1 bathroom, open kitchen and kitchen nook",
            (2, 0, 0),
            (2, 1, 1),
            "open nook",
        ),
        (
            "5+ (4 bedrooms, 3 others), semi-habitable kitchen",
            (None, 4, 3),
            (7, 4, 3),
            "semi",
        ),
        ("2 (2 bedrooms, 8 others), 1 bathroom", (2, 2, 8), (2, 2, 8), "none"),
        ("advert 816751746316 (new), 2 rooms", (None, 0, 0), (0, 0, 0), "none"),
        ("0 rooms", (0, 0, 0), (0, 0, 0), "none"),
        (None, (None, 0, 0), (0, 0, 0), "none"),
    ],
)
def test_parses_and_repairs_room_counts(spark, description, parsed, repaired, flags):
    df = with_description_fields(
        create_small_df(spark, [(description,)], "description string")
    )
    row = df.first()
    assert tuple(row[name] for name in descriptions.ROOM_COUNTS) == parsed
    assert {name for name in descriptions.KITCHEN_FLAGS if row[name]} == {
        f"kitchen_{flag}" for flag in flags.split()
    }
    assert with_repaired_rooms(df).select(*descriptions.ROOM_COUNTS).first() == repaired


def test_description_regexes_match_python_unicode_semantics(spark):
    def parse_in_python(description: str) -> tuple:
        lowered = description.lower()

        def extract_count(pattern: str, default: int | None) -> int | None:
            match = re.search(f"([0-9]+){pattern}", lowered)
            return int(match[1]) if match and len(match[1]) <= 9 else default

        return (
            extract_count(r"\s*(?:rooms|\()", None),
            extract_count(r"\+*\s*bathroom", 0),
            int(bool(re.search(r"\bkitchenette\b", lowered))),
            int(bool(re.search(r"\bsemi[-\s]?habitable kitchen\b", lowered))),
            bool(re.search(r"\b1 room\b", lowered)),
        )

    texts = generate_texts(
        [
            *(
                "1",
                "0",
                "23456",
                "\u0663",
                "\xb2",
                " ",
                "\xa0",
                " ",
                "\n",
                "+",
                "(",
                "-",
                "_",
            ),
            *(
                "\xe9",
                "\u0301",
                "\U00010400",
                "\U0001f600",
                " room",
                "ROOMS",
                "bathroom",
            ),
            *("kitchenette", "semi", "habitable kitchen", "semihabitable kitchen"),
        ]
    )
    fields = (
        "total_rooms",
        "num_bathrooms",
        "kitchenette",
        "kitchen_semi",
        "says_single_room",
    )
    listings_df = create_small_df(
        spark, list(enumerate(texts)), "at int, description string"
    )
    parsed = collect_rows(with_description_fields(listings_df.repartition(2)), "at")
    assert [tuple(row[name] for name in fields) for row in parsed] == list(
        map(parse_in_python, texts)
    )


def test_tokenizers_progressively_normalize_amenities(spark):
    raw_text = "Balcony | window frames in double glass / PVCexposure south, east | double exposure"
    frames = "window frames in double glass / pvc"
    expected = {
        amenities.raw_pieces: {
            "balcony ",
            f" {frames}exposure south, east ",
            " double exposure",
        },
        amenities.unfused_tokens: {
            "balcony",
            frames,
            "exposure south, east",
            "double exposure",
        },
        amenities.direction_tokens: {
            "balcony",
            frames,
            "exposure_south",
            "exposure_east",
        },
        amenities.canonical_tokens: {
            *(
                "balcony",
                "window_double_glass",
                "window_pvc",
                "exposure_south",
                "exposure_east",
            )
        },
    }
    for tokenize, expected_tokens in expected.items():
        text_tokens, null_tokens = evaluate(spark, tokenize, [raw_text, None])
        assert sorted(text_tokens) == sorted(expected_tokens)
        assert null_tokens == [""]


def test_simple_amenity_tokens_and_flags_match_python_reference(spark):
    texts = generate_texts(
        ["|", "|", " ", "\t", "\xa0", "\u3000", "Shared", "shared ", "garden", "x"]
    )
    expected = [
        {" ".join(token.lower().split()) for token in raw.split("|")} for raw in texts
    ]
    tokens = evaluate(spark, amenities.canonical_tokens, texts)
    flags = evaluate(
        spark, lambda value: amenities.amenity_flag(value, "shared garden"), texts
    )
    assert list(map(sorted, tokens)) == list(map(sorted, expected))
    assert flags == [int("shared garden" in token_set) for token_set in expected]
    assert any(flags)


def test_handles_long_whitespace_and_digit_runs(spark):
    length = 500_000
    assert evaluate(spark, text.strip, ["a" + " " * length + "b "]) == [
        "a" + " " * length + "b"
    ]
    rooms = evaluate(
        spark, lambda t: descriptions.counts(t)["total_rooms"], ["1" * length + ", 3 ("]
    )
    assert rooms == [3]


def test_fold_place_name_removes_accents_and_punctuation(spark):
    names = [
        "Citt\xe0 Studi",
        "citt\u00e0",
        "p.ta d'oro",
        "a - b",
        "\xd8_\xdf 1",
        "\ud55c",
        "",
    ]
    decomposed = [unicodedata.normalize("NFD", name.lower()) for name in names]
    expected = [re.sub(r"[^\w\s]", "", name) for name in decomposed]
    assert evaluate(spark, text.fold_place_name, [*names, None]) == [*expected, None]


@pytest.mark.parametrize(
    ("start", "end", "kilometres"),
    [
        # The short-distance and nearly antipodal examples from Karney (2013).
        ((-30.12345, 0), (-30.12344, 0.00005), 0.004944208),
        ((-30, 0), (29.9, 179.8), 19989.832827610),
        # Quarter and half meridians, and one degree along the equator.
        ((0, 0), (90, 33), 10001.965729313),
        ((45.4642, 9.19), (-45.4642, -170.81), 20003.931458625),
        ((0, 0), (0, 180), 20003.931458625),
        ((0, 179.5), (0, -179.5), 111.319490793),
        ((45.4642, 9.19), (45.4642, 9.19), 0),
    ],
)
def test_distances_match_published_values(start, end, kilometres):
    (distance,) = distances_km(
        np.array([end[0]], float), np.array([end[1]], float), start
    )
    assert distance == pytest.approx(kilometres, abs=1e-8)


POINTS = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@given(POINTS, POINTS)
def test_distances_are_symmetric_and_close_to_haversine(start, end):
    def distance(a, b) -> float:
        return distances_km(np.array([a[0]]), np.array([a[1]]), b)[0]

    (lat1, lon1), (lat2, lon2) = np.radians(start), np.radians(end)
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    haversine_km = (
        2 * 6371 * np.arcsin(min(1, np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )
    assert distance(start, end) == pytest.approx(distance(end, start), abs=1e-6)
    assert distance(start, end) == pytest.approx(haversine_km, rel=0.006, abs=1e-6)


def test_distance_is_null_for_null_coordinate(spark):
    def distance_along_meridian(lat):
        return geodesic_distance(lat, F.lit(9.19), (45.4642, 9.19))

    distances = evaluate(spark, distance_along_meridian, [45.5642, None], "double")
    assert distances == [pytest.approx(11.1142, abs=1e-4), None]


@pytest.mark.parametrize(
    ("freedom", "exact"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (10**9, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, freedom, exact):
    t_values = [0.0, 1e-4, -0.7, 1.7, 1.96, -3.5]
    p_values = evaluate(
        spark, lambda t: student_two_sided_p(t, F.lit(freedom)), t_values, "double"
    )
    assert p_values == pytest.approx(list(map(exact, t_values)), rel=1e-6)


def test_negligible_p_value_is_zero(spark):
    assert_cases(
        spark,
        lambda t: student_two_sided_p(t, F.lit(10**6)),
        {37.3: 0, None: None},
        "double",
    )
