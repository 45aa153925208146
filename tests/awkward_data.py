"""Generate small test tables by randomly sampling edge-case listing values.

All data is synthetic, including the deliberately corrupted text and CSV lines.
Values repeat often so that the data covers ties, thresholds and all-null groups.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from rentloom.schema import DELIVERED_LISTING_SCHEMA
from tests.helpers import numbered

NAN, INF = float("nan"), float("inf")

VALUES = {
    "square_meters": [
        None,
        NAN,
        INF,
        0.0,
        -5.0,
        30.0,
        45.5,
        60.0,
        60.0,
        85.0,
        1 / 3,
        1200.0,
    ],
    "contract_type": [
        *(
            None,
            "",
            "rent",
            "Rent",
            "rent ",
            "type",
            "rent | 3+2",
            "rent | 3+2",
            "rent | 6+6",
        ),
        *(
            "rent | students (6 - 36 months)",
            'a.b `c` "d", 5% ${e}',
            "two\nlines",
            "\U0001f3e0",
        ),
        "\uff21",
    ],
    "availability": [
        *(
            None,
            None,
            "",
            "unknown",
            "available",
            "available",
            " Available\xa0",
            "AVAILABLE\t",
        ),
        *(
            "not available",
            "available now",
            "available from",
            "not available from 01/06/2024",
        ),
        *("available from 1/2/2024", "Available from\u2003 29/02/2024 \n"),
        "5/6/2023 available from",
        *(
            "available from 29/02/2023",
            "available from 31/04/2024",
            "available from 12/25/2023",
        ),
        *(
            "available from 31/12/2021",
            "available from 01/01/2022",
            "available from 31/12/2024",
        ),
        *(
            "available from 01/01/2025",
            "available from 02/01/2025",
            "available from 01/01/24",
        ),
        *(
            "available from 2024-01-01",
            "available from 01/01/0000",
            "available from 10/10/1582",
        ),
        *("available from 01/01/9999", "01/01/2030", "available from 001/01/2024"),
    ],
    "description": [
        *(
            None,
            "",
            "NA",
            "1 room, 1 bathroom, kitchen nook",
            "11 room flat",
            "1 roomy flat",
        ),
        *(
            "3 (2 bedrooms, 1 other), 1 bathroom, kitchen diner",
            "0 rooms",
            "3 rooms, 1 room free",
        ),
        *(
            "2 ROOMS, 1 BATHROOM, OPEN KITCHEN and kitchenette",
            "2\xa0rooms, open\xa0kitchen",
        ),
        "5+ (4 bedrooms, 3 others), 3+ bathrooms, semi-habitable kitchen",
        "2 (2 bedrooms, 8 others), 1 bathroom, unsuitable for disabled",
        "advert 816751746316 (private), 2 (1 bedroom, 9 others), semi\u2009habitable kitchen",
        "999999999 rooms, 999999999 bathrooms, 1234567890 bedrooms, semihabitable kitchen",
        "\xe9kitchenette, kitchenettes, reopen kitchen, kitchen nook_, \u0663 rooms",
        ' says "hi", \\ back\\"slash\r\nnew\rline\n\ttab \U0001f600 007 bedrooms ',
        "very long " * 3000 + "4 rooms, 2++ bathrooms, kitchenette",
    ],
    "conditions": [
        None,
        None,
        None,
        "good condition",
        "excellent",
        "new",
        "New",
        "",
        "\xe0 voir",
    ],
    "floor": [
        None,
        None,
        "Semi-basement",
        "Ground floor",
        "Mezzanine",
        "1",
        "9",
        "10",
        " 2",
        "",
    ],
    "elevator": [None, "yes", "yes", "no", "no", "Yes", ""],
    "energy_efficiency_class": [
        None,
        None,
        "a",
        "c",
        "d",
        "d",
        "g",
        "A",
        "unknown",
        "",
    ],
    "condominium_fees": [
        None,
        NAN,
        -INF,
        0.0,
        -0.0,
        50.0,
        75.5,
        100.0,
        100.0,
        180.0,
        2400.0,
    ],
    "zone": [
        *["centro"] * 10,
        *(
            None,
            "",
            "Centro",
            "zone_other",
            "citt\xe0 studi",
            "citta\u0300 studi",
            "p.ta romana",
        ),
        *(
            "nord - sud",
            "nowhere -\xa0sud",
            "a - b",
            "nord \u2013 sud",
            "off the map - nord",
        ),
        *(
            "far away",
            "no rents",
            "no floors",
            "nowhere",
            "twin",
            "\U0001f3e0",
            "\uff21",
        ),
    ],
}

RENTS = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    800.0,
    800.0,
    1000.0,
    1100.0,
    1200.0,
    1200.0,
    1500.5,
    24000.0,
]

AMENITIES = [
    *("balcony", "Balcony", "", " ", "full day concierge", "FULL  day\xa0concierge"),
    *("shared garden", "no shared garden", "centralized tv system"),
    *("full day concierge (weekdays)", "pets o.k."),
    *(
        "window frames in double glass / PVCexposure south, east",
        "double exposure",
        "metal door",
    ),
    *(
        "window frames in triple glass / wood",
        "exposure north-west",
        "window frames",
        '55" screen',
    ),
    *(
        "exposure south (window frames in metal) west",
        "caf\xe9",
        "\U0001f3ca",
        "\uff21",
    ),
]

GAZETTEER = [
    {"place": place, "lat": lat, "lon": lon}
    for place, lat, lon in [
        ("centro", 45.4642, 9.19),
        ("citta studi", 45.478, 9.227),
        ("twin", 45.478, 9.227),
        ("pta romana", 45.4642, 9.202),
        ("nord", 45.5642, 9.19),
        ("sud", 45.4, 9.18),
        ("a  b", 45.41, 9.11),
        ("off the map", 95.0, 9.0),
        ("nowhere", NAN, 9.0),
        ("far away", -33.87, 151.21),
        ("street 1", 90.0, 0.0),
        ("street 2", 0.0, -180.0),
        ("street 3", 45.5, 200.0),
    ]
]


def split(
    node: int,
    feature: str,
    threshold: float,
    yes_node: int,
    no_node: int,
    missing_node: int,
    **extra_fields,
) -> dict:
    children = {"yes_node": yes_node, "no_node": no_node, "missing_node": missing_node}
    return {
        "node": node,
        "feature": feature,
        "threshold": threshold,
        **children,
        **extra_fields,
    }


def leaf(node: int, value: float, cover: float = 1.0) -> dict:
    return {"node": node, "leaf_value": value, "cover": cover}


def _make_stump(feature: str, threshold: float, gain: float | None) -> list[dict]:
    return [
        split(0, feature, threshold, 1, 2, 2, gain=gain),
        leaf(1, -0.25, 3),
        leaf(2, 1.5, 1),
    ]


_TREES = [
    [leaf(0, 33.3)],
    [
        leaf(9, 4.0, 2),
        split(5, "floor_num", 0.5, 7, 9, 7, gain=2.0, cover=5),
        split(0, "square_meters", 60.0, 3, 5, 5, gain=8.0, cover=10),
        leaf(3, -3.0, 5),
        leaf(7, 2.0, 3),
    ],
    _make_stump("square_meters", 30.0, 4.0),
    _make_stump("distance_to_duomo_km", 2.0, None),
    *(
        _make_stump(feature, 0.5, 2.0)
        for feature in (
            *("amenity_balcony", "amenity_Balcony", "amenity_", "amenity_pets o.k."),
            *(
                "amenity_rare 1",
                "contract_rent",
                "contract_Rent",
                "contract_",
                "contract_type",
            ),
            *(
                "contract_two\nlines",
                'contract_a.b `c` "d", 5% ${e}',
                "contract_only later",
            ),
            *("y", "listing_id", "amenities", "Square_Meters", "message_id"),
        )
    ),
]
MODEL = [{"tree_id": 100 - index, "nodes": nodes} for index, nodes in enumerate(_TREES)]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "train_raw": [
            {"listing_id": 2**40 - 7 * i, **_make_labelled_listing(rng)}
            for i in range(400)
        ],
        "test_raw": [
            {"listing_id": i, "w": 1.0, **_make_listing(rng, True)}
            for i in range(-5, 115)
        ],
        "listing_feed": _make_feed(rng),
        "delivery_lines": _make_delivery_lines(rng),
        "gazetteer": GAZETTEER,
        "saved_model": MODEL,
    }


def make_learnable_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case listings whose rents, except a few invalid ones, depend on area and zone.

    The last ten test listings duplicate the first ten under new IDs.
    """
    rng = random.Random(seed)

    def make_row(with_drift: bool) -> dict:
        listing = _make_listing(rng, with_drift)
        area = rng.uniform(25, 150)
        rent = area * (30 if listing["zone"] == "centro" else 18) + rng.gauss(200, 40)
        listing["square_meters"] = (
            area if rng.random() < 0.96 else rng.choice([None, NAN])
        )
        return {"y": rent if rng.random() < 0.96 else rng.choice(RENTS[:5]), **listing}

    train = [make_row(False) for _ in range(1000)]
    test = [make_row(True) for _ in range(200)]
    return {
        "train_raw": numbered(*train),
        "test_raw": numbered(*test, *test[:10]),
        "gazetteer": GAZETTEER,
    }


def _make_listing(rng: random.Random, with_drift: bool = False) -> dict:
    listing = {name: rng.choice(values) for name, values in VALUES.items()}
    amenities = rng.choices(AMENITIES, k=rng.randrange(7))
    if rng.random() < 0.2:
        amenities.append(f"rare {rng.randrange(9 if with_drift else 6)}")
    listing["other_features"] = (
        rng.choice([" | ", "|", " |\t"]).join(amenities) if amenities else None
    )
    if rng.random() < 0.15:
        listing["zone"] = f"street {rng.randrange(25 if with_drift else 15)}"
    if with_drift and rng.random() < 0.1:
        listing["contract_type"] = "only later"
    if listing["zone"] == "no floors":
        listing |= {"floor": None, "energy_efficiency_class": None, "conditions": None}
    return listing


def _make_labelled_listing(rng: random.Random) -> dict:
    listing = _make_listing(rng)
    return {
        "y": None if listing["zone"] == "no rents" else rng.choice(RENTS),
        "w": 1.0,
        **listing,
    }


def _make_feed(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2024, 1, 1, 23, 30) + timedelta(hours=hours)
        for hours in (0, 1, 30, 200)
    ]
    messages = [
        {
            "message_id": message_id,
            "listing_id": 100 if rng.random() < 1 / 3 else rng.randrange(90, 150),
            "posted_at": rng.choice([None, *timestamps]),
            "received_at": rng.choice(timestamps) + timedelta(days=10),
            **_make_listing(rng, True),
        }
        for message_id in range(150)
    ]
    messages += rng.choices(messages, k=30)
    rng.shuffle(messages)
    return messages


def _make_delivery_lines(rng: random.Random) -> list[dict]:
    header = ",".join(DELIVERED_LISTING_SCHEMA.names)
    numeric_strings = [
        " 12.5 ",
        "+1e3",
        ".5",
        "5.",
        "-0",
        "1e999",
        "1,5",
        "1d",
        "0x1F",
        " ",
        "N/A",
        " NA",
    ]
    corruptions = [
        *[lambda line: line] * 8,
        lambda line: line[: len(line) // 2],
        lambda line: line + ",",
        lambda line: line + '"',
        lambda line: line.replace('"', ""),
        lambda line: line.replace(',"', ', "', 1),
        lambda line: "",
        lambda line: header,
    ]
    rows = []
    for file_name, n_records in (("a.csv", 150), ("b.csv", 20), ("only_header.csv", 0)):
        file_lines = [header]
        for _ in range(n_records):
            listing = _make_labelled_listing(rng)
            if rng.random() < 0.4:
                listing["w"] = rng.choice(numeric_strings)
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )
            writer.writerow(listing[name] for name in DELIVERED_LISTING_SCHEMA.names)
            file_lines.append(
                rng.choice(corruptions)(buffer.getvalue().removesuffix("\r\n"))
            )
        for line_no, line in enumerate(file_lines, start=1):
            rows.append(
                {
                    "line_id": len(rows),
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": line,
                }
            )
    return rows
