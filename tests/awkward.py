"""Small test tables randomly sampled from edge-case values. All names and texts are synthetic.

The value pools are deliberately small to produce duplicate keys and exercise every tie-breaker.
"""

import json
import random
import unicodedata
from datetime import date, timedelta

from tests.support import utc

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

HOTEL_IDS = [
    None,
    "",
    " 1",
    "é",
    "\N{HOTEL}",
    "\N{FULLWIDTH TILDE}",
    *map(str, range(1, 40)),
]
CITIES = [None, "", "Lam Vịnh Khuê", " LAM VINH KHUE ", "Đà Lạt", "Date Line", "Pole"]
CITIES.append(unicodedata.normalize("NFD", CITIES[2]))
NAMES = [
    None,
    "",
    " ",
    "Sea Inn",
    "SEA-INN!",
    f"{NBSP}Sea Inn ",
    "Nhà Mây",
    "Pole hotel",
    "---",
]
LANGUAGES = [
    None,
    "",
    "??",
    "en",
    "en",
    "EN\n",
    "en-US",
    "English",
    "vi",
    f"{NBSP}vi",
    " VI-vn ",
]
LANGUAGES += ["fr", "fr_CA", "zhCN", "zh-TW", "ko", "-", "abcde", "é"]
SCORES = [None, None, -1.0, -0.9, -0.31, -0.3, -0.0, 0.0, 0.1, 0.3, 0.31, 1.0]
TIMESTAMPS = [
    utc(1969, 12, 31, 23, 59, 59, 999_999),
    utc(2025, 1, 31, 23, 59, 59),
    utc(2025, 2, 1),
    utc(2025, 9, 23, 23, 59, 59, 999_999),
]
WORDS = """
    good GOOD Good! bad BAD "dirty" clean, very VERY barely not never wasn't but BUT
    the room ... ?? !
    :) check-in a_b 42 tốt TỐT tốt, không hài lòng tuyệt vời buồn tệ tệ! rất phòng đẹp 部屋 방 𐐀𐐨 🌴
""".split()
WORDS.append(unicodedata.normalize("NFD", "không tốt"))
ASPECTS = [
    None,
    "",
    "n/a",
    "[]",
    "{}",
    '{"rooms": 4, "service": 1}',
    '{"rooms": 2, "rooms": 5, "value": 3, "value": null}',
    '{"Rooms": "4", " rooms ": 3, "spa": 4.0, "gym": 4e0, "bar": 6, "": 2}',
    '{"a\\"b": 1, "nested": {"rooms": 1, "rooms": 2}, "list": [1], "note": "x\\": 3, \\\\"}',
    '{"rooms": 4} trailing',
    '{"rooms": 4, "service"',
    "{'rooms': 4}",
    '[{"rooms": 4}]',
]
RAW_IDS = [
    None,
    "",
    " ",
    "1",
    "1.0",
    " 2.00 ",
    f"3{NBSP}",
    "4.5",
    "007",
    "-5.0",
    "id",
    "77",
    "78",
]
RAW_INTEGERS = [
    None,
    "",
    "5",
    "4",
    "1",
    "+3",
    "-2",
    "5.0",
    " 2 ",
    "4.5",
    "1e1",
    "five",
    "٥",
    "9" * 20,
]
RAW_DATES = [
    None,
    " ",
    "2024-02-29",
    "2025-02-29",
    " 2025-03-01 ",
    "2025-3-1",
    "2025-03",
    "0000-01-01",
]
RAW_DATES += [
    "2025-03-01T23:59:59",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00",
    "14/03/2025",
]
RAW_COORDINATES = [
    None,
    "",
    "16",
    "16.",
    ".5",
    "-1.605E+01",
    " 108.25\t",
    "16,05",
    "NaN",
    "Infinity",
]
RAW_COORDINATES += [
    "1e999",
    "1d",
    "0x1p3",
    "0.0000004",
    "-0.0000004",
    "100.0000005",
    "1e20",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(row_factory, count: int, duplicates: int = 0) -> list[dict]:
        rows = [row_factory(rng) for _ in range(count)]
        return rows + rng.choices(rows, k=duplicates)

    return {
        "raw_hotels": generate_rows(_generate_raw_hotel, 60),
        "raw_reviews": generate_rows(_generate_raw_review, 200),
        "hotels_core": generate_rows(_generate_hotel, 90, duplicates=10),
        "hotel_reviews": generate_rows(_generate_review, 600, duplicates=60),
        "prior_metrics": [
            {
                "hotel_id": str(n),
                "review_count": rng.randint(0, 12),
                "average_rating": rng.choice([None, 4.5]),
            }
            for n in range(20, 50)
        ],
        "score_updates": generate_rows(_generate_score_update, 200, duplicates=20),
        "hotel_photos": generate_rows(_photo, 250, duplicates=30),
        "photo_searches": generate_rows(_generate_photo_search, 70),
        "english_lexicon": [
            {"term": term, "kind": kind, "weight": weight}
            for kind, weights in {
                "valence": {"good": 1.9, "bad": -1.9, "dirty": -2.2, "clean": 0.2},
                "booster": {"very": 0.293, "barely": -0.293},
                "negator": {"not": -0.74, "never": -0.74, "wasn't": -0.5},
            }.items()
            for term, weight in weights.items()
        ],
        "phrase_lexicon": [
            {"phrase": phrase, "weight": weight}
            for phrase, weight in {
                "tốt": 1.0,
                "không tốt": -1.3,
                "tốt tốt": 0.4,
                "rất không tốt": -2.0,
                "phòng đẹp": 0.7,
                "tệ": -0.9,
            }.items()
        ],
    }


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", f" {WIDE_SPACE}\n", 'a, "b"\r\n\\"c\\'])
    separator = rng.choice([" ", " ", "\r\n", NBSP, WIDE_SPACE])
    return separator.join(rng.choices(WORDS, k=rng.randint(1, 25)))


def _generate_date(rng: random.Random) -> date | None:
    if rng.random() < 0.1:
        return rng.choice([None, date(1970, 1, 1), date(1969, 12, 29)])
    return date(2025, 1, 28) - timedelta(days=rng.randint(0, rng.choice([5, 120, 900])))


def _generate_review_id(rng: random.Random) -> str | None:
    return (
        rng.choice([None, "", "1"]) if rng.random() < 0.15 else str(rng.randint(1, 250))
    )


def _generate_raw_hotel(rng: random.Random) -> dict:
    return {
        "locationid": rng.choice(RAW_IDS),
        "name": rng.choice(NAMES),
        "parentgeo": rng.choice(CITIES),
        "parentgeoid": rng.choice(RAW_IDS),
        "latitude": rng.choice(RAW_COORDINATES),
        "longitude": rng.choice(RAW_COORDINATES),
    }


def _generate_raw_review(rng: random.Random) -> dict:
    return {
        "id": rng.choice([*RAW_IDS, *[str(rng.randint(200, 400))] * 20]),
        "locationid": rng.choice([*RAW_IDS, "unlisted"]),
        "userid": rng.choice(RAW_IDS),
        "username": rng.choice([None, "", " padded ", "#hash"]),
        "language": rng.choice(LANGUAGES),
        "rating": rng.choice(RAW_INTEGERS),
        "additionalratings": rng.choice(ASPECTS),
        "createddate": rng.choice(RAW_DATES),
        "helpfulvotes": rng.choice([*RAW_INTEGERS, str(2**63 - 1), str(2**63)]),
        "title": _text(rng),
        "text": _text(rng),
        "staydate": rng.choice(RAW_DATES),
        "triptype": rng.choice([None, "", "SOLO", "ends in\r", '"']),
    }


def _generate_hotel(rng: random.Random) -> dict:
    city = rng.choice(CITIES)
    lat_offset = rng.uniform(-0.003, 0.003)
    lon_offset = rng.uniform(-0.003, 0.003)
    city_coordinates = {
        "Date Line": (
            lat_offset,
            180 - lon_offset if lon_offset > 0 else -180 - lon_offset,
        ),
        "Pole": (90 - abs(lat_offset), rng.uniform(-180, 180)),
    }.get(city, (16 + lat_offset, 108 + lon_offset))
    edge_case_coordinates = [
        (None, 108.0),
        (0.0, 0.0),
        (0.0, 5.0),
        (108.0, 16.0),
        (16.0, 108.0),
        (17.0, 108.0),
        (200.0, 9.0),
    ]
    latitude, longitude = (
        rng.choice(edge_case_coordinates) if rng.random() < 0.3 else city_coordinates
    )
    return {
        "hotel_id": rng.choice(HOTEL_IDS),
        "name": rng.choice(NAMES),
        "parent_geo": city,
        "parent_geo_id": rng.choice([None, "1"]),
        "latitude": latitude,
        "longitude": longitude,
        "average_rating": rng.choice([None, 3.5]),
        "review_count": rng.choice([None, 8]),
    }


def _generate_review(rng: random.Random) -> dict:
    return {
        "review_id": _generate_review_id(rng),
        "hotel_id": (
            "1" if rng.random() < 1 / 3 else rng.choice([*HOTEL_IDS[:32], "unlisted"])
        ),
        "user_id": rng.choice([None, "", *map(str, range(40))]),
        "language": rng.choice(LANGUAGES),
        "rating": rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 50, -1]),
        "additional_ratings": rng.choice(ASPECTS),
        "created_date": _generate_date(rng),
        "helpful_votes": rng.choice([None, -1, 0, 0, 2]),
        "text": _text(rng),
        "stay_date": _generate_date(rng),
        "trip_type": rng.choice([None, "", " ", "SOLO", f" solo{NBSP}", "Family"]),
        "sentiment_score": rng.choice(SCORES),
        "ingested_at": (
            utc(2025, 9, 24) if rng.random() < 0.01 else rng.choice(TIMESTAMPS)
        ),
    }


def _generate_score_update(rng: random.Random) -> dict:
    return {
        "review_id": rng.choice(
            [_generate_review_id(rng), _generate_review_id(rng), "unknown"]
        ),
        "sentiment_score": rng.choice(SCORES),
        "scored_at": rng.choice(TIMESTAMPS),
    }


def _photo(rng: random.Random) -> dict:
    return {
        "photo_id": rng.choice([None, "", "a", "b", "B"]),
        "hotel_id": rng.choice(["1"] * 10 + HOTEL_IDS[1:25] + ["unlisted"]),
        "query_used": rng.choice(["Sea Inn", "hotel interior"]),
        "result_rank": rng.randint(1, 2),
        "url_regular": rng.choice(
            [None, None, "", *(f"https://img.example/{n}" for n in range(4))]
        ),
        "photographer_name": rng.choice([None, "Ann Other", "An Other"]),
        "photographer_username": rng.choice([None, "ann", "Ann"]),
        "likes": rng.choice([None, -1, 0, 7]),
        "fetched_at": rng.choice(TIMESTAMPS[:2]),
        "is_fallback": rng.random() < 0.8,
    }


def _generate_photo_search(rng: random.Random) -> dict:
    name = rng.choice(NAMES[3:])
    city = rng.choice(CITIES[1:])
    results = rng.choices(
        [
            {},
            {"id": None, "urls": None, "user": None, "links": None, "likes": None},
            {
                "id": "p",
                "urls": {"regular": "https://img.example/p"},
                "likes": 3,
                "extra": [1],
            },
            {
                "id": "q",
                "user": {"name": 'Mây "Q"', "username": "q"},
                "links": {"html": "h"},
                "color": "",
            },
        ],
        k=rng.randint(1, 5),
    )
    valid_body = json.dumps({"total": len(results), "results": results})
    unusable_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"results": []}',
        '{"results": null}',
        '{"results": "x"}',
    ]
    unusable_bodies += [
        '{"results": {"id": "p"}}',
        valid_body[:-1],
        valid_body + "]",
        valid_body + valid_body,
        f"[{valid_body}]",
        "<html>",
    ]
    queries = [f"{name} {city}"] * 4 + [name, f"{city} hotel", "hotel interior"]
    return {
        "query_text": rng.choice(queries).strip(),
        "requested_at": rng.choice(TIMESTAMPS),
        "status_code": rng.choice([None, 403, 200, 200, 200, 200]),
        "body": valid_body if rng.random() < 0.4 else rng.choice(unusable_bodies),
    }
