"""A small synthetic dataset covering data skew and data quality issues."""

import json
import random
from datetime import datetime, timedelta, timezone

from starcast.schema import FLAG_ATTRIBUTES, PRICE_ATTRIBUTE, REVIEW_FIELDS, USER_FIELDS

NAN, INF = float("nan"), float("inf")
EDGE_CASE_IDS = [
    "",
    " lead",
    "trail ",
    "Case",
    "case",
    'quo"te',
    "com,ma",
    "#hash",
    "back\\",
    "é",
    "😀",
]
USERS = [f"u{i}" for i in range(50)] + EDGE_CASE_IDS
BUSINESSES = [f"b{i}" for i in range(25)] + EDGE_CASE_IDS
LONG_TAIL = [f"tail{i}" for i in range(150)]


def generate_messy_tables() -> dict[str, list]:
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    requests = _generate_requests(rng)
    scored_requests = [request for request in requests if rng.random() < 0.3] + [
        ("nobody", "asked", None)
    ]
    return {
        "ratings": ratings,
        "rating_requests": requests,
        "past_scores": [
            (
                scorer,
                user,
                business,
                rng.choice([None, NAN, -2.0, 4.0, *[rng.uniform(0, 6)] * 6]),
            )
            for user, business, _ in scored_requests
            for scorer in ("model", "cf", "007")
            if rng.random() < 0.9
        ]
        + [("silent", "u1", "b1", None)],
        "user_profiles": [
            _generate_user(rng, user) for user in rng.choices([*USERS, None], k=90)
        ],
        "businesses": [
            _generate_business(rng, b)
            for b in rng.choices([*BUSINESSES, "hot", None], k=60)
        ],
        "reviews": _generate_reviews(rng),
        "rating_lines": _generate_csv_lines(rng, 150),
        "request_lines": _generate_csv_lines(rng, 40),
        "user_lines": _generate_json_lines(
            [_generate_user(rng, f"u{rng.randrange(35, 60)}") for _ in range(25)]
        ),
        "business_lines": _generate_json_lines(
            [_generate_business(rng, f"b{rng.randrange(15, 32)}") for _ in range(20)]
        ),
        "review_lines": _generate_json_lines(
            [_generate_review(rng, f"u{rng.randrange(30, 65)}") for _ in range(25)]
        ),
    }


def _random_stars(rng: random.Random) -> float | None:
    return rng.choice([None, NAN, INF, 0.0, 3.5, 7.0] + [1.0, 2.0, 3.0, 4.0, 5.0] * 12)


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (rng.choice([*USERS, None]), rng.choice([*BUSINESSES, None]))
        for _ in range(380)
    ]
    pairs += [(user, "hot") for user in USERS + [f"fan{i}" for i in range(200)]]
    pairs += [("bot", business) for business in BUSINESSES + LONG_TAIL]
    pairs += [
        (bot, b)
        for bot in ("bot2", "bot3")
        for b in rng.sample(BUSINESSES + LONG_TAIL, 45)
    ]
    pairs += [(rng.choice(USERS), business) for business in LONG_TAIL[5:]]
    rows = [(*pair, _random_stars(rng)) for pair in pairs]
    rows += [
        (f"regular{u}", f"copy{b}", 1.0 + (u * b) % 5)
        for u in range(3)
        for b in range(15)
    ]
    rows += [
        (f"walker{b + u}", f"chain{b * 7 % 20}", 4.0)
        for b in range(20)
        for u in range(3)
    ]
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    users = [*USERS, "stranger", None]
    businesses = [*BUSINESSES, "hot", "unopened", None]
    pairs = [(rng.choice(users), rng.choice(businesses)) for _ in range(150)]
    pairs += [
        (bot, b)
        for bot in ("bot", "bot2")
        for b in BUSINESSES + LONG_TAIL[::3] + ["copy1"]
    ]
    pairs += [(f"fan{i}", "hot") for i in range(170, 230)] + [("stranger", "unopened")]
    return [(*pair, _random_stars(rng)) for pair in pairs] + [("u1", "hot", 4.0)] * 60


def _generate_user(rng: random.Random, user_id: str | None) -> dict:
    counts = {field: rng.choice([None, 0, 0, 1, 5, 900]) for field in USER_FIELDS}
    return {
        "user_id": user_id,
        **counts,
        "average_stars": _random_stars(rng),
        "compliment_cute": None,
    }


def _generate_business(rng: random.Random, business_id: str | None) -> dict:
    flag_values = ["True", "True", "False", "true", "True ", None]
    attributes = {
        key: rng.choice(flag_values)
        for key in [*FLAG_ATTRIBUTES, "hastv"][rng.randrange(5) :]
    }
    attributes[PRICE_ATTRIBUTE] = rng.choice(
        ["1", "4", " 3 ", "2.5", "None", "", "9999999999"]
    )
    return {
        "business_id": business_id,
        "review_count": rng.choice([None, 3, 40]),
        "stars": _random_stars(rng),
        "is_open": rng.choice([None, 0, 1]),
        "latitude": rng.choice([None, NAN, rng.uniform(-90, 90)]),
        "longitude": rng.uniform(-180, 180),
        "attributes": rng.choice([None, {}, attributes, attributes, attributes]),
    }


def _generate_review(rng: random.Random, user_id: str | None) -> dict:
    votes = {field: rng.choice([None, 0, 1, 2]) for field in REVIEW_FIELDS}
    return {"user_id": user_id, **votes, "stars": _random_stars(rng)}


def _generate_reviews(rng: random.Random) -> list[dict]:
    month_boundary = datetime(2022, 3, 1, tzinfo=timezone.utc)
    timestamps = [
        None,
        *(month_boundary + timedelta(hours=hours) for hours in (-900, -1, 0, 1, 900)),
    ]
    reviews = [
        {
            **_generate_review(rng, rng.choice([*USERS, None])),
            "review_id": rng.choice([None, *[f"r{i}"] * 9]),
            "business_id": rng.choice([*BUSINESSES[:5], "hot", "hot", None]),
            "review_ts": rng.choice(timestamps),
        }
        for i in range(90)
    ]
    return reviews + [{**review, "useful": 9} for review in reviews[:15]]


def _generate_csv_lines(rng: random.Random, n_lines: int) -> list[tuple]:
    header = "user_id,business_id,stars"
    suffixes = [
        ",5.0",
        ",4",
        ", 3.0",
        ",2e0,extra",
        ",1 \t",
        ",2.5",
        ",n/a",
        ",NaN",
        ",",
        "",
    ]
    lines = [
        f"u{rng.randrange(35, 60)},b{rng.randrange(18, 30)}{rng.choice(suffixes)}"
        for _ in range(n_lines)
    ]
    lines += [
        "",
        header,
        "u1;b1;5",
        ",b1,5",
        "u1,,5",
        "  u1, b1,5",
        "u1,chain0,3",
        "u2,copy3,1",
    ]
    lines += [f"walker{i},newcomer,5" for i in (4, 5, 6)]
    rng.shuffle(lines)
    return [(line,) for line in [header, *lines]]


def _generate_json_lines(records: list[dict]) -> list[tuple]:
    lines = [
        json.dumps(r).replace("NaN", '"NaN"').replace("Infinity", "true")
        for r in records
    ]
    return [
        (line,) for line in [*lines, "", "null", f"[{lines[0]}]", lines[1][:-9], "{}"]
    ]
