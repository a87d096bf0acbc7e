"""Tests for the line parsers. All malformed input lines are synthetic."""

import json

from starcast.schema import FLAG_ATTRIBUTES, PAIR_KEYS, USER_FIELDS
from starcast.sources import parsers
from tests.support import make_dataframe, collect_sorted_rows


def parse_and_collect(spark, parser, lines, *columns):
    parsed_df = parser(
        make_dataframe(spark, "rating_lines", [(line,) for line in lines])
    )
    return [
        row[1:] for row in collect_sorted_rows(parsed_df, "seq", "status", *columns)
    ]


def test_parse_ratings_validates_lines(spark):
    cases = {
        "who,what,stars": ("header", None, None, None),
        "u,b,4": ("ok", "u", "b", 4.0),
        " \tu , b, -.5e1 ,more,fields\r": ("ok", "u ", " b", -5.0),
        '"u",b,9.': ("ok", '"u"', "b", 9.0),
        "who,what,stars ": ("bad_stars", None, None, None),
        **dict.fromkeys(
            ["", "u", "u;b;4", ",b,4", "u,,4"], ("missing_id", None, None, None)
        ),
        **{
            f"u,b{suffix}": ("bad_stars", None, None, None)
            for suffix in (
                "",
                ",",
                ",NaN",
                ",inf",
                ",1e999",
                ",4d",
                ",0x4",
                ",1_0",
                ",\t4",
                ",٤",
            )
        },
    }
    lines = [*cases, "who,what,stars"]
    expected = [*cases.values(), cases["who,what,stars"]]
    assert (
        parse_and_collect(spark, parsers.parse_ratings, lines, *PAIR_KEYS, "stars")
        == expected
    )


def test_parse_requests_treats_stars_as_optional(spark):
    lines = ["user_id,business_id", "u,b", "u,b,n/a", "u,b,2", "u"]
    assert parse_and_collect(spark, parsers.parse_requests, lines, "stars") == [
        ("header", None),
        ("ok", None),
        ("ok", None),
        ("ok", 2.0),
        ("missing_id", None),
    ]


def test_parse_reviews_validates_lines(spark):
    valid = '{"user_id":"u","stars":4.5,"useful":null,"funny":1e2,"cool":0}'
    malformed = [
        *(
            "",
            "null",
            "5",
            '"text"',
            f"[{valid}]",
            valid[:-1],
            valid[:-1] + ',"text":"cut',
        ),
        *(
            valid + "x",
            valid + "}",
            valid + "]",
            valid + valid,
            f"{valid},{valid}",
            valid[:-1] + ",}",
        ),
        *(
            valid.replace('"', "'"),
            valid.replace("4.5", "NaN"),
            valid.replace("4.5", "many"),
        ),
        *(valid + '],"x":[1', valid + '],"objects":[' + valid, valid + "]}"),
    ]
    missing_id = ["{}", valid.replace('"u"', "7"), valid.replace("user_id", "USER_ID")]
    bad_field = [valid.replace("cool", "Cool")]
    bad_field += [valid.replace("4.5", value) for value in ('"4"', "true", "[4]", "{}")]
    duplicate_key_objects = ['{"a":1,"a":2}', '{"b":{"a":1,"a":2},"stars":3}']
    bad_field += [valid.replace("4.5", value) for value in duplicate_key_objects]
    cases = {
        valid: ("ok", "u", 4.5, None, 100.0),
        f" {valid.replace(':', ' : ')}\r": ("ok", "u", 4.5, None, 100.0),
        valid.replace('"u"', '"\\u00e9 "'): ("ok", "é ", 4.5, None, 100.0),
        valid[:-1] + ',"stars":2,"x":{"y":1,"y":2}}': ("ok", "u", 2.0, None, 100.0),
        **dict.fromkeys(malformed, ("malformed", *[None] * 4)),
        **dict.fromkeys(missing_id, ("missing_id", *[None] * 4)),
        **dict.fromkeys(bad_field, ("bad_field", *[None] * 4)),
    }
    columns = ["user_id", "r_stars", "r_useful", "r_funny"]
    assert (
        dict(
            zip(cases, parse_and_collect(spark, parsers.parse_reviews, cases, *columns))
        )
        == cases
    )


def test_parse_users_requires_every_field(spark):
    record = {"user_id": "u", **dict.fromkeys(USER_FIELDS, 1)}
    lines = [
        json.dumps({k: v for k, v in record.items() if k != omitted})
        for omitted in USER_FIELDS
    ]
    assert set(parse_and_collect(spark, parsers.parse_users, lines)) == {("bad_field",)}


def test_parse_businesses_extracts_attributes(spark):
    cases = {
        "null": (0, 0),
        "{}": (0, 0),
        '"HasTV"': (0, 0),
        '"{\\"HasTV\\":\\"True\\"}"': (0, 0),
        '[{"HasTV":"True"}]': (0, 0),
        '{"RestaurantsPriceRange2":" 3 ","HasTV":"True"}': (3, 1),
        '{"RestaurantsPriceRange2":2,"HasTV":"False"}': (2, 0),
        '{"RestaurantsPriceRange2":2.0,"HasTV":true}': (0, 0),
        '{"RestaurantsPriceRange2":"None","hastv":"True"}': (0, 0),
        '{"RestaurantsPriceRange2":3000000000,"HasTV":"True "}': (0, 0),
        '{"RestaurantsPriceRange2":true,"Other":{"x":1},"HasTV":"True"}': (0, 1),
        '{"HasTV":"False","Other":{"x":1,"x":2},"HasTV":"True"}': (0, 1),
        '{"Caters":[{"x":1,"x":2}],"RestaurantsPriceRange2":4,"HasTV":"True"}': (4, 1),
    }
    lines = [
        f'{{"business_id":"b","stars":"4","attributes":{attrs}}}' for attrs in cases
    ]
    result = parse_and_collect(
        spark, parsers.parse_businesses, lines, "b_stars", "b_price_range", "b_has_tv"
    )
    assert dict(zip(cases, result)) == {
        attrs: ("ok", 0, *expected) for attrs, expected in cases.items()
    }


def test_parse_businesses_maps_each_flag_to_its_own_column(spark):
    lines = [
        json.dumps({"business_id": "b", "attributes": {k: "True"}})
        for k in FLAG_ATTRIBUTES
    ]
    result = parse_and_collect(
        spark, parsers.parse_businesses, lines, *FLAG_ATTRIBUTES.values()
    )
    indices = range(len(FLAG_ATTRIBUTES))
    assert result == [("ok", *(float(i == j) for j in indices)) for i in indices]
