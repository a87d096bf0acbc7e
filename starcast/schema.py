"""Declared table schemas and the names of the 39 model features."""

PAIR_KEYS = ["user_id", "business_id"]
BUSINESS_PAIR_KEYS = ["business_id_1", "business_id_2"]
# Composite key for tables that hold both users and businesses; ``kind`` is the entity type.
ENTITY_KEYS = ["kind", "entity_id"]

# Numeric fields of a user record, in feature order.
USER_FIELDS = (
    "useful",
    "compliment_hot",
    "fans",
    "review_count",
    "average_stars",
    "compliment_funny",
    "compliment_more",
    "compliment_cool",
    "compliment_profile",
    "compliment_note",
    "compliment_cute",
    "compliment_list",
    "compliment_plain",
    "compliment_writer",
    "compliment_photos",
)

# Numeric fields of a business record, its price attribute, and its boolean attributes mapped to
# their column names, in feature order.
BUSINESS_FIELDS = ("review_count", "stars", "is_open", "latitude", "longitude")
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"
FLAG_ATTRIBUTES = {
    "BusinessAcceptsCreditCards": "b_business_accepts_credit_cards",
    "BikeParking": "b_bike_parking",
    "OutdoorSeating": "b_outdoor_seating",
    "RestaurantsGoodForGroups": "b_restaurants_good_for_groups",
    "RestaurantsDelivery": "b_restaurants_delivery",
    "Caters": "b_caters",
    "HasTV": "b_has_tv",
    "RestaurantsReservations": "b_restaurants_reservations",
    "RestaurantsTableService": "b_restaurants_table_service",
    "ByAppointmentOnly": "b_by_appointment_only",
    "RestaurantsTakeOut": "b_restaurants_take_out",
    "AcceptsInsurance": "b_accepts_insurance",
    "WheelchairAccessible": "b_wheelchair_accessible",
    "GoodForKids": "b_good_for_kids",
}

# Numeric fields of a review, in feature order.
REVIEW_FIELDS = ("stars", "useful", "funny", "cool")

USER_FEATURES = tuple(f"u_{field}" for field in USER_FIELDS)
BUSINESS_FEATURES = (
    *(f"b_{field}" for field in BUSINESS_FIELDS),
    "b_price_range",
    *FLAG_ATTRIBUTES.values(),
)
REVIEW_FEATURES = tuple(f"r_{field}" for field in REVIEW_FIELDS)
FEATURES = USER_FEATURES + BUSINESS_FEATURES + REVIEW_FEATURES

_RAW_LINE_SCHEMA = "seq bigint, raw_line string"
_USER_COLUMNS = ", ".join(
    f"{field} {'double' if field == 'average_stars' else 'bigint'}"
    for field in USER_FIELDS
)

# ``seq`` is a row's position in its source file. It is unique per table; higher means later.
TABLE_SCHEMAS = {
    "ratings": "seq bigint, user_id string, business_id string, stars double",
    "rating_requests": "user_id string, business_id string, stars double",
    "past_scores": (
        "seq bigint, scorer string, user_id string, business_id string, prediction double"
    ),
    "user_profiles": f"seq bigint, user_id string, {_USER_COLUMNS}",
    "businesses": (
        "seq bigint, business_id string, review_count bigint, stars double, is_open int, "
        "latitude double, longitude double, attributes map<string, string>"
    ),
    "reviews": (
        "seq bigint, review_id string, user_id string, business_id string, stars double, "
        "useful bigint, funny bigint, cool bigint, review_ts timestamp"
    ),
    "rating_lines": _RAW_LINE_SCHEMA,
    "request_lines": _RAW_LINE_SCHEMA,
    "user_lines": _RAW_LINE_SCHEMA,
    "business_lines": _RAW_LINE_SCHEMA,
    "review_lines": _RAW_LINE_SCHEMA,
}
