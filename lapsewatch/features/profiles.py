"""Subscriber profile features. Profiles have no history, so these are not point-in-time."""

from pyspark.sql import DataFrame

from lapsewatch.functions.dates import parse_compact_date

# Dates remain yyyyMMdd integers, which preserves ordering; invalid dates become null.
ENCODED_COLUMNS = {
    "city": "city",
    "bd": "bd",
    "gender": "CASE gender WHEN 'male' THEN 1 WHEN 'female' THEN 0 END",
    "registered_via": "registered_via",
    "registration_init_time": "if(registered_on IS NULL, NULL, registration_init_time)",
    "expiration_date": "if(expires_on IS NULL, NULL, expiration_date)",
}

# Flags are encoded as 2 for true and 1 for false, reserving 0 for subscribers with no profile.
FLAGS = {
    name: f"if({condition}, 2, 1)"
    for name, condition in {
        "city_is_one": "city = 1",
        "age_is_zero": "bd = 0",
        "age_is_neg": "bd < 0",
        "age_larger_100": "bd > 100",
        "age_between_10_80": "bd > 10 AND bd < 80",
        "gender_is_nan": "gender IS NULL",
        "register_via_is_7": "registered_via = 7",
        "register_via_is_9": "registered_via = 9",
        "register_via_is_13": "registered_via = 13",
    }.items()
}

YEARS = {
    "register_init_year": "year(registered_on)",
    "expiration_year": "year(expires_on)",
}

EXPIRY_CALENDAR = {
    f"expiration_date_{part}": f"{part}(expires_on)"
    for part in ("dayofyear", "month", "year")
}

CORE_PROFILE_FEATURES = ENCODED_COLUMNS | FLAGS | YEARS
PROFILE_FEATURES = CORE_PROFILE_FEATURES | EXPIRY_CALENDAR

# A profile may have been updated after the cutoff, so its expiry date can leak the label.
LEAKING_FEATURES = frozenset(
    name for name in PROFILE_FEATURES if name.startswith("expiration")
)


def parse_member_dates(members: DataFrame) -> DataFrame:
    """Parse the profile's dates into the ``registered_on`` and ``expires_on`` date columns."""
    return members.withColumns(
        {
            "registered_on": parse_compact_date("registration_init_time"),
            "expires_on": parse_compact_date("expiration_date"),
        }
    )


def encode_profiles(members: DataFrame) -> DataFrame:
    """Return ``msno`` and the 20 numeric features for each profile."""
    feature_exprs = (f"{sql} AS {name}" for name, sql in PROFILE_FEATURES.items())
    return parse_member_dates(members).selectExpr("msno", *feature_exprs)
