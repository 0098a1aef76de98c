from lapsewatch.features.profiles import (
    LEAKING_FEATURES,
    PROFILE_FEATURES,
    encode_profiles,
)
from tests.made_up import table


def collect_encoded_features(spark, **columns) -> list:
    """Return the encoded features of profiles that differ only in the given column."""
    ((name, values),) = columns.items()
    defaults = {
        "city": 1,
        "bd": 30,
        "gender": "male",
        "via": 7,
        "joined": 20120229,
        "expires": 20161231,
    }
    rows = [("a", *(defaults | {name: value}).values()) for value in values]
    return encode_profiles(table(spark, "members", rows)).collect()


def test_valid_age_range_has_exclusive_bounds(spark):
    profiles = collect_encoded_features(spark, bd=[10, 11, 79, 80, None])
    assert [profile.age_between_10_80 for profile in profiles] == [1, 2, 2, 1, 1]


def test_only_exact_genders_are_encoded_and_only_null_is_missing(spark):
    profiles = collect_encoded_features(
        spark, gender=["male", "female", "Male", "", "nan", None]
    )
    assert [profile.gender for profile in profiles] == [1, 0, None, None, None, None]
    assert [profile.gender_is_nan for profile in profiles] == [1, 1, 1, 1, 1, 2]


def test_expiration_date_affects_exactly_the_leaking_features(spark):
    valid, invalid = collect_encoded_features(spark, expires=[20161231, 20170230])
    assert (valid.expiration_date_dayofyear, valid.expiration_date_month) == (366, 12)
    assert {
        name for name in PROFILE_FEATURES if valid[name] != invalid[name]
    } == LEAKING_FEATURES
    assert all(invalid[name] is None for name in LEAKING_FEATURES)
