"""Tests for the cost of casting CSV fields."""

from lapsewatch.sources.csv_files import validate_csv
from tests.support import plan_of


def test_each_field_is_parsed_once_for_casting_and_validation(spark, tmp_path):
    # Synthetic data, including the malformed values.
    (tmp_path / "plays.csv").write_text(
        "msno,plays\na,30\nb,30.00\nc,30.5\nd,\ne,x\nf,100\n"
    )
    validated_df = validate_csv(
        spark, f"{tmp_path}/plays.csv", {"msno": "string", "plays": "int"}
    )
    assert plan_of(validated_df).count("try_cast(if") == 1
    assert validated_df.sort("msno").select("plays", "fault").collect() == [
        (30, None),
        (30, None),
        (None, "bad_value"),
        (None, None),
        (None, "bad_value"),
        (100, None),
    ]
