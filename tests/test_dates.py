from datetime import date

import pytest

from lapsewatch.functions.dates import month_ends, parse_compact_date, to_compact_date
from lapsewatch.scratch import create_small_df
from lapsewatch.snapshots import Cycle


def parse_date_int(date_int: int | None) -> date | None:
    if date_int is None or len(str(date_int)) != 8:
        return None
    try:
        return date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
    except ValueError:
        return None


def test_date_parsing_matches_python_datetime(spark):
    years = (999, 1000, 1582, 1900, 2000, 2016, 2017, 9999)
    date_ints = [
        y * 10_000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    date_ints += [
        None,
        0,
        -1,
        -2017013,
        170131,
        99999999,
        120170131,
        2**31 - 1,
        -(2**31),
    ]
    df = create_small_df(spark, zip(date_ints), "number int").withColumn(
        "day", parse_compact_date("number")
    )
    for date_int, day, round_tripped in df.select(
        "*", to_compact_date("day")
    ).collect():
        assert day == parse_date_int(date_int)
        assert round_tripped == (date_int if day else None)


def test_parses_dates_stored_as_floats(spark):
    df = create_small_df(
        spark, [(20170228.0,), (float("nan"),), (1e30,)], "number double"
    )
    days = [day for (day,) in df.select(parse_compact_date("number")).collect()]
    assert days == [date(2017, 2, 28), None, None]


def test_month_ends_includes_input_date_only_if_month_end():
    assert month_ends(date(2016, 2, 29), 2) == [date(2016, 1, 31), date(2016, 2, 29)]
    assert month_ends(date(2016, 2, 28), 2) == [date(2015, 12, 31), date(2016, 1, 31)]


@pytest.mark.parametrize(
    "cutoff", [date(2017, 2, 1), date(2017, 2, 15), date(2017, 2, 28)]
)
def test_cycle_trains_on_month_ends_before_cutoff(cutoff):
    cycle = Cycle.ending(cutoff)
    assert (cycle.prior.cutoff, cycle.train.cutoff) == (
        date(2016, 12, 31),
        date(2017, 1, 31),
    )
    assert cycle.named("score").cutoff == cutoff
