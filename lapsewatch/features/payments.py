"""Subscriber features computed from payment history.

Each feature family maps feature names to aggregates over the history, ordered by date and then
``seq``. Any selection of features is computed with one window and one aggregation. Selections that
need no lagged values or medians are partially aggregated before the shuffle. In comparisons, null
is not equal to any value, including null.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    compact,
    month_boundary_conditions,
    parse_compact_date,
    with_valid_date,
)
from lapsewatch.operators.groups import Aggregates, Groups, Statistic
from lapsewatch.snapshots import Roster

PAYMENT_ORDER = ("transaction_date", "seq")
PAYMENT_DATES = ("transaction_date", "membership_expire_date")

# Payment columns tracked for changes.
PLAN_ATTRIBUTES = (
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
)


def _differs(left: str, right: str) -> str:
    return f"({left} = {right}) IS NOT TRUE"


def _recent_changes_bitmask(attr: str) -> str:
    """Build a SQL bitmask with one bit per pair of the last three rows, set if both exist and differ.

    ``step`` occupies the high-order bits, so a single ``max`` selects the latest row's three flags.
    """
    columns_by_rank = {1: attr, 2: f"prev1_{attr}", 3: f"prev2_{attr}"}
    bit_exprs = (
        f"if(step >= {older} AND {_differs(columns_by_rank[newer], columns_by_rank[older])}, {1 << bit}L, 0L)"
        for bit, (newer, older) in enumerate(_ROW_PAIRS)
    )
    return f"(max(shiftleft(step, 3) | {' | '.join(bit_exprs)}) & 7)"


def _days_since_last(condition: str) -> str:
    return f"datediff(cutoff, max(if({condition}, transaction_date, NULL)))"


def _change_counts(attr: str) -> dict[str, str]:
    pair_count = "count_if(step > 1)"
    unchanged_count = f"count_if({attr} = prev1_{attr})"
    return {
        f"{attr}_noeq_count": f"{pair_count} - {unchanged_count}",
        f"{attr}_eq_count": unchanged_count,
        f"{attr}_noeq_freq": f"try_divide({pair_count} - {unchanged_count}, {pair_count})",
        f"{attr}_eq_freq": f"try_divide({unchanged_count}, {pair_count})",
    }


def _gap_stats(date_col: str) -> dict[str, str | Statistic]:
    gap = f"datediff({date_col}, prev1_{date_col})"
    return {
        f"{date_col}_max": f"max({gap})",
        f"{date_col}_min": f"min({gap})",
        f"{date_col}_mean": f"avg({gap})",
        f"{date_col}_median": Statistic("median", gap),
    }


PAYMENT_ROWS = {"payment_rows": "count(seq)"}

EVENT_COUNT = {"trans_all_time": "count(is_cancel)"}

FLAG_COUNTS = {
    "trans_cancel_time": "count_if(is_cancel = 1)",
    "trans_no_cancel_time": "count_if(is_cancel = 0)",
    "is_auto_renew_count": "count_if(is_auto_renew = 1)",
    "not_auto_renew_count": "count_if(is_auto_renew = 0)",
}

PLAN_LENGTHS = {
    "trans_plan_days_max": "max(payment_plan_days)",
    "trans_plan_days_min": "min(payment_plan_days)",
    "trans_plan_days_median": Statistic("median", "payment_plan_days"),
}

# Despite the column names, these are maximums; see most_frequent_plan_attributes for the modes.
MAX_PLAN_ATTRIBUTES = {f"max_count_{attr}": f"max({attr})" for attr in PLAN_ATTRIBUTES}

LATEST_PLAN_ATTRIBUTES = {
    f"latest_{attr}": f"max_by({attr}, step)" for attr in PLAN_ATTRIBUTES
}

FIRST_PLAN_ATTRIBUTES = {
    f"start_{attr}": f"max(if(step = 1, {attr}, NULL))" for attr in PLAN_ATTRIBUTES
}

PREVIOUS_PLAN_ATTRIBUTES = {
    f"{ordinal}_last_{attr}": f"max_by(prev{lag}_{attr}, step)"
    for lag, ordinal in ((1, "second"), (2, "third"))
    for attr in PLAN_ATTRIBUTES
}

_ROW_PAIRS = ((1, 2), (1, 3), (2, 3))

RECENT_CHANGES = {
    f"last_{attr}_{newer}{older}_change": f"int(getbit({_recent_changes_bitmask(attr)}, {bit}))"
    for attr in PLAN_ATTRIBUTES
    for bit, (newer, older) in enumerate(_ROW_PAIRS)
} | {
    f"last_{attr}_123_exist_change": f"int({_recent_changes_bitmask(attr)} > 0)"
    for attr in PLAN_ATTRIBUTES
}

MONTH_BOUNDARY_COUNTS = {
    f"{prefix}_is_month_{boundary}": f"count_if({condition})"
    for prefix, date_col in (
        ("exp", "membership_expire_date"),
        ("trans", "transaction_date"),
    )
    for boundary, condition in month_boundary_conditions(date_col).items()
}

TENURE = {"tran_start_to_end": "datediff(cutoff, min(transaction_date))"}

RECENCY = {
    "last_cancel_to_end": _days_since_last("is_cancel = 1"),
    "last_no_cancel_to_end": _days_since_last("is_cancel = 0"),
    "last_auto_to_end": _days_since_last("is_auto_renew = 1"),
    "last_no_auto_to_end": _days_since_last("is_auto_renew = 0"),
}

EVENT_RATIOS = {
    ratio_name: f"try_divide({count_sql}, count(is_cancel))"
    for ratio_name, count_sql in {
        "is_autonew_freq": FLAG_COUNTS["is_auto_renew_count"],
        "not_autonew_freq": FLAG_COUNTS["not_auto_renew_count"],
        "cancel_freq": FLAG_COUNTS["trans_cancel_time"],
        "no_cancel_freq": FLAG_COUNTS["trans_no_cancel_time"],
        **{
            f"{name}_freq": count_sql
            for name, count_sql in MONTH_BOUNDARY_COUNTS.items()
        },
    }.items()
}

# exist_cancel is set by any non-zero value, including the invalid 2 and -1; has_cancelled only by 1.
EVER_CANCELLED = {"exist_cancel": "int(count(is_cancel) != count_if(is_cancel = 0))"}
HAS_CANCELLED = {"has_cancelled": "int(count_if(is_cancel = 1) > 0)"}

# The maximum expiry may not be on the latest row. Fall back to the cutoff if no expiry is valid.
_LAST_EXPIRY = "if(count(seq) > 0, coalesce(max(membership_expire_date), cutoff), NULL)"

LATEST_DATE_BOUNDARY_FLAGS = {
    f"{prefix}_date_max_is_month_{boundary}": f"int({condition})"
    for prefix, date_sql in (("trans", "max(transaction_date)"), ("exp", _LAST_EXPIRY))
    for boundary, condition in month_boundary_conditions(date_sql).items()
}

_FULL_PRICE_COUNT = "count_if(plan_list_price = actual_amount_paid)"

PRICE_MISMATCH = {
    "plan_actual_equal_count": _FULL_PRICE_COUNT,
    "plan_actual_noequal_count": f"count(seq) - {_FULL_PRICE_COUNT}",
    "plan_actual_equal_count_freq": f"try_divide({_FULL_PRICE_COUNT}, count(seq))",
    "plan_actual_noequal_count_freq": f"try_divide(count(seq) - {_FULL_PRICE_COUNT}, count(seq))",
}

CHANGE_COUNTS = {
    name: sql for attr in PLAN_ATTRIBUTES for name, sql in _change_counts(attr).items()
}

# Gaps are computed in payment order, so gaps between expiry dates can be negative.
GAP_STATS = {
    name: sql
    for date_col in PAYMENT_DATES
    for name, sql in _gap_stats(date_col).items()
}

TRANSACTION_PROFILE = (
    EVENT_COUNT
    | FLAG_COUNTS
    | PLAN_LENGTHS
    | MAX_PLAN_ATTRIBUTES
    | LATEST_PLAN_ATTRIBUTES
    | RECENT_CHANGES
    | FIRST_PLAN_ATTRIBUTES
    | MONTH_BOUNDARY_COUNTS
    | TENURE
    | RECENCY
    | EVENT_RATIOS
    | EVER_CANCELLED
)

TRANSACTION_DYNAMICS = (
    LATEST_DATE_BOUNDARY_FLAGS | PRICE_MISMATCH | CHANGE_COUNTS | GAP_STATS
)

_DEFINITIONS = (
    TRANSACTION_PROFILE
    | TRANSACTION_DYNAMICS
    | PREVIOUS_PLAN_ATTRIBUTES
    | PAYMENT_ROWS
    | HAS_CANCELLED
)
_ORDER_DEPENDENT_FEATURES = set(
    FIRST_PLAN_ATTRIBUTES
    | LATEST_PLAN_ATTRIBUTES
    | PREVIOUS_PLAN_ATTRIBUTES
    | RECENT_CHANGES
    | CHANGE_COUNTS
    | GAP_STATS
)

# Features that support partial aggregation: partial results can be merged in any order.
_PARTIAL_AGGREGATES = {
    name: sql
    for name, sql in _DEFINITIONS.items()
    if isinstance(sql, str) and name not in _ORDER_DEPENDENT_FEATURES
} | {
    f"{prefix}_{attr}": f"{agg_func}({attr}, struct({', '.join(PAYMENT_ORDER)}))"
    for prefix, agg_func in (("start", "min_by"), ("latest", "max_by"))
    for attr in PLAN_ATTRIBUTES
}

_ZERO_IF_MISSING = {
    *(TRANSACTION_PROFILE.keys() - EVENT_RATIOS.keys() - RECENCY.keys()),
    *(name for name in PRICE_MISMATCH if name.endswith("_count")),
    *PAYMENT_ROWS,
    *HAS_CANCELLED,
}


def dated_payments(
    payments: DataFrame, through: date | None = None, after: date | None = None
) -> DataFrame:
    """Return payments with a valid date in ``(after, through]``, with both date columns parsed."""
    if through:
        payments = payments.filter(f"transaction_date <= {compact(through)}")
    if after:
        payments = payments.filter(f"transaction_date > {compact(after)}")
    valid_df = with_valid_date(payments, "transaction_date")
    return valid_df.withColumn(
        "membership_expire_date", parse_compact_date("membership_expire_date")
    )


def payment_histories(payments: DataFrame, through: date = date.max) -> Groups:
    """Return :func:`dated_payments` grouped by subscriber."""
    filtered_df = payments.filter(f"transaction_date <= {compact(through)}")
    return Groups.by_key(filtered_df, "msno").map_rows(dated_payments)


def payment_features(
    roster: Roster, payments: DataFrame, features: Iterable[str], never: int | None = 0
) -> DataFrame:
    """Compute the requested features for every roster row, including those with no payments.

    ``never`` is the recency fill value for events that never occurred. The default of 0 is
    indistinguishable from an event on the cutoff date; pass None to keep nulls instead.
    """
    definitions = {name: _DEFINITIONS[name] for name in features}
    aggregate_fn = (
        _aggregate_combinable_features
        if definitions.keys() <= _PARTIAL_AGGREGATES.keys()
        else _aggregate_full_histories
    )
    zero_fill_cols = list(_ZERO_IF_MISSING & definitions.keys())
    features_df = aggregate_fn(roster, payments, definitions).fillna(0, zero_fill_cols)
    if never is None:
        return features_df
    return features_df.fillna(never, list(RECENCY.keys() & definitions.keys()))


def most_frequent_plan_attributes(roster: Roster, payments: DataFrame) -> DataFrame:
    """Return each plan attribute's mode (``mode_``, lowest on ties) and its count (``rows_``)."""
    mode_exprs = {}
    for i, attr in enumerate(PLAN_ATTRIBUTES):
        filter_clause = f"FILTER (WHERE place = {i} AND value IS NOT NULL)"
        mode_exprs[f"mode_{attr}"] = (
            f"(min(struct(-times, value)) {filter_clause}).value"
        )
        mode_exprs[f"rows_{attr}"] = f"coalesce(max(times) {filter_clause}, 0)"
    unpivot_sql = f"posexplode(array({', '.join(PLAN_ATTRIBUTES)})) AS (place, value)"
    subscriber_keys = ("msno", "population")
    return (
        payment_histories(payments, roster.last_cutoff)
        .for_owners(roster.keys, "transaction_date <= cutoff")
        .map_rows(lambda df: df.selectExpr(*subscriber_keys, unpivot_sql))
        .regroup(*subscriber_keys, "place", "value")
        .aggregate({"times": "count(value)"})
        .regroup(*subscriber_keys)
        .aggregate(mode_exprs)
        .rows()
        .select("population", "msno", *mode_exprs)
    )


def _aggregate_combinable_features(
    roster: Roster, payments: DataFrame, features: Iterable[str]
) -> DataFrame:
    aggregated_df = (
        dated_payments(payments, through=roster.last_cutoff)
        .withColumn("cutoff", F.explode(roster.cutoffs))
        .filter("transaction_date <= cutoff")
        .groupBy("msno", "cutoff")
        .agg(*(F.expr(f"{_PARTIAL_AGGREGATES[name]} AS {name}") for name in features))
    )
    joined_df = roster.rows.join(aggregated_df, ["msno", "cutoff"], "left")
    return joined_df.select(*roster.rows.columns, *features)


def _aggregate_full_histories(
    roster: Roster, payments: DataFrame, features: Aggregates
) -> DataFrame:
    histories = payment_histories(payments, roster.last_cutoff)
    if not _ORDER_DEPENDENT_FEATURES.isdisjoint(features):
        histories = histories.skipping_unowned(roster.rows)
        histories = histories.with_previous(
            PAYMENT_ORDER, PLAN_ATTRIBUTES + PAYMENT_DATES, depth=2
        )
    as_of_histories = histories.for_owners(roster.rows, "transaction_date <= cutoff")
    return as_of_histories.aggregate(features).rows()
