"""Member profile statistics for the training and scoring populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.profiles import parse_member_dates
from lapsewatch.operators.distributions import (
    unpivot_attributes,
    histogram,
    kernel_density,
    summary_rows,
    value_counts,
)
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables

# Age is unvalidated user input, so it is also reported within two plausible ranges.
_AGE_EXPRESSIONS = {
    "all": "bd",
    "0_100": "if(bd BETWEEN 0 AND 100, bd, NULL)",
    "10_80": "if(bd BETWEEN 10 AND 80, bd, NULL)",
}

_COUNTED_ATTRIBUTES = {
    "city": "string(city)",
    "bd": "string(bd)",
    "bd_0_100": f"string({_AGE_EXPRESSIONS['0_100']})",
    "bd_10_80": f"string({_AGE_EXPRESSIONS['10_80']})",
    "gender": "coalesce(gender, 'nan')",
    "registered_via": "coalesce(string(registered_via), 'nan')",
    "registration_init_time": "coalesce(string(registration_init_time), 'nan')",
    "registration_init_year": "string(year(registered_on))",
}


def member_value_counts(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count the populations' profiles by city, age, gender, channel and registration date."""
    profiles = _get_population_profiles(ParquetTables(spark, data_dir), cycle)
    return value_counts(profiles, _COUNTED_ATTRIBUTES, "member_count")


def age_summary(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute the count, min, max and mean of reported age, overall and within plausible ranges."""
    agg_exprs = {
        range_name: {
            "member_count": f"count({age_expr})",
            "min_age": f"min({age_expr})",
            "max_age": f"max({age_expr})",
            "mean_age": f"avg({age_expr})",
        }
        for range_name, age_expr in _AGE_EXPRESSIONS.items()
    }
    return summary_rows(
        _get_population_profiles(ParquetTables(spark, data_dir), cycle),
        "age_range",
        agg_exprs,
    )


def account_age(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return each subscriber's account age in days at the scoring cutoff, with the churn label."""
    tables = ParquetTables(spark, data_dir)
    labels = (
        tables.roster(*cycle.current)
        .rows.groupBy("msno")
        .agg(F.expr("max(is_churn) is_churn"))
    )
    return (
        parse_member_dates(tables.members)
        .join(labels, "msno")
        .selectExpr(
            "msno",
            "registered_on",
            f"{_account_age_sql(cycle)} AS account_age_days",
            "is_churn",
        )
    )


def histogram_by_label(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE, bins: int = 50
) -> DataFrame:
    """Compute histograms of account age, registration channel and city per churn label."""
    values_df = _attribute_values_by_label(ParquetTables(spark, data_dir), cycle)
    return histogram(values_df, ["attribute", "is_churn"], bins, "member_count")


def density_by_label(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE, points: int = 100
) -> DataFrame:
    """Estimate kernel densities of account age, registration channel and city per churn label."""
    values_df = _attribute_values_by_label(ParquetTables(spark, data_dir), cycle)
    return kernel_density(values_df, ["attribute", "is_churn"], points)


def _get_population_profiles(tables: ParquetTables, cycle: Cycle) -> DataFrame:
    return parse_member_dates(tables.members).join(
        tables.keys_of(*cycle.tables), "msno", "left_semi"
    )


def _account_age_sql(cycle: Cycle) -> str:
    return f"datediff(DATE '{cycle.score.cutoff}', registered_on)"


def _attribute_values_by_label(tables: ParquetTables, cycle: Cycle) -> DataFrame:
    profiles = parse_member_dates(tables.members).join(
        tables.population(cycle.train), "msno"
    )
    attributes = {
        "city": "city",
        "registered_via": "registered_via",
        "account_age": _account_age_sql(cycle),
    }
    return unpivot_attributes(profiles, attributes, "is_churn")
