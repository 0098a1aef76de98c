"""File pruning and Parquet encoding of the stored feature matrix."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from lapsewatch.models.cohort_models import split_train_holdout, modelling_table


def make_feature_matrix(spark, num_subscribers: int):
    return spark.range(num_subscribers).selectExpr(
        "if(id % 2 = 0, 'train', 'score') AS population",
        "string(id) AS msno",
        "if(id % 2 = 0, int(id % 3 = 0), NULL) AS is_churn",
        "if(id % 10 = 0, NULL, 'history') AS cohort",
        "id AS `plays.total`",
    )


def test_train_holdout_and_score_rows_are_stored_in_separate_files(spark):
    matrix_df = make_feature_matrix(spark, 400)
    stored_df = modelling_table(matrix_df)
    assert stored_df.dtypes == [*matrix_df.dtypes, ("held_out", "boolean")]
    assert sorted(stored_df.drop("held_out").collect()) == sorted(matrix_df.collect())
    scoring_df = stored_df.filter("population = 'score'")
    for split_df in (
        *split_train_holdout(stored_df.filter("population = 'train'")),
        scoring_df,
    ):
        files = {path for (path,) in split_df.selectExpr("input_file_name()").collect()}
        assert spark.read.parquet(*files).count() == split_df.count()


def test_empty_matrix_preserves_schema(spark):
    stored_df = modelling_table(make_feature_matrix(spark, 0))
    assert stored_df.filter("held_out AND population = 'train'").collect() == []


def test_only_low_cardinality_columns_are_dictionary_encoded(spark):
    matrix_df = (
        make_feature_matrix(spark, 60_000).filter("population = 'score'").coalesce(1)
    )
    extra_columns = "`plays.total` % 9001 AS many", "`plays.total` % 101 AS few"
    (file,) = modelling_table(matrix_df.selectExpr("*", *extra_columns)).inputFiles()
    columns = pq.read_metadata(urlparse(file).path).row_group(0).to_dict()["columns"]
    dictionary_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_encoded & {"many", "few"} == {"few"}
