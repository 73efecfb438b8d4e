import pytest

from fundspark.llm.id_filter import IdFilter
from tests.support import values


def ids(spark, *range_args):
    return spark.range(*range_args).toDF("doc_id")


def test_no_false_negatives_and_few_false_positives(spark):
    passing_df, rejected_df = IdFilter.of(ids(spark, -50_000, 50_000, 10)).split(
        ids(spark, -50_000, 50_000)
    )
    assert passing_df.where("doc_id % 10 = 0").count() == 10_000
    assert passing_df.count() + rejected_df.count() == 100_000
    assert rejected_df.count() > 0.995 * 90_000


def test_saturated_filter_has_bounded_size_and_no_false_negatives(spark):
    ids_df = ids(spark, 200_000)
    saturated_filter = IdFilter.of(ids_df, max_blocks=2)
    assert (
        values(saturated_filter.blocks.selectExpr("length(bitmap) AS size"), "size")
        == [(4096,)] * 2
    )
    assert saturated_filter.passing(ids_df).count() == 200_000


@pytest.mark.parametrize("listed", [[], [None], [7, 7, None]])
def test_handles_null_and_duplicate_ids_with_clashing_columns(spark, listed):
    rows = [(7, "a", 1), (7, "a", 1), (8, None, 2), (None, "b", None)]
    input_df = spark.createDataFrame(rows, "doc_id int, Block string, bitmap int")
    id_filter = IdFilter.of(spark.createDataFrame(zip(listed), "doc_id long"))
    passing_df, rejected_df = id_filter.split(input_df)
    assert passing_df.dtypes == rejected_df.dtypes == input_df.dtypes
    assert values(passing_df, *input_df.columns) == [
        row for row in rows if row[0] in listed
    ]
    assert values(rejected_df, *input_df.columns) == [
        row for row in rows if row[0] not in listed
    ]
    assert id_filter.passing(input_df.limit(0)).isEmpty()
