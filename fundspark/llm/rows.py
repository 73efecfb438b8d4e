"""Shared column expressions, and helpers for joining operator results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return a join key of `doc_id` and a text hash. As a struct, it also matches on null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    documents: DataFrame, results: DataFrame, key: Column
) -> tuple[DataFrame, str]:
    """Left join each document to the single row of `results` whose `key` column equals `key`.

    Returns the joined DataFrame and the name of a new struct column that holds the matched row, or
    null if there is none. The key is computed before the join, so text that is only needed for the
    key is not shuffled.
    """
    struct_col = unique_column_name(documents, "finding")
    key_col = unique_column_name(documents, "own_key")
    structs = results.select(F.struct(*results.columns).alias(struct_col))
    joined = documents.withColumn(key_col, key).join(
        structs, F.col(key_col) == F.col(struct_col)["key"], "left"
    )
    return joined.drop(key_col), struct_col


def filter_by_keys(
    documents: DataFrame, keys_df: DataFrame, key: Column, how: str
) -> DataFrame:
    """Return the documents whose `key` is ("left_semi") or is not ("left_anti") in `keys_df.key`."""
    key_col = unique_column_name(documents, "listed")
    return documents.join(
        keys_df.select(F.col("key").alias(key_col)), key == F.col(key_col), how
    )
