"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SALT_BUCKET = 256


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `rows.join(table, on, how)`, but adaptive execution can always split a hot key.

    Spark does not split a skewed join that shares its partitioning with an aggregation before or
    after it. Wrapping the join key in a struct gives the join its own shuffles. A `table` that
    turns out to be small is still broadcast. The column order of `rows` is preserved.
    """
    join_key = [on] if isinstance(on, str) else list(on)
    struct_key = F.struct(*join_key)
    keyed_table = (
        table.dropna(subset=join_key)
        .withColumn("lookup_key", struct_key)
        .drop(*join_key)
    )
    return (
        rows.withColumn("lookup_key", struct_key)
        .join(keyed_table, "lookup_key", how)
        .drop("lookup_key")
    )


def fan_out(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join for keys that may be frequent on both sides.

    Such a key is large only in the join output, which adaptive execution cannot see. Its `rows` are
    therefore salted into buckets of bounded size, and its `table` rows are replicated to each one.
    """
    bucket_counts = rows.groupBy(on).agg(
        F.ceil(F.count("*") / _ROWS_PER_SALT_BUCKET).alias("lanes")
    )
    row_salt = F.pmod(F.xxhash64(*rows.columns), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_rows = (
        lookup(rows, bucket_counts, on, "left")
        .withColumn("lane", row_salt)
        .drop("lanes")
    )
    replicated_table = (
        lookup(table, bucket_counts, on).withColumn("lane", all_salts).drop("lanes")
    )
    return salted_rows.join(replicated_table, [on, "lane"], how).drop("lane")
