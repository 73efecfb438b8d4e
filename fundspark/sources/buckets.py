"""Parquet folders bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. Each read or write therefore briefly registers an
external table, which needs no metastore and leaves the files in place when dropped.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundspark.sources import files

# Readers skip whole pages using page statistics, so small pages reduce the extra rows scanned.
_PARQUET_PAGE_ROWS = 500


@dataclass(frozen=True)
class BucketSpec:
    count: int
    key: Sequence[str]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, bucketed_df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket. `bucketed_df` must come from `deal` or `read`."""
        spark = bucketed_df.sparkSession
        writer = bucketed_df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
        writer.option("parquet.page.row.count.limit", _PARQUET_PAGE_ROWS)
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )

    def read(
        self,
        spark: SparkSession,
        schema: str,
        parent_path: str,
        folder_names: Iterable[str],
    ) -> DataFrame:
        """Read the given folders under `parent_path` in a single bucketed scan."""
        pattern = (
            f"{files.qualify_path(spark, parent_path)}/{{{','.join(folder_names)}}}"
        )
        key = ", ".join(self.key)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet LOCATION :pattern
                    CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS""",
                {"pattern": pattern},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.fundspark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
