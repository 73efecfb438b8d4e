"""A log of each load's changes to a table, stored as plain Parquet for downstream consumers."""

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundspark.session import empty_dataframe
from fundspark.sources import files


@dataclass(frozen=True)
class LoadMetadata:
    """The `run_date` under which a load's changes are logged, and a `label` that identifies it."""

    run_date: dt.date
    label: str | None = None


@dataclass(frozen=True)
class ChangeLog:
    """A change log partitioned as `run_date=<date>/load=<number>`, also readable as a stream.

    A load stages its changes in a hidden folder before committing, and records that folder in its
    commit. If the load fails to publish the folder, the next writer does so. The log therefore
    contains the changes of every committed load exactly once, and no uncommitted changes.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all changes with their `run_date` and `load`; a higher `load` is more recent."""
        schema = f"{self.schema}, run_date date, load bigint"
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def draft(
        self, changes_df: DataFrame, run_date: dt.date, load_number: int
    ) -> tuple[str, str]:
        """Stage `changes_df` in a hidden folder and return the arguments for `publish`."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        changes_df.to(empty_dataframe(self.spark, self.schema).schema).write.parquet(
            f"{self.path}/{staging_dir}"
        )
        return staging_dir, f"run_date={run_date.isoformat()}/load={load_number}"

    def publish(self, staging_dir: str, partition_dir: str) -> None:
        """Move staged changes to their partition directory, unless already published."""
        if files.exists(self.spark, f"{self.path}/{staging_dir}"):
            files.make_folder(
                self.spark, f"{self.path}/{partition_dir.partition('/')[0]}"
            )
            files.rename(
                self.spark, f"{self.path}/{staging_dir}", f"{self.path}/{partition_dir}"
            )
