"""A Parquet table whose appended batches are periodically compacted into its partitions.

There are three kinds of live folder:

    base     a full snapshot of the table, superseding all earlier folders
    added    appended rows
    folded   compacted partitions, superseding their earlier versions and all added folders
"""

from collections.abc import Collection
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.session import empty_dataframe
from fundspark.sources.live_folders import ManifestStore, Manifest

_MAX_ADDED_BATCHES = 32
# A restarted stream replays only its last micro-batch, so older labels can be dropped.
MAX_RETAINED_LABELS = 256


def month_partition_sql(date: str) -> str:
    """Build the SQL partition expression for a table partitioned by month."""
    return f"coalesce(year({date}) * 12 + month({date}), 0)"


class BatchTable:
    """A table made up of compacted rows (the *base*) and the batches appended since.

    Until a base is written, `initial` serves as the base; it is read in place and never modified.
    `partition` is a SQL expression for a row's partition ID: a non-null integer with a few hundred
    distinct values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
        partition: str = "0",
    ):
        self._spark = spark
        self._live = ManifestStore(spark, path)
        self._schema = schema
        self._initial = initial
        self._partition = partition

    def names(self) -> list[str]:
        """Return the live folder names, which sort in write order."""
        return list(self._live.record().folders)

    def base_name(self) -> str | None:
        return next(iter(_filter_folders_by_kind(self._live.record(), "base")), None)

    def added_names(self) -> list[str]:
        return list(_filter_folders_by_kind(self._live.record(), "added"))

    def labels(self) -> dict[str, str]:
        """Map each retained label, oldest first, to the folder written with that label."""
        return self._live.record().notes.get("labels", {})

    def is_fragmented(self) -> bool:
        """Return whether enough batches have been appended to make compaction worthwhile."""
        return len(self.added_names()) >= _MAX_ADDED_BATCHES

    def last_number(self) -> int:
        return self._live.record().number

    def base(self, only: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of each partition, optionally limited to those in `only`."""
        manifest = self._live.record()
        compacted_ids = set()
        unfiltered_folders = []
        dfs = []
        for name, metadata in _filter_folders_by_kind(manifest, "folded").items():
            live_ids = set(metadata["partitions"])
            selected_ids = live_ids if only is None else live_ids.intersection(only)
            compacted_ids |= live_ids
            if len(selected_ids) == metadata["written_partitions"]:
                unfiltered_folders.append(name)
            elif selected_ids:
                dfs.append(self.read([name], selected_ids))
        if unfiltered_folders:
            dfs.append(self.read(unfiltered_folders))
        base_df = self.read(
            base_folders := list(_filter_folders_by_kind(manifest, "base"))
        )
        if not base_folders and self._initial is not None:
            base_df = base_df.unionByName(self._initial, allowMissingColumns=True)
        if only is not None:
            base_df = base_df.where(self._falls_in(set(only) - compacted_ids))
        elif compacted_ids:
            base_df = base_df.where(~self._falls_in(compacted_ids))
        return reduce(DataFrame.unionByName, dfs, base_df)

    def added(self, only: Collection[int] | None = None) -> DataFrame:
        return self.read(self.added_names(), only)

    def read(
        self, folder_names: list[str], only: Collection[int] | None = None
    ) -> DataFrame:
        if not folder_names:
            return empty_dataframe(self._spark, self._schema)
        paths = map(self._live.path_of, folder_names)
        df = self._spark.read.schema(f"{self._schema}, partition int").parquet(*paths)
        return (df if only is None else df.where(_partition_filter_sql(only))).drop(
            "partition"
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        return sorted(df.agg(F.collect_set(F.expr(self._partition))).first()[0])

    def add(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` as a new batch and return the stored batch.

        A `label` makes the write idempotent. Repeating the call, as a restarted stream does,
        returns the batch that was originally written.
        """
        if label and (existing_folder := self.labels().get(label)):
            return self.read([existing_folder])
        manifest = self._live.record()
        return self._write(manifest, df, manifest.folders, {"kind": "added"}, label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write `df` as the new base, which supersedes all earlier batches."""
        return self._write(self._live.record(), df, {}, {"kind": "base"}, label)

    def fold(
        self,
        df: DataFrame,
        partitions: Collection[int],
        sort_columns: Collection[str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`. The partitions must cover all appended batches.

        Files are sorted by partition so that reads can skip other partitions using Parquet
        statistics. A folder is dropped from the manifest once all its partitions are superseded.
        """
        manifest = self._live.record()
        retained_folders = _filter_folders_by_kind(manifest, "base")
        for name, metadata in _filter_folders_by_kind(manifest, "folded").items():
            if remaining_ids := sorted(
                set(metadata["partitions"]).difference(partitions)
            ):
                retained_folders[name] = metadata | {"partitions": remaining_ids}
        new_metadata = {
            "partitions": sorted(partitions),
            "written_partitions": len(partitions),
        }
        sorted_df = df.sortWithinPartitions(F.expr(self._partition), *sort_columns)
        self._write(
            manifest,
            sorted_df,
            retained_folders,
            {"kind": "folded", **new_metadata},
            label,
        )

    def _falls_in(self, partitions: Collection[int]) -> Column:
        """Build an IN predicate; ranges would re-evaluate the partition expression per bound."""
        in_list = ", ".join(map(str, sorted(partitions)))
        return F.expr(f"{self._partition} IN ({in_list})" if in_list else "false")

    def _write(
        self,
        manifest: Manifest,
        df: DataFrame,
        retained_folders: dict,
        metadata: dict,
        label: str | None,
    ) -> DataFrame:
        name = self._live.new_folder(manifest, metadata["kind"])
        path = self._live.path_of(name)
        df.withColumn("partition", F.expr(self._partition).cast("int")).write.parquet(
            path
        )
        labels = [
            *manifest.notes.get("labels", {}).items(),
            *([(label, name)] if label else []),
        ]
        self._live.commit(
            manifest,
            retained_folders | {name: metadata},
            labels=dict(labels[-MAX_RETAINED_LABELS:]),
        )
        return self._spark.read.schema(df.schema).parquet(path)


def _filter_folders_by_kind(manifest: Manifest, kind: str) -> dict[str, dict]:
    return {
        name: metadata
        for name, metadata in manifest.folders.items()
        if metadata["kind"] == kind
    }


def _partition_filter_sql(partition_ids: Collection[int]) -> str:
    """Build a SQL range filter for `partition_ids`; Parquet cannot prune on a long IN list."""
    runs = groupby(enumerate(sorted(partition_ids)), lambda pair: pair[1] - pair[0])
    ranges = ([partition_id for _, partition_id in run] for _, run in runs)
    return (
        " OR ".join(f"partition BETWEEN {run[0]} AND {run[-1]}" for run in ranges)
        or "false"
    )
