"""Interfaces for the five target tables and a Parquet-backed implementation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators.loading import merge_versions
from fundspark.schemas import FUNDS, PRICES, RETURNS, TableSpec
from fundspark.sources.batches import BatchTable
from fundspark.sources.change_log import LoadMetadata
from fundspark.sources.dated_table import RowStats


class Table(Protocol):
    """A keyed table. Each write expects one row per key and is atomic.

    The exception is prices written to a relational database, which are committed per batch.
    """

    def read(self) -> DataFrame:
        """Return all rows in the table."""

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> None:
        """Insert new keys and update existing ones, leaving insert-only columns unchanged.

        The keys in `clear` are deleted first, in the same transaction.
        """

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""


class PriceTable(Table, Protocol):
    """The only table that grows over time, so loads must avoid a full table scan."""

    def set_up(self) -> object:
        """Eagerly run any initialization that the next upsert would otherwise perform."""

    def upsert(
        self,
        df: DataFrame,
        clear: DataFrame | None = None,
        extent: RowStats | None = None,
        origin: LoadMetadata | None = None,
    ) -> None:
        """See `Table.upsert`. Passing precomputed stats as `extent` avoids a scan of `df`.

        If `origin` is given and the table has a change log, the changes are recorded there.
        """

    def last_label(self) -> str | None:
        """Return the label from the last write's `origin`, or None if none was stored."""

    def upsert_batches(
        self, df: DataFrame, batch_count: int, extent: RowStats | None = None
    ) -> Iterator[int]:
        """Upsert `df` in order of its 1-based `batch_no`, committing each batch separately.

        Yields the number of batches committed so far. Passing precomputed stats for the distinct
        keys as `extent` avoids a scan of `df`.
        """


@dataclass(frozen=True)
class Database:
    """The fund registry and the tables that reference it, each opened on demand.

    `side_by_side` allows concurrent table loads. It is unsuitable for tables that share locks, as
    in a relational database.
    """

    open_table: Callable[[TableSpec], Table]
    side_by_side: bool = False

    @property
    def funds(self) -> Table:
        return self.open_table(FUNDS)

    @property
    def prices(self) -> PriceTable:
        return self.open_table(PRICES)

    @property
    def returns(self) -> Table:
        return self.open_table(RETURNS)


class ParquetTable:
    """A Parquet-backed `Table`, hash-partitioned on its first key column.

    An upsert rewrites only the affected partitions, so a subsequent read is a plain scan of the
    latest version of each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self._spec = spec
        self._batches = BatchTable(
            spark,
            path,
            f"{spec.schema}, first_version bigint, version bigint",
            None if initial is None else initial.select(*spec.columns),
            f"pmod(hash({spec.key[0]}), {spec.hash_partitions})",
        )

    def read(self) -> DataFrame:
        return self._versioned().select(*self._spec.columns)

    def read_with_actions(self) -> DataFrame:
        """Return all rows with the last upsert's `action`: "inserted", "updated" or "untouched"."""
        action_expr = f"""CASE {self._batches.last_number()}
                     WHEN first_version THEN 'inserted' WHEN version THEN 'updated'
                     ELSE 'untouched' END AS action"""
        return self._versioned().selectExpr(*self._spec.columns, action_expr)

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, label: str | None = None
    ) -> None:
        """See `Table.upsert`. `label` is an idempotency key: each label is applied only once."""
        if label and label in self._batches.labels():
            return
        patch_dfs = [self._batches.added()] if self._batches.added_names() else []
        change_dfs = [*patch_dfs, df] if clear is None else [*patch_dfs, df, clear]
        affected_partitions = set().union(*map(self._partitions_of, change_dfs))
        stored_df = self._batches.base(only=affected_partitions).unionByName(
            self._batches.added()
        )
        if clear is not None:
            stored_df = stored_df.join(clear, list(self._spec.key), "left_anti")
        merged_df = merge_versions(
            stored_df.unionByName(self._as_next_version(df)), self._spec
        )
        self._batches.fold(merged_df, affected_partitions, label=label)

    def patch(self, df: DataFrame) -> None:
        """Upsert by appending only `df`, for frequent updates to a small fraction of keys.

        Patches are merged on read until enough have accumulated to trigger compaction.
        """
        if self._batches.is_fragmented():
            self.upsert(df)
        else:
            self._batches.add(self._as_next_version(df))

    def replace(self, df: DataFrame) -> None:
        self._batches.replace(df.select(*self._spec.columns))

    def _partitions_of(self, df: DataFrame) -> list[int]:
        is_single_partition = self._spec.hash_partitions == 1
        return [0] if is_single_partition else self._batches.partitions_of(df)

    def _as_next_version(self, df: DataFrame) -> DataFrame:
        version = f"{self._batches.last_number() + 1}L"
        return df.selectExpr(
            *self._spec.columns, f"{version} AS first_version", f"{version} AS version"
        )

    def _versioned(self) -> DataFrame:
        base_df = self._batches.base()
        key = list(self._spec.key)
        if not self._batches.added_names():
            return base_df
        patches_df = self._batches.added()
        matched_df = base_df.join(patches_df.select(*key), key, "left_semi")
        merged_df = merge_versions(matched_df.unionByName(patches_df), self._spec)
        return base_df.join(patches_df.select(*key), key, "left_anti").unionByName(
            merged_df
        )
