"""A large, date-keyed Parquet table whose upsert cost scales with the size of the change.

Every folder is bucketed by key and sorted by date. An upsert joins the incoming rows to the stored
rows for the same dates, using predicate pushdown to find them and bucketing to avoid shuffling
them. Inserted and corrected rows are appended as a new folder; unchanged rows are not written. The
remaining rows of a date are copied only if that date has a correction, so that its older version
can be skipped. A read is therefore a single scan with no join or shuffle.

A load that at least doubles the table copies the stored rows for its dates in the same pass, since
most of its output is new anyway. A load that would overfill the buckets also rebuckets the whole
table in that pass. The table must then roughly double again before the next rebucketing.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.loading import changed_rows, merge_versions, upserted_rows
from fundspark.schemas import TableSpec, build_columns_ddl
from fundspark.session import (
    empty_dataframe,
    task_count_for_rows,
    min_tasks_for_rows,
    run_concurrently,
)
from fundspark.sources.buckets import BucketSpec
from fundspark.sources.change_log import ChangeLog, LoadMetadata
from fundspark.sources.live_folders import ManifestStore, Manifest

# Dates as days since the Unix epoch (`unix_date`). The calendar bounds the collection's size.
EpochDays = Collection[int]

# Compact a size tier once it has this many folders, which rewrites a row three times in ten years.
_FOLDERS_PER_SIZE = 16
# A report repeats the last prices of closed funds, so it contains dozens of non-contiguous dates.
_MAX_PUSHED_RANGES = 100
_BATCHES_PER_WRITE_AND_BUCKET = 32

# The load that inserted a row, and the last load that wrote it as part of its own input.
_LINEAGE_COLUMNS = ("inserted_by", "offered_by")


@dataclass(frozen=True)
class RowStats:
    """Dataset statistics: `days` covering its dates and an approximate lower bound on `rows`."""

    days: EpochDays
    rows: int = 0


class DateBucketedTable:
    """A Parquet-backed `PriceTable`. Keys must not be null.

    `initial` holds the seed rows. Its first column is an id, and duplicate keys are resolved by
    keeping the row with the highest id. Loads that pass an `origin` record their changes in `log`.

    For each folder, the manifest stores its row count (`rows`), the `days` for which it is current
    and those for which it is `stale`. A folder of staged batches instead stores its last committed
    batch number (`through`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
        log: ChangeLog | None = None,
    ):
        self._spark = spark
        self._live = ManifestStore(spark, path)
        self._spec = spec
        self._initial = initial
        self._log = log
        self._key = sorted(spec.key, key=lambda column: column != spec.dated_by)
        self._values = [name for name in spec.columns if name not in spec.key]
        self._day = f"unix_date({spec.dated_by})"
        self._schema = f"{spec.schema}, {build_columns_ddl('bigint', (*_LINEAGE_COLUMNS, 'written_by'))}"

    def read(self, days: EpochDays | None = None) -> DataFrame:
        """Return the table's rows, optionally filtered to `days`."""
        return self._rows(self._live.record(), days).select(*self._spec.columns)

    def read_with_actions(self, source_df: DataFrame) -> DataFrame:
        """Return all rows with the `action` of the last upsert, whose input was `source_df`.

        The action is "inserted", "updated" (even if the values were unchanged) or "untouched".
        """
        manifest = self._live.record()
        df = self._rows(manifest)
        load_id = manifest.notes.get("load", 0)
        if not manifest.notes.get("wrote_all_offers"):
            source_keys_df = source_df.selectExpr(
                *self._key, f"{load_id} AS offered_by"
            )
            df = df.drop("offered_by").join(source_keys_df, self._key, "left")
        action = f"""CASE {load_id} WHEN inserted_by THEN 'inserted' WHEN offered_by THEN 'updated'
                     ELSE 'untouched' END AS action"""
        return df.selectExpr(*self._spec.columns, action)

    def last_label(self) -> str | None:
        return self._live.record().notes.get("label")

    def set_up(self) -> Manifest:
        """Write the seed rows on first use and complete any interrupted load."""
        manifest = self._with_log_published()
        if not manifest.number:
            return self._replace(manifest, self._rows(manifest), self._initial_size)
        if _batch_folders(manifest):
            key_count = f"approx_count_distinct(xxhash64({', '.join(self._key)}))"
            return self._load_batches(
                manifest, self._extent_of(self._batch_rows(manifest), size=key_count)
            )
        return manifest

    def upsert(
        self,
        df: DataFrame,
        clear: DataFrame | None = None,
        extent: RowStats | None = None,
        origin: LoadMetadata | None = None,
    ) -> None:
        self._load(self.set_up(), df, clear, extent, origin)
        self._merge_small_folders(self._with_log_published())

    def upsert_batches(
        self, df: DataFrame, batch_count: int, extent: RowStats | None = None
    ) -> Iterator[int]:
        """Stage many batches per write, so each commit is a manifest update with no Spark job.

        A batch is visible to readers once committed. A regular upsert merges them all at the end.
        """
        step = self.set_up().notes["buckets"] * _BATCHES_PER_WRITE_AND_BUCKET
        for offset in range(0, batch_count, step):
            yield from self._commit_batches(
                df, offset + 1, min(offset + step, batch_count)
            )
        if extent and batch_count:
            self._load_batches(self._live.record(), extent)
        else:
            self.set_up()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, choosing the bucket count from the session and the size of `df`."""
        self._replace(self._with_log_published(), df, df.count())

    def _load(
        self,
        manifest: Manifest,
        df: DataFrame,
        clear: DataFrame | None = None,
        extent: RowStats | None = None,
        origin: LoadMetadata | None = None,
    ) -> Manifest:
        version = manifest.number + 1
        folders = _bucketed_folders(manifest)
        extent = extent or self._extent_of(df)
        rewritten_days = set() if clear is None else set(self._extent_of(clear).days)
        target_manifest = self._with_room(manifest, extent)
        if needs_rebucketing := target_manifest is not manifest:
            rewritten_days.update(
                day for meta in folders.values() for day in meta["days"]
            )
        is_single_pass = needs_rebucketing or extent.rows > 2 * _bucketed_row_count(
            manifest
        )

        def read_stored(days: EpochDays) -> DataFrame:
            stored_df = self._scan(manifest, folders, days).hint("merge")
            kept_df = (
                stored_df
                if clear is None
                else stored_df.join(clear, self._key, "left_anti")
            )
            return (
                self._buckets(target_manifest).deal(kept_df)
                if needs_rebucketing
                else kept_df
            )

        diff_df = (upserted_rows if is_single_pass else changed_rows)(
            self._buckets(target_manifest).deal(df),
            read_stored(rewritten_days.union(extent.days)),
            self._spec,
        )
        lineage = {
            "inserted_by": F.expr(f"if(change = 'inserted', {version}, inserted_by)"),
            "offered_by": F.expr(f"if(change IS NULL, offered_by, {version})"),
        }
        replaced_agg = (
            f"collect_set(if(change = 'inserted', NULL, {self._day})) AS replaced"
        )
        name, meta = self._write(
            target_manifest, diff_df.withColumns(lineage), "changed", replaced_agg
        )
        rewritten_days.update(meta.pop("replaced"))

        def copy_unchanged_rows() -> dict[str, dict]:
            if is_single_pass or not rewritten_days:
                return {}
            changed_df = self._scan(manifest, {name: meta}, rewritten_days)
            unchanged_df = read_stored(rewritten_days).join(
                changed_df, self._key, "left_anti"
            )
            return dict([self._write(manifest, unchanged_df, "copied")])

        def stage_change_log() -> tuple[str, str] | None:
            if not (self._log and origin and meta["rows"]):
                return None
            written_df = self._spark.read.schema(diff_df.schema).parquet(
                self._live.path_of(name)
            )
            return self._log.draft(
                written_df.where("change != 'confirmed'"), origin.run_date, version
            )

        copied_folders, staged_log = run_concurrently(
            copy_unchanged_rows, stage_change_log
        )
        old_folders = {
            old_name: _mark_days_stale(m, rewritten_days)
            for old_name, m in folders.items()
        }
        return self._commit(
            target_manifest,
            old_folders | {name: meta} | copied_folders,
            load=version,
            wrote_all_offers=is_single_pass,
            label=origin and origin.label,
            log_draft=staged_log,
        )

    def _with_room(self, manifest: Manifest, extent: RowStats) -> Manifest:
        """Return `manifest`, adding buckets if each would exceed twice the target rows per task."""
        total_rows = _bucketed_row_count(manifest) + extent.rows
        if min_tasks_for_rows(total_rows) <= 2 * manifest.notes["buckets"]:
            return manifest
        notes = manifest.notes | {
            "buckets": task_count_for_rows(self._spark, total_rows)
        }
        return Manifest(manifest.number, manifest.folders, notes)

    def _replace(self, manifest: Manifest, df: DataFrame, size: int) -> Manifest:
        new_manifest = Manifest(
            manifest.number, notes={"buckets": task_count_for_rows(self._spark, size)}
        )
        projected_df = df.select(*self._spec.columns)
        # Pre-sort by key: the writer's sort leads with the bucket id, so its sort prefix is useless.
        sorted_df = (
            self._buckets(new_manifest)
            .deal(projected_df)
            .sortWithinPartitions(*self._key)
        )
        return self._commit(
            new_manifest, dict([self._write(new_manifest, sorted_df, "base")])
        )

    def _merge_small_folders(self, manifest: Manifest) -> Manifest:
        """Compact full size tiers and mostly stale folders, per bucket and without a shuffle."""
        while to_compact := _select_folders_to_compact(manifest.folders):
            # The groupBy leaves the data unchanged. It makes Spark read each bucket in one task.
            aggs = (
                f"first({name}) AS {name}"
                for name in (*self._values, *_LINEAGE_COLUMNS)
            )
            df = (
                self._scan(manifest, to_compact)
                .groupBy(*self._key)
                .agg(*map(F.expr, aggs))
            )
            retained = {
                name: meta
                for name, meta in manifest.folders.items()
                if name not in to_compact
            }
            manifest = self._commit(
                manifest, retained | dict([self._write(manifest, df, "merged")])
            )
        return manifest

    def _commit_batches(self, df: DataFrame, first: int, last: int) -> Iterator[int]:
        """Stage and commit batches, bisecting a failed write so those before the bad one commit."""
        manifest = self._live.record()
        name = self._live.new_folder(manifest, "batches")
        batches_df = df.where(F.col("batch_no").between(first, last))
        try:
            batches_df.select(
                *self._spec.columns, F.col("batch_no").cast("bigint")
            ).write.parquet(self._live.path_of(name))
        except (PySparkException, Py4JJavaError):
            if first == last:
                raise
        else:
            for batch_no in range(first, last + 1):
                manifest = self._live.commit(
                    manifest, manifest.folders | {name: {"through": batch_no}}
                )
                yield batch_no
            return
        middle = (first + last) // 2
        yield from self._commit_batches(df, first, middle)
        yield from self._commit_batches(df, middle + 1, last)

    def _load_batches(self, manifest: Manifest, extent: RowStats) -> Manifest:
        """Upsert the committed batches. `extent` holds the stats for their distinct keys."""
        df = self._committed_batches(self._with_room(manifest, extent))
        return self._merge_small_folders(self._load(manifest, df, extent=extent))

    def _batch_rows(self, manifest: Manifest) -> DataFrame:
        """Return the rows of batches that are committed but not yet upserted."""
        folders = _batch_folders(manifest)
        reader = self._spark.read.schema(f"{self._spec.schema}, batch_no bigint")
        last = max(meta["through"] for meta in folders.values())
        return reader.parquet(*map(self._live.path_of, folders)).where(
            f"batch_no <= {last}"
        )

    def _committed_batches(self, manifest: Manifest) -> DataFrame:
        """Deduplicate `_batch_rows` by key, partitioned by bucket to avoid a second shuffle."""
        version_cols = dict.fromkeys(("first_version", "version"), F.col("batch_no"))
        df = (
            self._buckets(manifest)
            .deal(self._batch_rows(manifest))
            .withColumns(version_cols)
        )
        return merge_versions(df, self._spec).select(*self._spec.columns)

    def _with_log_published(self) -> Manifest:
        manifest = self._live.record()
        if self._log and (staged_log := manifest.notes.get("log_draft")):
            self._log.publish(*staged_log)
        return manifest

    @cached_property
    def _initial_size(self) -> int:
        return 0 if self._initial is None else self._initial.count()

    def _rows(self, manifest: Manifest, days: EpochDays | None = None) -> DataFrame:
        """Return current rows. Only unwritten seed rows and pending batches are merged on read."""
        df = self._scan(manifest, _bucketed_folders(manifest), days)
        day_filter = "true" if days is None else _bigint_in_predicate(self._day, days)
        if not manifest.number and self._initial is not None:
            id_column = self._initial.columns[0]
            latest_aggs = (
                f"max_by({name}, {id_column}) AS {name}" for name in self._values
            )
            buckets = BucketSpec(
                task_count_for_rows(self._spark, self._initial_size), self._key
            )
            bucketed_df = buckets.deal(self._initial.where(day_filter))
            seed_df = bucketed_df.groupBy(*self._key).agg(*map(F.expr, latest_aggs))
            df = df.unionByName(seed_df, allowMissingColumns=True)
        if _batch_folders(manifest):
            changed_df = changed_rows(
                self._committed_batches(manifest).where(day_filter), df, self._spec
            )
            df = df.join(changed_df, self._key, "left_anti").unionByName(
                changed_df, True
            )
        return df

    def _scan(
        self,
        manifest: Manifest,
        folders: dict[str, dict],
        days: EpochDays | None = None,
    ) -> DataFrame:
        """Read the current rows of `folders`, pruning those without any of `days` before listing."""
        stored_days = {day for meta in folders.values() for day in meta["days"]}
        scan_days = stored_days if days is None else stored_days.intersection(days)
        to_scan = {
            name: meta
            for name, meta in folders.items()
            if scan_days & set(meta["days"])
        }
        if not to_scan:
            return empty_dataframe(self._spark, self._schema).drop("written_by")
        df = self._buckets(manifest).read(
            self._spark, self._schema, self._live.path, to_scan
        )
        if scan_days != stored_days:
            df = df.where(date_in_predicate(self._spec.dated_by, scan_days))
        stale_ids = {
            (m["written_by"] << 32) + day
            for m in to_scan.values()
            for day in m["stale"]
        }
        is_stale = _bigint_in_predicate(
            f"shiftleft(written_by, 32) + {self._day}", stale_ids
        )
        return df.where(f"NOT {is_stale}").drop("written_by")

    def _write(
        self, manifest: Manifest, bucketed_df: DataFrame, kind: str, *extra_metrics: str
    ) -> tuple[str, dict]:
        """Write a folder and return its name and metadata, collected in the same pass."""
        name = self._live.new_folder(manifest, kind)
        version = manifest.number + 1
        observation = Observation()
        metrics = map(
            F.expr,
            ["count(*) AS rows", f"collect_set({self._day}) AS days", *extra_metrics],
        )
        observed_df = bucketed_df.selectExpr("*", f"{version}L AS written_by").observe(
            observation, *metrics
        )
        self._buckets(manifest).write(observed_df, self._live.path_of(name))
        if not observation.get["rows"]:
            self._live.discard(name)
        return name, observation.get | {"written_by": version, "stale": []}

    def _commit(
        self, manifest: Manifest, folders: dict[str, dict], **notes
    ) -> Manifest:
        live_folders = {name: meta for name, meta in folders.items() if meta["days"]}
        return self._live.commit(manifest, live_folders, **notes)

    def _buckets(self, manifest: Manifest) -> BucketSpec:
        return BucketSpec(manifest.notes["buckets"], self._key)

    def _extent_of(self, df: DataFrame, size: str = "count(*)") -> RowStats:
        return RowStats(*df.selectExpr(f"collect_set({self._day})", size).first())


def date_in_predicate(column: str, days: EpochDays) -> str:
    """Build a SQL predicate for `column` being in `days`, with ranges for Parquet pushdown.

    The ranges are split at the widest gaps between days. With whole-stage codegen, a hundred ranges
    produce a method too large for the JVM to JIT-compile. Testing membership in a lambda excludes
    the filter from whole-stage codegen, so Spark splits it into small methods.
    """
    sorted_days = sorted(days)
    if len(sorted_days) == 1:
        return f"{column} = date_from_unix_date({sorted_days[0]})"
    gaps = [
        (before, after) for before, after in pairwise(sorted_days) if after - before > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHED_RANGES - 1
    ]
    return (
        f"{column} >= date_from_unix_date({sorted_days[0]})"
        f" AND {column} <= date_from_unix_date({sorted_days[-1]})"
        f" AND {_outside_gaps_predicate(column, sorted(widest_gaps))}"
        f" AND exists(array(unix_date({column})), day -> {_bigint_in_predicate('day', sorted_days)})"
    )


def _outside_gaps_predicate(column: str, gaps: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that excludes dates in the sorted `gaps`, using binary search."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    before, after = (f"date_from_unix_date({day})" for day in gaps[middle])
    return (
        f"({column} <= {before} AND {_outside_gaps_predicate(column, gaps[:middle])}"
        f" OR {column} >= {after} AND {_outside_gaps_predicate(column, gaps[middle + 1 :])})"
    )


def _bigint_in_predicate(expr: str, values: Collection[int]) -> str:
    """Build an IN predicate on bigints, since ints generate a `switch` too large to JIT-compile."""
    return (
        f"{expr} + 0L IN ({', '.join(f'{n}L' for n in values)})" if values else "false"
    )


def _bucketed_folders(manifest: Manifest) -> dict[str, dict]:
    return {name: meta for name, meta in manifest.folders.items() if "days" in meta}


def _bucketed_row_count(manifest: Manifest) -> int:
    """Return the number of rows in the bucketed folders, including stale rows."""
    return sum(meta["rows"] for meta in _bucketed_folders(manifest).values())


def _batch_folders(manifest: Manifest) -> dict[str, dict]:
    return {name: meta for name, meta in manifest.folders.items() if "through" in meta}


def _mark_days_stale(meta: dict, rewritten_days: set[int]) -> dict:
    days = set(meta["days"])
    return meta | {
        "days": sorted(days - rewritten_days),
        "stale": [*meta["stale"], *days & rewritten_days],
    }


def _select_folders_to_compact(folders: dict[str, dict]) -> dict[str, dict]:
    """Return the folders of a full size tier or, if there is none, the mostly stale folders."""
    size_tiers = defaultdict(dict)
    for name, meta in folders.items():
        size_tiers[int(math.log(meta["rows"], _FOLDERS_PER_SIZE))][name] = meta
    full_tiers = (
        tier for tier in size_tiers.values() if len(tier) >= _FOLDERS_PER_SIZE
    )
    mostly_stale = {
        name: m for name, m in folders.items() if len(m["stale"]) > len(m["days"])
    }
    return next(full_tiers, mostly_stale)
