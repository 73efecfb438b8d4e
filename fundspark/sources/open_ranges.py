"""Date ranges of failed requests, persisted across runs until a successful request covers them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.date_ranges import normalize_request_log, open_ranges
from fundspark.operators.responses import REQUEST_KEY
from fundspark.session import empty_dataframe
from fundspark.sources.live_folders import ManifestStore, Manifest

_SCHEMA = (
    "scheme_code string, from_date date, to_date date, turn bigint, succeeded boolean"
)
_MAX_UNSETTLED_RUNS = 32


class OpenRanges:
    """Stores open ranges as a compacted snapshot plus an append-only log of later run outcomes.

    Until the first compaction (`settle`), the snapshot is derived from `request_log`.
    """

    def __init__(
        self, spark: SparkSession, path: str, request_log: DataFrame | None = None
    ):
        self._spark = spark
        self._live = ManifestStore(spark, path)
        self._request_log = request_log

    def read(self) -> DataFrame:
        """Return the maximal open ranges as `(scheme_code, from_date, to_date)`."""
        manifest = self._live.record()
        states = {metadata["state"] for metadata in manifest.folders.values()}
        snapshot_df = self._folders(manifest, "settled").select(*REQUEST_KEY)
        if "settled" not in states and self._request_log is not None:
            snapshot_df = open_ranges(normalize_request_log(self._request_log))
        if states <= {"settled"}:
            return snapshot_df
        return open_ranges(
            snapshot_df.selectExpr("*", "0L AS turn", "false AS succeeded")
            .unionByName(self._folders(manifest, "done"))
            .unionByName(self._folders(manifest, "begun").where("NOT succeeded"))
        )

    def settle(self) -> DataFrame:
        """Compact the snapshot and logged outcomes into a new snapshot, and read it back."""
        manifest = self._live.record()
        if [metadata["state"] for metadata in manifest.folders.values()] != ["settled"]:
            name = self._write(manifest, self.read(), "settled")
            self._live.commit(manifest, {name: {"state": "settled"}})
        return self.read()

    @contextmanager
    def updating(self, outcomes: DataFrame) -> Iterator[None]:
        """Record request outcomes around a `with` block that writes their prices.

        Failures take effect before the block, because it may permanently advance a series past
        them. Successes take effect only after it, so a crash in between never closes a range whose
        prices were lost.
        """
        if len(self._live.record().folders) >= _MAX_UNSETTLED_RUNS:
            self.settle()
        manifest = self._live.record()
        version_col = F.lit(manifest.number + 1).cast("bigint").alias("turn")
        name = self._write(
            manifest,
            outcomes.select(*REQUEST_KEY, version_col, "succeeded"),
            "outcomes",
        )
        manifest = self._live.commit(
            manifest, manifest.folders | {name: {"state": "begun"}}
        )
        yield
        self._live.commit(manifest, manifest.folders | {name: {"state": "done"}})

    def _write(self, manifest: Manifest, df: DataFrame, kind: str) -> str:
        name = self._live.new_folder(manifest, kind)
        df.write.parquet(self._live.path_of(name))
        return name

    def _folders(self, manifest: Manifest, state: str) -> DataFrame:
        names = [
            name
            for name, metadata in manifest.folders.items()
            if metadata["state"] == state
        ]
        if not names:
            return empty_dataframe(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(*map(self._live.path_of, names))
