"""Raw log of every history service attempt, persisted one wave at a time before parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.schemas import INPUT_SCHEMAS
from fundspark.sources.batches import BatchTable

# `answered_by` is the attempt's own id or, during a replay, the id of the recorded response.
_SCHEMA = (
    f"{INPUT_SCHEMAS['api_responses']}, query_string string, attempt int, succeeded boolean,"
    " answered_by bigint, wave int, job string"
)


class ResponseLog(BatchTable):
    """Stores each wave of a download as one atomically committed batch.

    A job resumes from the waves whose prices have not yet been written to the price store.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def wave_count(self) -> int:
        return len(self.added_names())

    def after(self, wave: int) -> DataFrame:
        return self.read(self.added_names()[wave:])

    def unused(self, job: str) -> DataFrame:
        wave_offsets = self._live.record().notes.get("used_waves", {})
        return self.after(wave_offsets.get(job, 0)).where(F.col("job") == job)

    def mark_used(self, job: str) -> None:
        manifest = self._live.record()
        wave_offsets = manifest.notes.get("used_waves", {}) | {
            job: len(manifest.folders)
        }
        self._live.commit(manifest, manifest.folders, used_waves=wave_offsets)
