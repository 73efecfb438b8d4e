"""Manifest that tracks a table's live folders so that commits are atomic.

Parquet has no MERGE, and overwriting a table in place loses data if the job fails midway. Each
commit therefore writes new folders, then a new manifest listing all live folders. Opening a table
reads the manifest and needs no directory listing, regardless of the number of commits. Only one
writer per table is supported at a time.

Few file systems can replace a file atomically, so commits alternate between two manifest files and
readers use the higher version.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fundspark.errors import JobAbortedError
from fundspark.sources import files

_MANIFEST_FILES = ("_LIVE-0", "_LIVE-1")
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-(?P<own>[0-9a-f]{8}-)?[a-z]+.*"
)

# Folders written by this process, keyed by table path. The process never deletes any others.
_written_here: dict[str, set[str]] = {}


@dataclass(frozen=True)
class Manifest:
    """Table snapshot at version `number`, with its live `folders` (oldest first) and metadata."""

    number: int = 0
    folders: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class ManifestStore:
    """Manages the manifests and data folders of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self) -> Manifest:
        return (
            max(self._records(), key=lambda manifest: manifest.number, default=None)
            or self._blank()
        )

    def new_folder(self, manifest: Manifest, kind: str) -> str:
        """Generate a unique folder name for the commit that follows `manifest`."""
        name = f"{manifest.number + 1:08d}-{uuid.uuid4().hex[:8]}-{kind}"
        _written_here.setdefault(self.path, set()).add(name)
        return name

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def commit(
        self, before: Manifest, folders: Mapping[str, dict], **notes: Any
    ) -> Manifest:
        """Commit `folders` as the live set, merging `notes` into the notes of `before`."""
        new_manifest = Manifest(before.number + 1, dict(folders), before.notes | notes)
        manifest_path = self.path_of(
            _MANIFEST_FILES[new_manifest.number % len(_MANIFEST_FILES)]
        )
        files.write_whole(
            self.spark,
            manifest_path,
            json.dumps(vars(new_manifest), separators=(",", ":")),
        )
        return new_manifest

    def superseded(self) -> list[str]:
        """List folders superseded by later commits or orphaned by failed ones, from any writer."""
        return self._unneeded(files.list_names(self.spark, self.path))

    def discard(self, name: str) -> None:
        """Delete a folder that is not live. It must have been written by this process."""
        _written_here[self.path].remove(name)
        fs, folder_path = files.locate(self.spark, self.path_of(name))
        fs.delete(folder_path, True)

    def discard_own_superseded(self) -> None:
        for name in self._unneeded(sorted(_written_here.get(self.path, ()))):
            self.discard(name)

    def _unneeded(self, names: list[str]) -> list[str]:
        """Return the folders in `names` that are safe to delete.

        Excludes folders in either manifest, since a reader may still be using the previous one,
        and folders of the next commit, which may be in progress.
        """
        manifests = self._records()
        referenced = {name for manifest in manifests for name in manifest.folders}
        latest_version = max((manifest.number for manifest in manifests), default=0)
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        return [
            m.string
            for m in matches
            if m.string not in referenced and int(m["number"]) <= latest_version
        ]

    def _records(self) -> list[Manifest]:
        texts = (
            files.read_text(self.spark, self.path_of(name)) for name in _MANIFEST_FILES
        )
        return [Manifest(**json.loads(text)) for text in texts if text]

    def _blank(self) -> Manifest:
        """Return an empty manifest. Raise on a legacy layout, which would otherwise look empty."""
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        if any(match and not match["own"] for match in matches):
            raise JobAbortedError(
                f"{self.path} has an older layout; export it with that version first"
            )
        return Manifest()


def discard_own_superseded(spark: SparkSession, root: str) -> None:
    """Delete the superseded folders written by this process in all tables under `root`."""
    for path in list(_written_here):
        if path.startswith(f"{root}/"):
            ManifestStore(spark, path).discard_own_superseded()
