"""The files of a token store, as tasks and training processes read and write them.

tokens/<shard>.bin   raw little-endian ids, document after document
index/<bucket>.mph   the number of levels and the words of each (32-bit), the words of the
                     perfect hash function, and then one `ENTRY` per key, by the key's number
store.json           the format, the type of the ids and the number of buckets; written last
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from fundspark.llm import perfect_hash
from fundspark.llm.arrays import mix64

FORMAT_VERSION = "token-store-1"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)


def compute_fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Scrambled ids. No two ids share one, so an unknown id is never taken for a stored one."""
    return mix64(doc_ids.astype(np.int64).view(np.uint64))


@dataclass(frozen=True)
class _FileBackedArray:
    """An array in a file. Indexing it reads only the stretch that holds the wanted records."""

    file: pa.NativeFile
    start: int
    record: np.dtype

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        first = int(places.min())
        last = int(places.max())
        size = self.record.itemsize
        raw = self.file.read_at((last - first + 1) * size, self.start + first * size)
        return np.frombuffer(raw, self.record)[places - first]


@dataclass(frozen=True)
class TokenFiles:
    """A store's files, on any file system that PyArrow reaches."""

    uri: str
    id_type: str
    n_buckets: int = 1

    @classmethod
    def open(cls, uri: str) -> "TokenFiles":
        """A finished store; one whose writing was cut short has no description and is refused."""
        system, root = fs.FileSystem.from_uri(uri)
        with system.open_input_stream(f"{root}/store.json") as file:
            description = json.loads(file.read())
        if description["format"] != FORMAT_VERSION:
            raise ValueError(
                f"{uri} has format {description['format']}, not {FORMAT_VERSION}"
            )
        return cls(uri, description["id_type"], description["n_buckets"])

    def get(self, doc_id: int) -> np.ndarray | None:
        """One document's ids, or None, in a few small reads however large the store is."""
        key = np.array([doc_id])
        is_stored, entries = self.find(int(self.buckets(key)[0]), key)
        if not is_stored[0]:
            return None
        _, shard, offset, n_tokens = entries[0].tolist()
        with self.open_shard(shard) as file:
            return np.frombuffer(self.read_ids(file, offset, n_tokens), self.id_type)

    def buckets(self, doc_ids: np.ndarray) -> np.ndarray:
        return (compute_fingerprints(doc_ids) % np.uint64(self.n_buckets)).astype(
            np.int64
        )

    def find(self, bucket: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of one bucket's `doc_ids` are stored, and the entries of those that are."""
        keys = compute_fingerprints(doc_ids)
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        with self._open(_index_path(bucket)) as file:
            n_levels = int.from_bytes(file.read(4), "little")
            level_words = np.frombuffer(file.read(4 * n_levels), "<u4").tolist()
            words = _FileBackedArray(file, file.tell(), perfect_hash.WORD_DTYPE)
            table = _FileBackedArray(
                file,
                words.start + sum(level_words) * words.record.itemsize,
                INDEX_ENTRY_DTYPE,
            )
            numbers = perfect_hash.lookup_indices(keys, level_words, words)
            if (numbered := numbers >= 0).any():
                entries[numbered] = table[numbers[numbered]]
        is_stored = numbered & (entries["fingerprint"] == keys)
        return is_stored, entries[is_stored]

    def open_shard(self, shard: int) -> pa.NativeFile:
        return self._open(_shard_path(shard))

    def read_ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> bytes:
        width = np.dtype(self.id_type).itemsize
        raw = file.read_at(n_tokens * width, offset * width)
        if len(raw) < n_tokens * width:
            raise OSError(f"a shard of {self.uri} is shorter than its index says")
        return raw

    def create_shard(self, shard: int):
        return self._create(_shard_path(shard))

    def write_index(self, bucket: int, entries: np.ndarray) -> None:
        level_words, words = perfect_hash.build_perfect_hash(entries["fingerprint"])
        order = np.argsort(
            perfect_hash.lookup_indices(entries["fingerprint"], level_words, words)
        )
        with self._create(_index_path(bucket)) as file:
            for part in (
                np.array([len(level_words), *level_words], "<u4"),
                words,
                entries[order],
            ):
                file.write(part.tobytes())

    def finish(self) -> None:
        description = {
            "format": FORMAT_VERSION,
            "id_type": self.id_type,
            "n_buckets": self.n_buckets,
        }
        with self._create("store.json") as file:
            file.write(json.dumps(description).encode())

    def _open(self, name: str) -> pa.NativeFile:
        system, root = fs.FileSystem.from_uri(self.uri)
        return system.open_input_file(f"{root}/{name}")

    @contextmanager
    def _create(self, name: str) -> Iterator[pa.NativeFile]:
        """A file that gets its name only when whole, so a lost or repeated task does no harm."""
        system, root = fs.FileSystem.from_uri(self.uri)
        folder = f"{root}/{name}".rpartition("/")[0]
        system.create_dir(folder)
        draft = f"{folder}/.draft-{uuid.uuid4().hex}"
        with system.open_output_stream(draft, buffer_size=1 << 20) as file:
            yield file
        system.move(draft, f"{root}/{name}")


def _shard_path(shard: int) -> str:
    return f"tokens/{shard:015d}.bin"


def _index_path(bucket: int) -> str:
    return f"index/{bucket:09d}.mph"
