"""Line-level deduplication: find frequent lines by hash and record which to keep in bitmaps."""

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.arrays import iter_values
from fundspark.llm.id_filter import IdFilter
from fundspark.llm.rows import (
    left_join_as_struct,
    row_key,
    text_bytes,
    unique_column_name,
    text_or_empty,
)
from fundspark.session import pin, checkpoint_result

_LINES_SCHEMA = "high long, low long, doc_id long, digest long, position long"
_SORT_ORDER = ["high", "low", "doc_id", "digest", "position"]
_RAW_DEFLATE_WBITS = -15


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return `key`, `n_dropped` and `bitmap` for each document that has lines to drop.

    Texts are split on line feeds. Lines are compared by 128-bit hash after trimming ASCII
    whitespace and lowercasing A-Z. Lines of at least `min_chars` code points that occur in at least
    `min_documents` documents are dropped everywhere; with `keep_first`, the first occurrence by id
    and position is kept. Rows with the same id, or a null id, count as one document, and duplicate
    rows have the same lines dropped. Null text is treated as empty, other columns are ignored, and
    empty input returns no rows. See `iter_keep_flags` for the bitmap format, which supports any
    number of lines.

    Rows are range-partitioned by line hash and document id to avoid skew, so even a line that is in
    every document is spread across all tasks. The result is checkpointed and the intermediate
    hashes are cleaned up.
    """
    return checkpoint_result(
        documents.sparkSession,
        lambda: _compute_bitmaps(documents, min_documents, min_chars, keep_first),
    )


def _compute_bitmaps(
    documents: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text"))
    # Materialise because range partitioning reads its input twice, first to sample the boundaries.
    lines = pin(texts.mapInArrow(_make_line_hasher(min_chars), _LINES_SCHEMA))
    sorted_lines = lines.repartitionByRange(*_SORT_ORDER[:3]).sortWithinPartitions(
        *_SORT_ORDER
    )
    flagged = pin(
        sorted_lines.mapInArrow(
            _make_run_scanner(min_documents, keep_first),
            f"{_LINES_SCHEMA}, n_documents long, is_open boolean",
        )
    )
    dropped = flagged.where(~F.col("is_open")).select(*_SORT_ORDER)
    dropped = dropped.union(
        _resolve_boundary_runs(flagged.where("is_open"), min_documents, keep_first)
    )

    @F.arrow_udf("binary")
    def encode_bitmap(positions: pa.Array) -> pa.Array:
        return pa.array(map(_encode_keep_bitmap, iter_values(positions)), pa.binary())

    return (
        dropped.groupBy(F.struct("doc_id", "digest").alias("key"))
        .agg(F.collect_set("position").alias("positions"))
        .select(
            "key",
            F.size("positions").cast("long").alias("n_dropped"),
            encode_bitmap("positions").alias("bitmap"),
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Every row is returned. A null or empty text counts as one empty line. Texts with no dropped
    lines are unchanged. Existing `n_lines` and `n_dropped` columns are overwritten, and other
    columns pass through.
    """
    joined, struct_col = _join_bitmaps(documents, bitmaps)
    return joined.withColumns(
        {
            "text": _filtered_text(F.col(struct_col)["bitmap"]),
            "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
            "n_dropped": F.coalesce(F.col(struct_col)["n_dropped"], F.lit(0)),
        }
    ).drop(struct_col)


def remove_lines(
    documents: DataFrame, bitmaps: DataFrame, boilerplate_chars: int = 300
) -> DataFrame:
    """Remove dropped lines from `text`, and filter out rows left blank or mostly removed.

    A text is mostly removed if it loses more characters than it keeps, beyond an allowance of
    `boilerplate_chars`. Such a text was a near-duplicate, and the remainder would no longer be
    detected as one. An integer `n_chars` column is updated in rows where it equalled the original
    text length; all other values are unchanged.
    """
    joined, struct_col = _join_bitmaps(documents, bitmaps)
    kept_col = unique_column_name(joined, "kept_text")
    removed_chars = F.length("text") - F.length(kept_col)
    has_enough_text = F.col(kept_col).rlike(r"\S") & (
        removed_chars - boilerplate_chars <= F.length(kept_col)
    )
    updates = {"text": F.col(kept_col)}
    if (dtype := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        new_length = F.when(
            F.col("n_chars") == F.length("text"), F.length(kept_col).cast(dtype)
        )
        updates["n_chars"] = new_length.otherwise(F.col("n_chars"))
    return (
        joined.withColumn(kept_col, _filtered_text(F.col(struct_col)["bitmap"]))
        .where(F.col(struct_col).isNull() | has_enough_text)
        .withColumns(updates)
        .drop(struct_col, kept_col)
    )


def iter_keep_flags(bitmap: bytes) -> Iterator[int]:
    """Yield 1 (keep) or 0 (drop) per line from a deflated bitmap. Lines past its end are kept."""
    bits = np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE_WBITS), np.uint8)
    )
    return chain(bits.tolist(), repeat(1))


def _join_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """Like `left_join_as_struct`, but unaffected texts bypass the join to avoid a shuffle."""
    candidates, unaffected = IdFilter.of(bitmaps.select("key.doc_id")).split(documents)
    joined, struct_col = left_join_as_struct(candidates, bitmaps, row_key())
    return joined.union(unaffected.withColumn(struct_col, F.lit(None))), struct_col


def _filtered_text(bitmap: Column) -> Column:
    """Apply `bitmap` to `text`. Only texts with dropped lines are sent to Python, and only once."""

    @F.arrow_udf("binary")
    def filter_lines(texts: pa.Array, masks: pa.Array) -> pa.Array:
        kept_texts = (
            mask and b"\n".join(compress(text.split(b"\n"), iter_keep_flags(mask)))
            for text, mask in zip(iter_values(texts), iter_values(masks))
        )
        return pa.array(kept_texts, pa.binary())

    filtered = filter_lines.asNondeterministic()(
        F.when(bitmap.isNotNull(), text_bytes()), bitmap
    )
    return F.coalesce(filtered.cast("string"), "text")


def _encode_keep_bitmap(positions: list[int]) -> bytes:
    bits = np.ones((max(positions) // 8 + 1) * 8, bool)
    bits[positions] = False
    return zlib.compress(np.packbits(bits).tobytes(), wbits=_RAW_DEFLATE_WBITS)


def _make_line_hasher(min_chars: int):
    def is_long_enough(line: bytes) -> bool:
        return (
            len(line) >= 4 * min_chars
            or len(line.decode(errors="replace")) >= min_chars
        )

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, positions = bytearray(), [], []
            for row, text in enumerate(iter_values(batch["text"])):
                for position, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if is_long_enough(line):
                        hashes += xxhash.xxh3_128_digest(line)
                        rows.append(row)
                        positions.append(position)
            hash_halves = np.frombuffer(hashes, "<i8").reshape(-1, 2).T.copy()
            keys = batch["key"].take(pa.array(rows, pa.int64())).flatten()
            yield pa.record_batch(
                [*hash_halves, *keys, pa.array(positions, pa.int64())], _SORT_ORDER
            )

    return hash_lines


def _make_run_scanner(min_documents: int, keep_first: bool):
    """Build a scanner over sorted lines that counts documents per hash and emits the rows to drop.

    A run is a group of rows with the same hash. The first and last run of a batch may continue in
    another batch or task. Their rows that cannot be resolved locally are emitted with `is_open`
    set, and the first of them carries the run's partial document count.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in filter(len, batches):
            # Columns: the two hash halves, doc_id null flag, doc_id, digest and position.
            columns = [batch[name].fill_null(0).to_numpy() for name in _SORT_ORDER]
            columns.insert(2, np.asarray(batch["doc_id"].is_null()))
            rows = np.column_stack(columns)
            differs = rows != np.vstack(
                [~rows[0] if previous is None else previous, rows[:-1]]
            )
            previous = rows[-1]
            is_new = differs.any(axis=1)
            if not is_new.any():
                continue
            batch, differs = batch.filter(is_new), differs[is_new]
            starts_run = np.r_[True, differs[1:, :2].any(axis=1)]
            starts_document = differs[:, :4].any(axis=1)

            run_ids = np.cumsum(starts_run) - 1
            n_documents = np.bincount(
                run_ids[starts_document], minlength=run_ids[-1] + 1
            )[run_ids]
            is_frequent = n_documents >= min_documents
            is_open = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
                starts_run | ~is_frequent
            )
            is_dropped = is_frequent & ~(starts_run & keep_first)
            with_counts = batch.append_column(
                "n_documents", pa.array(n_documents * starts_run)
            )
            yield with_counts.append_column("is_open", pa.array(is_open)).filter(
                is_open | is_dropped
            )

    return scan


def _resolve_boundary_runs(
    unresolved: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Sum the partial counts of runs at batch boundaries and return the rows to drop."""
    occurrence = F.struct("doc_id", "digest", "position")
    frequent = (
        unresolved.groupBy("high", "low")
        .agg(F.sum("n_documents").alias("total"), F.min(occurrence).alias("first"))
        .where(F.col("total") >= min_documents)
    )
    duplicates = unresolved.join(frequent, ["high", "low"])
    return (
        duplicates.where(occurrence != F.col("first")) if keep_first else duplicates
    ).select(*_SORT_ORDER)
