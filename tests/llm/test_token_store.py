import itertools
from pathlib import Path

import numpy as np
import pytest

from fundspark.llm import perfect_hash, token_store
from fundspark.llm.queries import load_word_vocabulary
from fundspark.llm.token_files import TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)
from tests.support import configured, failing, values

TEXTS = dict(
    zip(
        itertools.count(-40, 7),
        [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(60))],
    )
)
TEXTS |= {0: "zero", 2**63 - 1: random_text("long", 20_000), -(2**63): "least"}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens") / "store é")
    rows = [*reversed(TEXTS.items()), (None, "no id"), (0, "zero"), (0, "another")]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, settings):
        documents_df = make_documents_df(spark, rows, clashing=True)
        token_store.write_store(
            documents_df,
            store_dir,
            load_word_vocabulary(2),
            shard_tokens=500,
            bucket_keys=2,
        )
    return store_dir


def test_shards_sorted_by_name_contain_all_tokens_in_doc_id_order(store, encode):
    shard_paths = sorted(Path(store, "tokens").iterdir())
    token_ids = np.frombuffer(
        b"".join(path.read_bytes() for path in shard_paths), "<u2"
    )
    assert len(shard_paths) > 8
    assert token_ids.tolist() == [
        n for _, text in sorted(TEXTS.items()) for n in encode(text, 2)
    ]


def test_read_store_rejects_narrowing_token_id_type(spark, store):
    with pytest.raises(ValueError, match="do not fit"):
        token_store.read_store(spark, store, "<i2")


@pytest.mark.parametrize("id_type", [None, "<u4"])
def test_documents_round_trip_with_start_offsets(spark, store, encode, id_type):
    rows_by_doc_id = collect_by_doc_id(token_store.read_store(spark, store, id_type))
    offset = 0
    assert rows_by_doc_id.keys() == TEXTS.keys()
    for doc_id, row in sorted(rows_by_doc_id.items()):
        token_ids = encode(TEXTS[doc_id], 2)
        assert (row["start"], row["n_tokens"]) == (offset, len(token_ids))
        assert np.frombuffer(row["ids"], id_type or "<u2").tolist() == token_ids
        offset += len(token_ids)


def test_lookup_by_doc_id_returns_only_stored_documents(spark, store, encode):
    token_files = TokenFiles.open(Path(store).as_uri())
    for doc_id in range(-100, 600):
        token_ids = token_files.get(doc_id)
        assert (
            token_ids.tolist() == encode(TEXTS[doc_id], 2)
            if doc_id in TEXTS
            else token_ids is None
        )
    keys_df = make_documents_df(spark, [(0,), (0,), (1,), (None,), (2,)])
    assert values(token_store.fetch(keys_df, store), "doc_id") == [(0,), (2,)]


def test_store_cannot_be_overwritten_or_read_after_partial_write(
    spark, store, tmp_path
):
    documents_df = make_documents_df(spark, [(1, "one")])
    vocabulary = load_word_vocabulary(2)
    with pytest.raises(FileExistsError):
        token_store.write_store(documents_df, store, vocabulary)
    with failing(token_store, "_write_index"):
        token_store.write_store(documents_df, str(tmp_path), vocabulary)
    with pytest.raises(FileNotFoundError):
        token_store.read_store(spark, str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(size):
    keys = np.arange(size, dtype=np.uint64) << np.uint64(20)
    level_words, words = perfect_hash.build_perfect_hash(keys)
    assert sorted(perfect_hash.lookup_indices(keys, level_words, words)) == list(
        range(size)
    )
    assert words.nbytes <= 0.7 * size + 60
