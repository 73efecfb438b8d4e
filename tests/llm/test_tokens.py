import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundspark.llm import tokens, word_cache
from fundspark.llm.queries import load_word_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

LATIN_TEXT = st.text(st.characters(max_codepoint=0x17F))
EDGE_CASE_TEXT = st.text("aAsté'.,!? \n\u0301\u00a0İſ1<|>")


def encode_to_ids(encoder, texts):
    encoded = encoder.encode((text or "").encode() for text in texts)
    return [np.frombuffer(raw, "<u2").tolist() for raw in encoded]


@pytest.fixture(scope="module")
def by_word():
    return tokens.Encoder(load_word_vocabulary(end_id=2))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.one_of(st.text(), LATIN_TEXT, EDGE_CASE_TEXT), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(by_word, encode, texts):
    assert encode_to_ids(by_word, texts) == [encode(text, 2) for text in texts]


def test_full_cache_and_hash_collisions_do_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOTS", 64)
    monkeypatch.setattr(word_cache, "_MAX_BYTES", 1500)
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n % 5, 80, "bb").title() + "." for n in range(12)),
        "x" * 9999,
    ]
    encoder = tokens.Encoder(load_word_vocabulary(end_id=2))
    assert encode_to_ids(encoder, texts) == [encode(text, 2) for text in texts]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        tokens.load_vocabulary("byte_bpe_50k.json", 50256, by_word=True)
    assert tokens.load_vocabulary("byte_bpe_50k.json", 70_000).id_type == "<u4"
