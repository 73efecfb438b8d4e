"""Encode text as raw token ids using a vocabulary file from the `tokenizers` library."""

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, field
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundspark.llm.arrays import chunk_by_bytes
from fundspark.llm.word_cache import WordCache

# Little-endian uint32, wide enough for the token ids of any vocabulary.
WIDE_ID_DTYPE = "<u4"

_CHUNK_BYTES = 1 << 21
_LATIN_END = 0x180
_PUNCTUATION = ".,;:!?#$%&*)"
_PROBE_TEXT = (
    " It's  two\twords,\n\nthen 12 McMore... Über; café: yes!? No#$%&*) ".encode()
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, its end-of-document id, and the narrowest dtype that fits all ids."""

    definition: str = field(repr=False)
    end_id: int
    id_type: str
    by_word: bool

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    def share(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the vocabulary so that successive tasks on a worker reuse one encoder."""
        broadcast = spark.sparkContext.broadcast({"fields": astuple(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    Vocabulary(*broadcast.value["fields"])
                )
            return broadcast.value["encoder"]

        return get_encoder


def load_vocabulary(
    file_name: str, end_id: int, by_word: bool = False, folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer from `folder` (default: `$TOKENIZER_DIR`). Spark distributes it to tasks.

    Set `by_word` if the tokenizer discards whitespace, never uses context across it, and treats a
    run of letters as a single pre-token. Workers then cache the encodings of frequent words, which
    produces the same token ids several times faster.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    tokenizer = _open(definition)
    max_id = max(end_id, *tokenizer.get_vocab().values())
    id_type = "<u2" if max_id < 1 << 16 else WIDE_ID_DTYPE
    if by_word:
        expected_ids = _encode_full_text(tokenizer, id_type, _PROBE_TEXT)
        if _WordEncoder(tokenizer, id_type).encode([_PROBE_TEXT]) != [expected_ids]:
            raise ValueError(f"{file_name} gives other ids when it works word by word")
    return Vocabulary(definition, end_id, id_type, by_word)


class Encoder:
    """Encodes text with a vocabulary's tokenizer, caching word encodings if `by_word` is set."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = _open(vocabulary.definition)
        self._id_type = vocabulary.id_type
        self._end = np.array([vocabulary.end_id], self._id_type).tobytes()
        self._words = (
            _WordEncoder(self._tokenizer, self._id_type) if vocabulary.by_word else None
        )

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Encode each UTF-8 text as little-endian token ids followed by the end-of-document id."""
        if self._words:
            encoded = chain.from_iterable(
                map(self._words.encode, chunk_by_bytes(texts, _CHUNK_BYTES))
            )
        else:
            encoded = (
                _encode_full_text(self._tokenizer, self._id_type, text)
                for text in texts
            )
        return (token_ids + self._end for token_ids in encoded)


class _WordEncoder:
    """Encodes texts word by word, caching results to avoid re-encoding repeated words.

    Normalization and pre-tokenization dominate a tokenizer's runtime. The normalized form of each
    Latin letter is therefore precomputed, and runs of those letters go directly to the model.
    Trailing punctuation and all other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_format = np.dtype(id_type).char
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            match self._prepared(f"a{letter}a"):
                case [(pre_token, _)] if pre_token[0] == pre_token[-1] == "a":
                    self._spelling[ord(letter)] = pre_token[1:-1]
        self._plain_word = (
            f"^(?:{'|'.join(map(chr, self._spelling))})+[{_PUNCTUATION}]*$"
        )
        self._ignores_case = self._prepared(ascii_uppercase) == self._prepared(
            ascii_lowercase
        )
        self._runs = WordCache()
        self._others = WordCache()
        self._encode_other = partial(_encode_full_text, tokenizer, id_type)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.values.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, token_ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, self._plain_word)
        letter_runs = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        remainders = _strip_prefixes(words, pc.binary_length(letter_runs).to_numpy())
        letter_runs = (
            pc.ascii_lower(letter_runs) if self._ignores_case else letter_runs
        ).view(pa.binary())
        return pc.binary_join_element_wise(
            self._runs.ids_of(letter_runs, self._encode_run),
            self._others.ids_of(remainders, self._encode_other),
            b"",
        )

    def _encode_run(self, letters: bytes) -> bytes:
        tokens = self._model.tokenize(letters.decode().translate(self._spelling))
        return struct.pack(
            f"<{len(tokens)}{self._id_format}", *[token.id for token in tokens]
        )

    def _prepared(self, text: str) -> list:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return pre_tokenizer.pre_tokenize_str(normalized) if pre_tokenizer else []


def _strip_prefixes(
    words: pa.StringArray, prefix_lengths: np.ndarray
) -> pa.BinaryArray:
    """Remove the first `prefix_lengths` bytes from each word.

    Views the existing data buffer as alternating prefixes and suffixes, then takes the suffixes.
    """
    _, offsets, data = words.buffers()
    split_offsets = np.frombuffer(
        offsets, np.int32, len(words) + 1, 4 * words.offset
    ).repeat(2)[:-1]
    split_offsets[1::2] += prefix_lengths
    segments = pa.Array.from_buffers(
        pa.binary(), 2 * len(words), [None, pa.py_buffer(split_offsets), data]
    )
    return segments.take(np.arange(1, len(segments), 2))


def _open(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_full_text(tokenizer: Tokenizer, id_type: str, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return np.array(encoding.ids, id_type).tobytes()
