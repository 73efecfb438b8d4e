"""Language identification with a string kernel.

The kernel is the blended-spectrum presence kernel: the cosine similarity of two texts' sets of
character n-grams, up to a maximum length. A few hundred training texts serve as Nyström
landmarks, and one ridge regression per language is fitted on the kernel values against them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.arrays import (
    distinct,
    chunk_by_bytes,
    intersection_sizes,
    releasing_memory,
    iter_values,
)
from fundspark.llm.rows import text_bytes, unique_column_name, text_or_empty
from fundspark.session import pin

UNDETERMINED = "und"

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCORING_CHUNK_BYTES = 1 << 17
_FITTING_CHUNK_BYTES = 1 << 21
_FITTING_TASKS = 8
_SAMPLING_HASH_RANGE = 1 << 40
# Regression targets are 0 and 1, so the outputs are scaled up before the softmax.
_SOFTMAX_SCALE = 10.0
# A text's language is unknown if both its regression output and known n-gram ratio are below this.
_MIN_EVIDENCE = 2 / 3


@dataclass(frozen=True)
class KernelSettings:
    """Kernel hyperparameters and training sample limits.

    At most `texts_per_language` distinct texts per language are sampled by hash. Fitting holds
    `n_landmarks` sets of at most 2 ** `hash_bits` n-grams, and 2 ** `hash_bits` weights per
    language.
    """

    max_gram: int = 4
    hash_bits: int = 18
    n_landmarks: int = 256
    ridge: float = 0.01
    texts_per_language: int = 1000

    def grams(self, text: bytes) -> np.ndarray:
        """Return the lowercased text's distinct n-gram hashes; empty if it has no letters."""
        lowered = text.decode(errors="replace").lower()
        if not any(map(str.isalpha, lowered)):
            return np.empty(0, np.uint32)
        code_points = np.frombuffer(f" {lowered} ".encode("utf-32-le"), np.uint32)
        spectrum = [code_points * _NGRAM_HASH_MULTIPLIER]
        for length in range(1, self.max_gram):
            prefixes = spectrum[-1][:-1]
            spectrum.append(
                (prefixes ^ prefixes >> 15 ^ code_points[length:])
                * _NGRAM_HASH_MULTIPLIER
            )
        return distinct(np.concatenate(spectrum) >> 32 - self.hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the landmarks' presence matrix times their fitted coefficients. The kernel is an
    inner product, so kernel values times coefficients equal a text's normalised presence vector
    times `weights`. Scoring cost is therefore independent of the number of landmarks.
    """

    settings: KernelSettings
    languages: list[str]
    weights: np.ndarray

    def outputs(self, gram_sets: list[np.ndarray]) -> np.ndarray:
        """Multiply the normalised sparse presence matrix by `weights`. Sets must be non-empty."""
        sizes = np.array([len(grams) for grams in gram_sets])
        terms = self.weights.take(np.concatenate(gram_sets), axis=0)
        return (
            np.add.reduceat(terms, np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]
        )

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        gram_sets = [self.settings.grams(text) for text in texts]
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [row for row, grams in enumerate(gram_sets) if len(grams)]
        if rows and self.languages:
            outputs = self.outputs([gram_sets[row] for row in rows])
            for row, best, score in zip(
                rows, outputs.argmax(axis=1), _softmax_confidence(outputs)
            ):
                predictions[row] = (self.languages[best], float(score))
        return predictions

    def identifies(self, texts: list[bytes], min_score: float) -> np.ndarray:
        """Return a mask of the texts in a known language with a score of at least `min_score`.

        Scores are relative, so with only one or two languages even a text in an unknown language
        scores high. The raw regression output is low for such texts, but also for very short ones,
        so a text is still accepted if most of its n-grams occur in the landmarks.
        """
        gram_sets = [self.settings.grams(text) for text in texts]
        mask = np.zeros(len(texts), bool)
        rows = [row for row, grams in enumerate(gram_sets) if len(grams)]
        if rows and self.languages:
            outputs = self.outputs([gram_sets[row] for row in rows])
            for row, output, score in zip(
                rows, outputs.max(axis=1), _softmax_confidence(outputs)
            ):
                evidence = (
                    output
                    if output >= _MIN_EVIDENCE
                    else self._known_share(gram_sets[row])
                )
                mask[row] = score >= min_score and evidence >= _MIN_EVIDENCE
        return mask

    @cached_property
    def _is_known(self) -> np.ndarray:
        return self.weights.any(axis=1)

    def _known_share(self, grams: np.ndarray) -> float:
        """Return the fraction of `grams` found in the landmarks, corrected for hash collisions."""
        collision_rate = np.count_nonzero(self._is_known) / (len(self._is_known) + 1)
        return (self._is_known[grams].mean() - collision_rate) / (1 - collision_rate)


def _softmax_confidence(outputs: np.ndarray) -> np.ndarray:
    return 1 / np.exp(
        _SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
    ).sum(axis=1)


def presence_kernel(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    norms = [np.sqrt([max(1, len(grams)) for grams in sets]) for sets in (left, right)]
    return intersection_sizes(left, right) / np.outer(*norms)


def fit_language_model(
    labelled: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on the deduplicated rows with a non-null `lang` and a letter in `text`.

    Tasks compute partial sums of the normal equations, and the driver solves one system of
    `n_landmarks` unknowns. If no rows qualify, the model has no languages. Each language needs a
    landmark, so more languages than `n_landmarks` raise `ValueError`; increase that setting as
    needed.
    """
    sample = pin(_sample_training_texts(labelled, settings))
    languages = sorted(
        language for (language,) in sample.select("lang").distinct().collect()
    )
    weights = np.zeros((1 << settings.hash_bits, len(languages)), np.float32)
    if languages:
        landmarks = _select_landmarks(
            sample, settings, settings.n_landmarks // len(languages)
        )
        partial_sums = sample.repartition(_FITTING_TASKS).mapInArrow(
            _make_normal_equation_accumulator(settings, languages, landmarks),
            "sums binary",
        )
        total = sum(
            np.frombuffer(part).reshape(len(landmarks), -1)
            for (part,) in partial_sums.collect()
        )
        gram_matrix, moments = np.hsplit(total, [len(landmarks)])
        penalty = settings.ridge * presence_kernel(landmarks, landmarks)
        coefficients = np.linalg.lstsq(gram_matrix + penalty, moments)[0]
        for grams, row in zip(landmarks, coefficients):
            weights[grams] += row / np.sqrt(max(1, len(grams)))
    return LanguageModel(settings, languages, weights)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` (0 to 1), based only on `text`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Texts are never truncated, and null or
    duplicate ids have no effect. Existing `lang_pred` and `score` columns are overwritten. Empty
    input returns no rows.
    """
    prediction_col = unique_column_name(documents, "prediction")
    fields = {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
    predicted = documents.withColumn(
        prediction_col, _make_predictor(model)(text_bytes())
    )
    return predicted.withColumns(fields).drop(prediction_col)


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose text passes `model.identifies`.

    Raises `ValueError` if the model has no languages and any text contains a letter, since every
    row would otherwise be dropped.
    """
    if (
        not model.languages
        and not documents.where(text_or_empty().rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError("no language was learned: some texts need a label in `lang`")

    @F.arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_bytes(iter_values(texts), _SCORING_CHUNK_BYTES)
        mask = [flag for chunk in chunks for flag in model.identifies(chunk, min_score)]
        return pa.array(mask, pa.bool_())

    return documents.where(is_identified(text_bytes()))


def _make_predictor(model: LanguageModel):
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_bytes(iter_values(texts), _SCORING_CHUNK_BYTES)
        predictions = [
            prediction for chunk in chunks for prediction in model.predict(chunk)
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict


def _sample_training_texts(labelled: DataFrame, settings: KernelSettings) -> DataFrame:
    """Return `lang`, `text` and `rank`, downsampling each language before the rows are shuffled."""
    rows = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn(
        "draw",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE,
    )
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts.take(settings.n_landmarks + 1))
    if len(counts) > settings.n_landmarks:
        raise ValueError(
            f"there are more languages than the {settings.n_landmarks} landmarks"
        )
    limit = settings.texts_per_language
    languages = F.lit(list(counts)).cast("array<string>")
    sample_rates = F.lit([2 * limit / count for count in counts.values()]).cast(
        "array<double>"
    )
    return (
        rows.where(
            F.col("draw") < F.map_from_arrays(languages, sample_rates)[F.col("lang")]
        )
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= limit)
        .select("lang", text_bytes().alias("text"), "rank")
    )


def _select_landmarks(
    sample: DataFrame, settings: KernelSettings, per_language: int
) -> list[np.ndarray]:
    @F.arrow_udf("binary")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            (settings.grams(text).tobytes() for text in iter_values(texts)), pa.binary()
        )

    landmarks = sample.where(F.col("rank") <= per_language).select(
        "lang", "rank", hash_ngrams("text")
    )
    return [np.frombuffer(raw, np.uint32) for _, _, raw in sorted(landmarks.collect())]


def _make_normal_equation_accumulator(
    settings: KernelSettings, languages: list[str], landmarks: list[np.ndarray]
):
    @releasing_memory
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in batches:
            labels = map(languages.index, batch["lang"].to_pylist())
            for texts in chunk_by_bytes(
                iter_values(batch["text"]), _FITTING_CHUNK_BYTES
            ):
                kernel = presence_kernel(
                    [settings.grams(text) for text in texts], landmarks
                )
                targets = np.eye(len(languages))[[next(labels) for _ in texts]]
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    return accumulate
