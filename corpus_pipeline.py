"""Transform raw documents into packed training sequences in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last preserve the columns of `docs`, including any extra ones regardless of name. Texts are never
truncated, and empty input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from fundspark.llm import (
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
)
from fundspark.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    load_word_vocabulary,
)
from fundspark.session import build_session, pin, pin_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop those in no known language.

    Null texts and texts with no letters are dropped. Unlabelled documents can be kept, but a
    corpus with no labelled text raises `ValueError`. A text that ties between two languages is
    kept only if there is no third. Duplicate rows count once in training and are kept or dropped
    together.
    """
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in at least ten documents.

    Documents that lose all their words or most of a longer text are dropped, so a text with many
    exact or near duplicates is kept once. The lowest id counts as first. Null and empty texts are
    kept, duplicate rows count as one document, and `n_chars` is updated if it matched the length
    of the original text.
    """
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_documents=10, keep_first=True)
    return line_dedup.remove_lines(docs, bitmaps)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, 0.8 similarity).

    Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing half of a benchmark item in any order, or 20 consecutive words.

    Null and empty texts are kept, and an empty benchmark drops nothing. Ids are ignored.
    """
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its raw token ids and position in a training sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    Pieces of equal length are ordered by a hash of their id and piece number.
    """
    pieces = packing.tokenize_and_split(
        docs, load_word_vocabulary(end_id=0), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write one row per training sequence to the new directory `output`."""
    with pin_scope(spark):
        packing.assemble_sequences(run(spark, sf_dir)).write.parquet(output)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    write_sequences(build_session(), *sys.argv[1:])
