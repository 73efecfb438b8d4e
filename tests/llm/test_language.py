import numpy as np
import pytest

from fundspark.llm import language
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
)

SETTINGS = language.KernelSettings(n_landmarks=40, texts_per_language=30)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 5 + n % 40, lang), lang)
        for lang in SYLLABLES
        for n in range(100)
    ]
    rows += [(None, random_text("hot"), "aa")] * 300
    rows += [(1, random_text(1), None), (2, None, "zz"), (3, "1", "zz")]
    return language.fit_language_model(
        make_documents_df(spark, rows, clashing=True), SETTINGS
    )


def test_predicts_language_of_unseen_texts_ignoring_existing_label(spark, model):
    ground_truth = [
        (lang, random_text(f"new {n}", 4 + n, lang))
        for lang in SYLLABLES
        for n in range(40)
    ]
    ground_truth.append(("bb", random_text("long", 50_000, "bb")))
    rows = [(doc_id, text, "dd") for doc_id, (_, text) in enumerate(ground_truth)]
    records = collect_records(
        language.with_language(make_documents_df(spark, rows, clashing=True), model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        np.mean([row["lang_pred"] == ground_truth[row["doc_id"]][0] for row in records])
        >= 0.99
    )
    assert all(0.5 < row["score"] <= 1 for row in records)
    corpus.assert_clashing_columns_preserved(records[0])


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_dropped(
    spark, model
):
    predictions = model.predict([(text or "").encode() for text in EDGE_CASE_TEXTS])
    for text, (predicted_lang, score) in zip(EDGE_CASE_TEXTS, predictions):
        assert (
            (predicted_lang == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
    texts = [
        None,
        "",
        "12 ² ½ Ⅷ _",
        "καλημέρα κόσμε, τι κάνεις σήμερα",
        random_text("kept"),
    ]
    docs_df = make_documents_df(
        spark, [*with_ids(texts), (None, random_text("kept")), (4, random_text("kept"))]
    )
    filtered_df = language.filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_records(filtered_df)] == [4, None, 4]


def test_presence_kernel_is_cosine_similarity_of_ngram_sets():
    texts = ["Abab", "baba cd", "é"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    ngrams = [SETTINGS.grams(text.encode()) for text in texts]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert language.presence_kernel(ngrams, ngrams) == pytest.approx(np.array(expected))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (n, random_text(n, 10, lang), lang) for lang in ("aa", "cc") for n in range(8)
    ]
    fitted_model = language.fit_language_model(make_documents_df(spark, rows), SETTINGS)
    train_ngrams = [SETTINGS.grams(text.encode()) for _, text, _ in rows]
    query_ngrams = [
        SETTINGS.grams(random_text("new", 9, lang).encode()) for lang in SYLLABLES
    ]
    regularized_kernel = language.presence_kernel(
        train_ngrams, train_ngrams
    ) + SETTINGS.ridge * np.eye(16)
    coefficients = np.linalg.solve(regularized_kernel, np.repeat(np.eye(2), 8, axis=0))
    expected = language.presence_kernel(query_ngrams, train_ngrams) @ coefficients
    assert fitted_model.outputs(query_ngrams) == pytest.approx(expected, abs=1e-4)


def test_model_fitted_without_labels_identifies_no_language(spark):
    empty_model = language.fit_language_model(
        make_documents_df(spark, [(1, random_text(1))])
    )
    assert empty_model.predict([random_text(1).encode()]) == [("und", 0.0)]
    with pytest.raises(ValueError, match="no language was learned"):
        language.filter_identified_languages(
            make_documents_df(spark, [(1, random_text(1))]), empty_model
        )


@pytest.mark.parametrize("n_languages", [1, 2, 4])
def test_filter_drops_unknown_languages_and_keeps_short_texts(spark, n_languages):
    known_languages = list(SYLLABLES)[:n_languages]
    rows = [
        (n, random_text(n, 60, lang), lang)
        for lang in known_languages
        for n in range(30)
    ]
    fitted_model = language.fit_language_model(make_documents_df(spark, rows), SETTINGS)
    unknown_lang_texts = [
        "Съешь же ещё этих мягких французских булок да выпей чаю",
        "الطقس جميل اليوم ونحن ذاهبون للمشي في الحديقة",
        "Tänään on kaunis päivä ja me menemme ystävien kanssa kävelylle puistoon",
    ]
    known_lang_texts = [
        random_text("new", n_words, lang)
        for lang in known_languages
        for n_words in (2, 60, 3000)
    ]
    filtered_df = language.filter_identified_languages(
        make_documents_df(spark, with_ids([*unknown_lang_texts, *known_lang_texts])),
        fitted_model,
    )
    assert [row["text"] for row in collect_records(filtered_df)] == known_lang_texts


def test_fit_rejects_more_languages_than_landmarks(spark):
    rows = [(n, random_text(n), f"lang {n}") for n in range(SETTINGS.n_landmarks + 1)]
    with pytest.raises(ValueError, match="more languages than the 40 landmarks"):
        language.fit_language_model(make_documents_df(spark, rows), SETTINGS)
