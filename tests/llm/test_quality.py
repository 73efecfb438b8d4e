import random
import re
from collections import Counter

from fundspark.llm import quality
from fundspark.session import pin
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
)
from tests.support import get_physical_plan, values

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_brute_force_without_a_shuffle(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "c#\n", "\t"], k=n)) for n in range(60)
    ]
    rows = with_ids([*EDGE_CASE_TEXTS, *texts, random_text("long", 40_000) * 2])
    metrics_df = quality.with_quality_metrics(
        pin(make_documents_df(spark, rows, clashing=True))
    )
    records_by_id = collect_by_doc_id(metrics_df)
    for doc_id, text in rows:
        assert [records_by_id[doc_id][name] for name in METRIC_COLUMNS] == brute_force(
            text or ""
        )
    corpus.assert_clashing_columns_preserved(records_by_id[0])
    assert "Exchange" not in get_physical_plan(metrics_df)
    assert (
        get_physical_plan(metrics_df.where("n_repeat_words < n_words")).count(
            "sort_array"
        )
        == 1
    )


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    footer = random_text("footer", 55)
    rows = [
        (n, f"{random_text(n)}\n\nPage {n}  {footer.upper()}", None, "big")
        for n in range(21)
    ]
    rows += [(n, random_text(n), None, "big") for n in range(21, 60)]
    rows += [(60, f"page 7 {footer}\nfew own words\npage 8 {footer}", None, "big")]
    rows += [(61, f"page 7 {footer}", None, "elsewhere"), (62, None, None, "big")]
    rows += [(n, f"menu\n{random_text(n)}", None, None) for n in range(70, 75)]
    rows += [(80, f"menu\n{random_text(80)}", None, "repeated")] * 30
    rows += [(None, f"{random_text(81)}\npage 1 {footer}", None, "big")]
    result_df = quality.evaluate_quality(make_documents_df(spark, rows, clashing=True))
    records = collect_records(result_df)
    assert len(records) == len(rows)

    actual = {
        r["doc_id"]: (r["clean_text"], r["n_removed_lines"], r["kept"]) for r in records
    }
    assert actual[0] == (f"{random_text(0)}\n", 1, True)
    assert actual[30] == (random_text(30), 0, True)
    assert actual[60] == ("few own words", 2, False)
    assert actual[61] == (f"page 7 {footer}", 0, True)
    assert actual[62] == ("", 0, False)
    assert actual[70] == (random_text(70), 1, True)
    assert actual[80] == (f"menu\n{random_text(80)}", 0, True)
    assert actual[None] == (random_text(81), 1, True)
    corpus.assert_clashing_columns_preserved(records[0])
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_quality_evaluation_matches_brute_force(spark):
    rng = random.Random(6)
    line_templates = [
        f"{random_text(f'stock {n}', rng.choice([2, 12, 45]))} no. {{}}"
        for n in range(14)
    ]
    rows = []
    for doc_id in range(260):
        sampled_templates = rng.choices(line_templates, range(14), k=rng.randint(0, 6))
        lines = [line.format(doc_id) for line in sampled_templates]
        lines += [random_text(doc_id, rng.choice([0, 14, 15, 30, 60])), ""]
        host = rng.choices(["big", "small", "tiny", None], [20, 2, 1, 4])[0]
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines))), None, host))

    def get_line_keys(text):
        return [
            tuple(re.sub("[0-9]+", "0", line.lower()).split())
            for line in text.split("\n")
        ]

    docs_per_host = Counter(host for *_, host in rows)
    docs_per_line = Counter(
        (host, key)
        for _, text, _, host in rows
        for key in set(get_line_keys(text))
        if key
    )
    boilerplate = {
        host_line
        for host_line, n in docs_per_line.items()
        if n > 20 or n >= 5 and 2 * n > docs_per_host[host_line[0]]
    }
    expected = []
    for doc_id, text, _, host in rows:
        removed_lines = [
            key for key in get_line_keys(text) if (host, key) in boilerplate
        ]
        n_words, *_, n_repeated = brute_force(text)
        n_remaining = n_words - sum(map(len, removed_lines))
        is_depleted = bool(removed_lines) and (
            n_remaining < 15 or 100 * n_remaining < 30 * n_words
        )
        is_kept = n_words >= 50 and 2 * n_repeated <= n_words and not is_depleted
        expected.append((doc_id, len(removed_lines), is_depleted, is_kept))
    assert len({row[2:] for row in expected}) == 3
    result_df = quality.evaluate_quality(make_documents_df(spark, rows))
    assert (
        values(result_df, "doc_id", "n_removed_lines", "depleted", "kept") == expected
    )
