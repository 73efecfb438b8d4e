import random
import re
import textwrap

import pytest

from fundspark.llm import licenses
from fundspark.llm.license_texts import standard_templates
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
    random_words,
)
from tests.support import get_physical_plan, values


def get_license_text(name):
    return max(
        (text for template_name, text in standard_templates() if template_name == name),
        key=len,
    )


def as_comment(text):
    paragraphs = (textwrap.fill(paragraph, 60) for paragraph in text.split("\n\n"))
    return textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)


def test_identifies_license_notices_headers_and_full_texts(spark):
    expected = {
        f"{random_text(1, 20_000)}\nLICENSED under the Apache Licence (version 2.0)": [
            "Apache-2.0"
        ],
        f"{as_comment(get_license_text('Apache-2.0'))}\n\n{random_text(2, 500)}": [
            "Apache-2.0"
        ],
        f"MIT License\n\nCopyright (c) 2031 Nobody\n\n{get_license_text('MIT')}": [
            "MIT"
        ],
        as_comment(get_license_text("BSD-3-Clause")): ["BSD-3-Clause"],
        get_license_text("BSD-2-Clause"): ["BSD-2-Clause"],
        get_license_text("GPL-2.0").replace("This program", "Widget"): ["GPL-2.0"],
        "Copyright 2031 Nobody Ltd. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "// SPDX-License-Identifier: MIT\nLicensed under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        f"{random_text(3, 900)}. Released under the MIT License. {random_text(4, 900)}": [
            "MIT"
        ],
        f"{random_text(5)}! Licensed under the Boost Software\nLicense, Version 1.0. {random_text(6)}": [
            "BSL-1.0"
        ],
        "Copyright 2020 Acme, licensed under the MIT License": ["MIT"],
        "/* Copyright (c) 2019 Acme | SPDX-License-Identifier: MIT */": ["MIT"],
        "Copyright 2020 Acme - Licensed under the Apache License, Version 2.0": [
            "Apache-2.0"
        ],
        "© 2021 Acme Ltd, all rights reserved": ["LicenseRef-All-Rights-Reserved"],
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        f"{random_text(7)} released under the GNU Lesser General Public License, version 3 {random_text(8)}": [
            "LGPL-3.0"
        ],
        "Distributed under the terms of the Apache License, Version 1.1": [],
        "Distributed under the terms of the Mozilla Public License, Version 1.1": [],
        "This work is licensed under CC BY-NC 3.0, and release 4.0 is out": [],
        "It is distributed under the terms of the treaty, licensed under the MIT rules.": [],
        "She was licensed under the state board.\nThe MIT campus was released early.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = with_ids(expected)
    rows += [rows[4], (None, rows[4][1])]
    docs_df = make_documents_df(spark, rows, clashing=True)
    result_df = licenses.with_licenses(docs_df, licenses.find_licenses(docs_df))
    records = collect_records(result_df)
    assert len(records) == len(rows)
    for row in records:
        assert row["licenses"] == expected[row["text"]]
        assert (row["dice"] >= 0.8) == (row["best_license"] in row["licenses"])
    corpus.assert_clashing_columns_preserved(records[0])
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_percent", "broadcast_limit"), [(50, 0), (80, 10**6)])
def test_size_pruning_preserves_all_matches(
    spark, monkeypatch, min_percent, broadcast_limit
):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_BIGRAMS", broadcast_limit)
    rng = random.Random(5)
    words = random_words("terms", 90)
    spans = (sorted(rng.sample(range(90), 2)) for _ in range(160))
    texts = [" ".join(words[start:end]) for start, end in spans]
    templates = [(f"T{i:02d}", text) for i, text in enumerate(texts[:12])]

    def dice_coefficient(left, right):
        a, b = (set(zip(text.split(), text.split()[1:])) for text in (left, right))
        return 2 * len(a & b) / max(1, len(a) + len(b))

    expected = []
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-dice_coefficient(text, template), name) for name, template in templates
        )
        if -neg_dice >= min_percent / 100:
            expected.append((doc_id, name, -neg_dice))
    template_table = licenses.create_template_table(
        spark, [*templates, ("EMPTY", ""), ("NULL", None)]
    )
    matches_df = licenses.find_licenses(
        make_documents_df(spark, with_ids(texts)), template_table, min_percent
    )
    assert (
        values(matches_df.where("unit != 'window'"), "doc_id", "license", "dice")
        == expected
    )


def test_finds_multi_paragraph_licenses_in_long_documents(spark):
    multi_paragraph_text = re.sub(
        r"\n(?=\d\. )", "\n\n", get_license_text("BSD-3-Clause")
    )
    # The copyright holder's name is fictitious.
    reworded_text = multi_paragraph_text.replace("the copyright holder", "Nobody Ltd")
    expected_by_snippet = {
        multi_paragraph_text: ["BSD-3-Clause"],
        as_comment(reworded_text): ["BSD-3-Clause"],
        f"{random_text(3, 300)}. {' '.join(multi_paragraph_text.split())} {random_text(4, 300)}": [
            "BSD-3-Clause"
        ],
        re.sub(r"\n(?=\d\. )", "\n\n", get_license_text("BSD-2-Clause")): [
            "BSD-2-Clause"
        ],
        f"{get_license_text('ISC')}\n{multi_paragraph_text}".replace("\n\n", "\n"): [
            "BSD-3-Clause",
            "ISC",
        ],
        multi_paragraph_text.replace("\n\n", f"\n\n{random_text(5, 300)}\n\n"): [],
        "All rights reserved.\n" * 2_000: ["LicenseRef-All-Rights-Reserved"],
    }
    texts = (
        f"{random_text(1, 300)}\n\n{text}\n\n{random_text(2, 3_000)}"
        for text in expected_by_snippet
    )
    docs_df = make_documents_df(spark, with_ids(texts))
    records_by_id = corpus.collect_by_doc_id(
        licenses.with_licenses(docs_df, licenses.find_licenses(docs_df))
    )
    assert [
        records_by_id[doc_id]["licenses"] for doc_id in sorted(records_by_id)
    ] == list(expected_by_snippet.values())
    assert records_by_id[0]["dice"] == 1.0


@pytest.mark.parametrize("min_percent", [50, 80])
def test_text_matches_iff_a_line_range_or_sliding_window_matches(spark, min_percent):
    rng = random.Random(8)
    template_words = random_words("terms", 24)
    texts = []
    for seed in range(120):
        cuts = sorted(rng.sample(range(25), 7))
        lines = [random_text(seed, rng.choice([0, 90]))]
        for start, end in zip(cuts, cuts[1:]):
            noise = random_text(
                f"{seed} {start}", rng.randint(0, 110 - min_percent) // 3
            )
            lines += [" ".join(template_words[start:end])] * rng.choice([0, 1, 1, 1, 3])
            lines.append(rng.choice(["", "", "", noise, "same " * 200]))
        texts.append(lines)

    def matches_template(lines):
        words = " ".join(lines).split()
        a, b = (set(zip(tokens, tokens[1:])) for tokens in (words, template_words))
        return 200 * len(a & b) >= min_percent * (len(a) + len(b))

    def has_line_range_match(lines):
        ends = range(len(lines) + 1)
        return any(
            matches_template(lines[start:end]) for end in ends for start in range(end)
        )

    def has_window_match(lines):
        words = " ".join(lines).split()
        starts = range(len(words) - len(template_words) + 1)
        return any(
            matches_template(words[start : start + len(template_words)])
            for start in starts
        )

    texts += [[" ".join(lines)] for lines in texts]
    expected = [
        (n,)
        for n, lines in enumerate(texts)
        if has_line_range_match(lines) or has_window_match(lines)
    ]
    assert (
        max(sum(map(has_line_range_match, texts)), sum(map(has_window_match, texts)))
        < len(expected)
        < len(texts)
    )
    docs_df = make_documents_df(spark, with_ids(map("\n".join, texts)))
    template_table = licenses.create_template_table(
        spark, [("T", " ".join(template_words))]
    )
    matches_df = licenses.find_licenses(docs_df, template_table, min_percent)
    assert values(matches_df.select("doc_id").distinct(), "doc_id") == expected


def test_empty_template_table_returns_no_matches(spark):
    docs_df = make_documents_df(
        spark, with_ids([get_license_text("MIT"), *EDGE_CASE_TEXTS])
    )
    assert licenses.find_licenses(
        docs_df, licenses.create_template_table(spark, [])
    ).isEmpty()
