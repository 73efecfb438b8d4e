"""Test fuzzy matching of synthetic names against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from fundspark.operators import name_matching
from tests.support import make_df, get_physical_plan, values

NAMES = "number int, scheme_name string"
SCHEMES = "scheme_code string, scheme_name string"


def match(spark, names, schemes, *threshold):
    input_dfs = make_df(spark, NAMES, list(enumerate(names))), make_df(
        spark, SCHEMES, schemes
    )
    return name_matching.with_closest_scheme(*input_dfs, *threshold)


def find_best_match(name, schemes, threshold):
    tokens = set(name.split())
    scored = [
        (
            Fraction(
                len(tokens & set(candidate.split())),
                len(tokens | set(candidate.split())) or 1,
            ),
            code,
            candidate,
        )
        for code, candidate in schemes
    ]
    best_score = max(score for score, _, _ in scored)
    ties = sorted(row[1:] for row in scored if row[0] == best_score >= threshold)
    return (*ties[0], float(best_score), len(ties)) if ties else (None, None, None, 0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_short_and_long_names_match_brute_force(spark, threshold):
    """Token counts span the short-name limit, and a small vocabulary produces many ties."""
    rng = random.Random(2)

    def make_random_name():
        num_tokens = rng.choice([0, 1, 3, 4, 9, 10, 11, 12, 15, 16, 17, 20, 60])
        return " ".join(
            f"w{token}"
            for token in rng.sample(range(num_tokens + num_tokens // 4 + 2), num_tokens)
        )

    names = [make_random_name() for _ in range(150)]
    schemes = [(str(code), make_random_name()) for code in range(200)]
    expected = [
        (n, name, *find_best_match(name, schemes, threshold))
        for n, name in enumerate(names)
    ]
    assert {0, 1, 2} <= {row[-1] for row in expected}
    assert values(match(spark, names, schemes, threshold)) == expected


def test_ignores_case_word_order_and_punctuation_but_not_diacritics(spark):
    schemes = [("9", "Élan Gilt - Plan 7"), ("10", "PLAN 7 (GILT) ÉLAN plan")]
    schemes += [("5", "किताब"), ("6", "-")]
    names = ["7,plan/gilt élan", "Elan Gilt Plan 7", "किताब", "क त ब", "-", "", None]
    actual = values(
        match(spark, names, schemes), "number", "suggested_code", "tied_codes"
    )
    assert [row[1:] for row in actual] == [
        ("10", 2),
        (None, 0),
        ("5", 1),
        *[(None, 0)] * 4,
    ]


def test_counts_ties_without_materializing_all_pairs(spark):
    """All 25 million pairs meet the threshold, but the join produces one row per name."""
    names = [f"a b c d e f sought{i}" for i in range(5000)]
    schemes = [(str(i), f"a b c d e f listed{i}") for i in range(5000)]
    matched_df = match(spark, names, schemes)
    assert values(
        matched_df.groupBy("suggested_code", "similarity", "tied_codes").count()
    ) == [("0", 0.75, 5000, 5000)]
    assert not any(
        operator in get_physical_plan(matched_df)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )
