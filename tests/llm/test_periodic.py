"""Periodic runs against a search of all stretches, and the texts that are left after collapsing them."""

import numpy as np
import pytest

from orderloom.llm.periodic import LEAST_PERIODS, LEAST_WORDS, collapse_runs, find_runs, longest_run, lyndon_lengths


def all_runs(words: list[int]) -> list[list[int]]:
    """Every maximal repetition, by trying all periods from the smallest on."""
    n, found = len(words), {}
    for q in range(1, n // LEAST_PERIODS + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.setdefault((start, length), q)
    return sorted([s, length, q] for (s, length), q in found.items())


def test_lyndon_words_end_at_the_next_smaller_suffix() -> None:
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 40, 120):
        for letters in (1, 2, 3, 50):
            words = rng.integers(0, letters, n)
            tails = [words[i:].tolist() for i in range(n)] + [[]]
            expected = [next(j for j in range(i + 1, n + 1) if tails[j] < tails[i]) - i for i in range(n)]
            assert lyndon_lengths(words).tolist() == expected


def test_runs_equal_a_search_of_all_stretches() -> None:
    rng = np.random.default_rng(5)
    some = 0
    for trial in range(300):
        parts = []
        for _ in range(rng.integers(1, 5)):
            unit = rng.integers(0, rng.integers(1, 4), rng.integers(1, 12))
            parts += [np.tile(unit, rng.integers(1, 12))[: rng.integers(1, 90)], rng.integers(0, 3, rng.integers(0, 9))]
        words = np.concatenate(parts)
        expected = all_runs(words.tolist())
        some += len(expected)
        assert sorted(find_runs(words).tolist()) == expected
    assert some > 200


@pytest.fixture(scope="module")
def collapsed(spark):
    cycle = "a b c d e f g h"  # eight words, made up to be repeated
    rows = [
        (1, None), (2, ""), (3, "  \t \x0b"), (4, "one  two\nthree"), (5, " ".join([cycle] * 3)), (6, " ".join([cycle] * 3)[:-2]),
        (7, "start " + "x " * 30 + "end"), (8, " ".join([cycle] * 40 + ["é　z"] + ["A a"] * 12)), (9, "w " * 5000),
    ]
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, runs int")
    out = collapse_runs(df).withColumn("best", longest_run("runs"))
    return {r.doc_id: r for r in out.collect()}


def test_odd_texts(collapsed) -> None:
    assert [(collapsed[i].runs, collapsed[i].collapsed, collapsed[i].best) for i in (1, 2, 3)] == [([], "", None)] * 3
    assert (collapsed[4].runs, collapsed[4].collapsed) == ([], "one two three")


def test_only_the_first_period_stays(collapsed) -> None:
    assert [tuple(r) for r in collapsed[5].runs] == [(0, 24, 8)] and collapsed[5].collapsed == "a b c d e f g h"
    assert collapsed[6].runs == [] and len(collapsed[6].collapsed.split()) == 23
    assert collapsed[7].collapsed == "start x end"
    assert [tuple(r) for r in collapsed[8].runs] == [(0, 320, 8), (321, 24, 2)]
    assert collapsed[8].collapsed == "a b c d e f g h é　z A a"
    assert collapsed[8].best.period == 8
    assert collapsed[9].collapsed == "w" and (collapsed[9].best.start, collapsed[9].best.length) == (0, 5000)


def test_empty_table(spark) -> None:
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
