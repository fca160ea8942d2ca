"""Periodic runs against trying every period (texts made up for the tests)."""

import random

import pytest

from humeur.llm import periodic_runs as periodic


def every_run(words, shortest, repeats):
    """All runs, by comparing the words at every distance."""
    runs, covered = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                length = at - start
                # A multiple of the smallest period fits the same stretch.
                if length >= max(shortest, repeats * period) and (start, length) not in covered:
                    runs.append((start, length, period))
                if length >= 2 * period:
                    covered.add((start, length))
                start = at - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest,repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_brute_force(shortest, repeats):
    draw = random.Random(5)
    for _ in range(1_500):
        words = []
        while len(words) < draw.randint(0, 60):
            words += draw.choices([b"a", b"b", b"c"], k=draw.randint(1, 6)) * draw.randint(1, 7)
        assert periodic.find_runs(words, shortest, repeats) == every_run(words, shortest, repeats)


def test_long_texts():
    assert periodic.find_runs([b"x"] * 30_000) == [(0, 30_000, 1)]
    block = [str(k).encode() for k in range(5_000)]
    assert periodic.find_runs(block * 4 + block[:7]) == [(0, 20_007, 5_000)]
    nested = ([b"a", b"b"] * 5 + [b"c"]) * 6
    assert periodic.find_runs(nested)[0] == (0, 10, 2) and (0, 66, 11) in periodic.find_runs(nested)


def test_column(spark):
    texts = [None, "", " \t\n", "word", "no no no no no no way", "No no no no no no", "a b\ta\nb a  b a b c", "a b a b a b c"] * 2
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, runs int")
    rows = docs.select("text", periodic.periodic_runs(docs["text"]).alias("found")).collect()
    assert len(rows) == len(texts)
    expected = {"no no no no no no way": ([(0, 6, 1)], "no way"), "a b\ta\nb a  b a b c": ([(0, 8, 2)], "a b c")}
    for text, found in rows:
        runs, collapsed = expected.get(text, ([], " ".join((text or "").split())))
        assert [tuple(run) for run in found.runs] == runs and found.collapsed == collapsed
    assert docs.limit(0).select(periodic.periodic_runs(docs["text"])).count() == 0
