"""Phrase mining against plain counting. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lethe.llm import phrases

ODD = [None, "", " \t", "word", "a.b,c", "A a A a a a", "é É é É", "x" * 5000, "one\ntwo\x0bthree\rfour", "the end . " * 300]


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        outer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    outer[p[i:i + k]] = max(outer[p[i:i + k]], a)
        rows = []
        for p, a in frequent.items():
            if outer[p] < a:
                score, _, left, right = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def texts() -> list[tuple]:
    rng = random.Random(8)
    words = ["the", "of", "The", "red", "sea", "is", "é", "so", "very", "calm"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.randint(1, 60))) + rng.choice(".;\n") + "salt and pepper, salt")
            for _ in range(300)]
    # A third of all texts begins every sequence with the same two words.
    rows += [("en", " ".join(f"once upon {rng.choice(words)} {rng.choice(words)}" for _ in range(20))) for _ in range(150)]
    return rows + [(lang, text) for lang in ("en", None) for text in ODD]


@pytest.mark.parametrize("least,top", [(5, 40), (30, 2000)])
def test_collocations_match_plain_counting(spark, least, top):
    rows = texts()
    df = spark.createDataFrame([(t, la, 1) for la, t in rows], "text string, lang string, rank int").repartition(5)
    found = phrases.collocations(df, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, top)


def test_without_frequent_phrases(spark):
    df = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert phrases.collocations(df).collect() == [] and phrases.collocations(df.limit(0)).collect() == []


def test_three_way_quicksort_counts_leading_parts():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 4, (3000, 5)).astype(np.uint64)
    rows *= np.minimum.accumulate(rows != 0, axis=1)
    times = rng.integers(1, 4, 3000)
    expected = Counter()
    for row, n in zip(rows.tolist(), times.tolist()):
        for k in range(2, 6):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    found = {tuple(rows[p, :k].tolist()): int(n) for k, at, counts in phrases.frequent_prefixes(rows, times, 40) for p, n in zip(at, counts)}
    assert found == {p: n for p, n in expected.items() if n >= 40}
