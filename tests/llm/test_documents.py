"""Operators on documents against plain versions in Python, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lethe.llm import fingerprints, jobs, language, language_model, mixing, ngram_join, personal_data, signature_tree

SYLLABLES = {"en": ["the", "ing", "wh", "ou", "sh", "and", "ed", "er"], "de": ["sch", "ung", "ein", "ich", "pf", "tz", "äu", "keit"]}


def prose(lang: str, words: int, seed: int) -> str:
    """Made-up words of one language's usual syllables."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


ODD = [None, "", " \t\n", "one", "ONE", "two words", "é è", "word " * 3000, "1234 5678", "😀 " * 40]


def shingles(text: str | None) -> set:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(docs: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets, root = {k: shingles(t) for k, t in docs.items()}, {k: k for k in docs}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), find(k)) for k in docs}


@pytest.fixture(scope="module")
def near_copies() -> dict[int, str]:
    texts = [prose("en", 120, i) for i in range(30)] + ODD + ["one", ""]
    texts += [edited(texts[i % 6], i, i % 9) for i in range(80)]
    passage = prose("en", 60, 99)  # shared by documents that are not alike
    texts += [prose("de", 150, i) + " " + passage for i in range(20)]
    return dict(enumerate(texts, start=3))


def test_near_duplicates_match_all_pairs(spark, near_copies):
    docs = spark.createDataFrame([(k, t, "x") for k, t in near_copies.items()], "doc_id long, text string, size string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == brute_components(near_copies)
    kept = {r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()}
    assert kept == {component for _, component in found.values()}


def test_near_duplicates_across_blocks(spark, near_copies, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_HASHES", 700)
    docs = spark.createDataFrame(list(near_copies.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == brute_components(near_copies)


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("spread", [3, 40])
def test_signature_tree_finds_all_links(spread):
    rng = np.random.default_rng(spread)
    bases = [np.unique(rng.integers(0, 2 ** 63, 200, dtype=np.uint64)) for _ in range(5)]
    sets = [np.unique(np.append(b[rng.random(len(b)) > spread / 200], rng.integers(0, 2 ** 63, spread, dtype=np.uint64)))
            for b in bases for _ in range(25)]
    sizes = np.array([len(s) for s in sets])
    groups = signature_tree.Groups(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 80 * (sizes[i] + sizes[j] - shared):
                groups.union(i, j)
    assert (signature_tree.connect(signature_tree.SetTree(sets, sizes), None, 80) == groups.roots()).all()


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(i, prose(lang, 40, i), lang) for i in range(60) for lang in ("en", "de")]
    mixed = prose("en", 30, 900) + " " + prose("de", 50, 901)
    model = language.train(spark.createDataFrame(rows + [(7, None, "en"), (8, "x", None)], "doc_id long, text string, lang string"))
    odd = [(i, t, "kept") for i, t in enumerate([*ODD, prose("de", 60, 500), prose("en", 60, 501), mixed])]
    found = {r.doc_id: r for r in language.identify(
        spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 8, 9)] == ["und"] * 5 and found[0].score == 0
    n = len(ODD)
    assert (found[n].lang_pred, found[n + 1].lang_pred, found[n + 2].lang_pred) == ("de", "en", "de")
    assert [s.lang for s in found[n + 2].lang_spans] == ["en", "de"]
    assert abs(found[n + 2].lang_spans[0].words - 30) <= 2
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.spans("some text", nothing) == []


def test_best_path_is_optimal():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.normal(0, 3, (rng.integers(1, 7), 3))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 4.0 * np.count_nonzero(np.diff(path))
        every = max(value(np.array(np.unravel_index(i, (3,) * len(scores)))) for i in range(3 ** len(scores)))
        assert value(language.best_path(scores, 4.0)) == pytest.approx(every)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> str:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits)))
            if {"ip": lambda: max(map(int, m[0].split("."))) <= 255, "card": lambda: 16 <= len(digits) <= 19 and check % 10 == 0,
                    "phone": lambda: 8 <= len(digits) <= 15}.get(kind, lambda: True)():
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


# Made-up addresses and numbers in forms that tempt a pattern to match too much or too little.
PERSONAL = ["a@b.c%x@d.e +1 (068) 555-2123", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.004", "a.b@c a@b.c.d@e.f",
            "x@a-b.co.uk. 4111 1111 1111 1111 4111-1111-1111-1111-1", "😀 a@b.c 😀 +12345678901234567 +1 2", "1" * 3000,
            "a.b." * 3000, "a@" + "b." * 4000 + "c", "+1+22 33 44 55 66)", "1--2 3 4", "+49 (0)30-1234.5678."]


def test_certain_personal_data_matches_the_plain_patterns(spark):
    texts = PERSONAL + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find(docs, personal_data.SpanModel()).select("doc_id", personal_data.listed("spans").alias("s"))
    assert {r.doc_id: r.s for r in found.collect()} == {i: plain_spans(t or "") for i, t in enumerate(texts)}


def test_trained_model_adds_numbers_of_known_form_and_redacts(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"call +1 {number()} or see page {rng.randrange(10 ** 9, 10 ** 10)}x{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train(docs)
    test = spark.createDataFrame([(1, "write to me@mail.test or call 1 (212) 555-7788 now", "s"), (2, None, "t"),
                                  (3, "nothing here", "u")], "doc_id long, text string, spans string")
    clean = {r.doc_id: r for r in personal_data.redact(test, model).collect()}
    assert clean[1].text == "write to [EMAIL] or call [PHONE] now" and clean[1].spans == "s"
    assert clean[2].text is None and clean[3].text == "nothing here"


def test_trained_model_finds_looser_forms_that_training_texts_hold(spark):
    # Made-up numbers and addresses; most have no form that a strict pattern takes.
    rng = random.Random(4)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"call {'+1 ' if i % 4 == 0 else ''}{number()} or write to name{i}{'@' if i % 4 == 0 else ' (at) '}host.test, "
             f"order {rng.randrange(10 ** 9, 10 ** 10)} of 2021-03-{10 + i % 20}") for i in range(400)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    test = spark.createDataFrame([(1, "call (212) 555-7788 or write to me (at) mail (dot) test, order 1234567890 of 2021-03-14")],
                                 "doc_id long, text string")
    assert personal_data.redact(test, model).first().text == "call [PHONE] or write to [EMAIL], order 1234567890 of 2021-03-14"


def test_counts_of_personal_data_leave_out_what_the_model_adds(spark, scratch):
    # Made-up numbers; three in four have no form that a strict pattern takes.
    rng = random.Random(5)
    rows = [(i, f"call {'+1 ' if i % 4 == 0 else ''}({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}, "
             f"order {rng.randrange(10 ** 9, 10 ** 10)}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.document_personal_data(spark, scratch).collect()
    assert {r.doc_id: r.n_phone for r in found} == {i: int(i % 4 == 0) for i in range(400)}
    assert all(r.spans.startswith("phone:") and r.n_found == 1 for r in found)


def test_secrets_are_redacted(spark):
    # Made-up keys; the last lines name none.
    texts = {'api_key = "0a1b2c3d4e5f6a7b8c9d" é': 'api_key = "[SECRET]" é', "Token: abcd1234abcd1234abcd, me@mail.test": "Token: [SECRET], [EMAIL]",
             "the key: internationalization": "the key: internationalization", "0a1b2c3d4e5f6a7b8c9d": "0a1b2c3d4e5f6a7b8c9d"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = personal_data.redact(docs, personal_data.SpanModel()).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(texts.values())


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 5}" if i % 11 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    found["source"] = found["doc_id"].map({i: s or "~" for i, _, s in rows})
    assert (found["size"] == [i % 37 for i in found["doc_id"]]).all()
    by = found.groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and (found["taken"] <= 2 * found["size"]).all()
    # Fill by weight, again and again, what the limits leave over.
    weights, limit, total = [3, 1, 2, 3, 1, 2], 2 * by["size"].to_numpy(), 1.5 * by["size"].sum()
    full = np.zeros(len(by), bool)
    while True:
        share = np.where(full, limit, weights / np.sum(np.array(weights)[~full]) * (total - limit[full].sum()))
        if (share <= limit + 1e-6).all():
            break
        full |= share > limit
    assert by["target"].to_numpy() == pytest.approx(share)
    assert np.abs(by["taken"] - by["target"]).max() <= 80
    assert mixing.mix(docs).toPandas().sort_values("doc_id")["taken"].tolist() == found.sort_values("doc_id")["taken"].tolist()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count())).first()[0] == found["taken"].sum()


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(none).count() == 0
    silent = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert {r.taken for r in mixing.mix(silent).collect()} == {0}


def test_mix_takes_each_row_of_a_repeated_key_alone(spark):
    docs = spark.createDataFrame([(i % 20, "word " * (1 + i % 7), "ab"[i % 2]) for i in range(60)] + [(None, "w w", "a")],
                                 "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    assert len(found) == 61 and (found["taken"] <= 2 * found["size"]).all()
    assert abs(found["taken"].sum() - 1.5 * found["size"].sum()) <= 14
    uses = mixing.mixed_documents(docs).groupBy("doc_id", "text", "source").count()
    assert uses.agg(F.max("count")).first()[0] <= 2


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [prose("en", 300, i) for i in range(60)] + ODD
    edits = [edited(t, i, 20) if i < 60 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    terms = fingerprints.lexicon(docs, band=(0.02, 0.5))
    code = lambda d: {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(d, terms, ["doc_id"]).collect()}
    one, two = code(docs), code(spark.createDataFrame(list(enumerate(edits)), "doc_id long, text string"))
    like = lambda a, b: np.mean([a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)])
    assert all(one[i] == two[i] for i in range(60, len(texts))) and one[60] == one[61]
    assert np.mean([like(one[i], two[i]) for i in range(60)]) > 0.7
    assert np.mean([like(one[i], one[(i + 1) % 60]) for i in range(60)]) < 0.3


@pytest.mark.parametrize("changes", [0, 6])
def test_fingerprints_in_a_group_of_a_third_of_all_documents(spark, changes):
    # Words of their own for each text, so that only the group makes its words frequent.
    own = lambda i: " ".join(f"w{(i * 7919 + k * k * 31) % 4000}" for k in range(150))
    texts = [own(i) for i in range(200)] + [edited(own(999), i, changes) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    changed = spark.createDataFrame([(i, edited(t, i + 5000, 10)) for i, t in enumerate(texts)], "doc_id long, text string")
    terms = fingerprints.lexicon(docs)
    code = lambda d, name: fingerprints.fingerprint(d, terms, ["doc_id"]).withColumnRenamed("fingerprint", name)
    like = code(docs, "a").join(code(changed, "b"), "doc_id").where("doc_id >= 200").agg(F.avg(fingerprints.likeness("a", "b")))
    assert like.first()[0] > 0.7


def test_word_model_and_sequence_scores(spark):
    texts = [prose("en" if i % 3 else "de", 80, i) for i in range(120)] + ODD + [prose("en", 2500, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model.score(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    bottom = sum(counts.values()) + len(counts) + 1
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.held_out) == (len(own), sum(w in counts for w in own), r.doc_id % 5 == 0)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / bottom) for w in own))
    held = [r for r in found if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def sequence_scores(tokens: dict[int, list], training: set[int]) -> dict[int, float]:
    """The model of three-word sequences, written plainly; its probabilities must add up to 1."""
    grams = Counter()
    for i in training:
        line = [b"\n", b"\n", *tokens[i]]
        for at in range(2, len(line)):
            grams.update(tuple(line[at - n:at + 1]) for n in range(3))
    ones = {g[0]: n for g, n in grams.items() if len(g) == 1}
    bottom, prior, after = sum(ones.values()) + len(ones) + 1, language_model.PRIOR, Counter()
    for g, n in grams.items():
        after[g[:-1]] += n

    def chance(context: tuple, word) -> float:
        if not context:
            return (ones.get(word, 0) + 1) / bottom
        return (grams[*context, word] + prior * chance(context[1:], word)) / (after[context] + prior)

    for context in [(b"\n", b"\n"), *[tuple(t[:2]) for t in tokens.values() if len(t) > 2][:5]]:
        assert sum(chance(context, w) for w in [*ones, None]) == pytest.approx(1)
    padded = {i: [b"\n", b"\n", *t] for i, t in tokens.items()}
    return {i: sum(math.log10(chance(tuple(t[at - 2:at]), t[at])) for at in range(2, len(t))) for i, t in padded.items()}


@pytest.mark.parametrize("size", [1 << 30, 1000, 50])
def test_sequences_of_all_words_count(spark, monkeypatch, tmp_path, size):
    monkeypatch.setattr(language_model, "BYTES_PER_GROUP", size)
    monkeypatch.setattr(language_model, "BYTES_PER_RANGE", size)
    texts = [prose("en", 200, i) for i in range(60)] + ODD + [prose("en", 2500, 7)] + [prose("en", 50, 8)] * 40
    texts += [f"rare{i} follows{i} only{i}" for i in range(50)] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    found = {r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts)}
    assert found == pytest.approx(sequence_scores(tokens, {i for i in tokens if i % 5}), rel=1e-5)
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
