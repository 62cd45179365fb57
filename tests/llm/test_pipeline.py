"""The stages of the corpus pipeline, one after another on a small made-up corpus."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lethe.llm.jobs import DEFAULT_VOCABULARY
from tests.llm.test_documents import edited, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOREIGN, NOTHING, COPIES, LETTER = (900, 901), (902, 903, 904), (910, 911, 912), 920


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up prose of two languages and three sources, with rows that each stage has to act on."""
    texts = {i: (prose("en" if i % 2 else "de", 120, i), "en" if i % 2 else "de") for i in range(120)}
    texts |= {i: ("ქართული ენა " * 20, None) for i in FOREIGN}
    texts |= dict(zip(NOTHING, [(None, "en"), ("", None), ("12 34 !", "de")]))
    # One text, a repeat of it and an edited copy, all without a label.
    same = prose("en", 300, 5000)
    texts |= dict(zip(COPIES, [(same, None), (same, None), (edited(same, 1, 2), None)]))
    # An invented address.
    texts[LETTER] = (f"{prose('en', 60, 6000)} mail jo.doe@example.org {prose('en', 60, 6001)}", "en")
    rows = [(i, t, lang, (None, "books", "web")[i % 3], None if t is None else len(t)) for i, (t, lang) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def stages(spark, documents, tmp_path_factory):
    """The documents before the first stage and after each, by the stage's name."""
    folder, docs = tmp_path_factory.mktemp("stages"), documents
    found = {"start": documents.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    return found


def test_language_drops_only_texts_of_no_known_language(stages):
    kept = {r.doc_id: r for r in stages["language"]}
    assert set(kept) == {r.doc_id for r in stages["start"]} - {*FOREIGN, *NOTHING}
    assert all(kept[i].lang == "en" for i in COPIES)
    assert all(r == kept[r.doc_id] for r in stages["start"] if r.lang and r.doc_id in kept)


def test_one_of_near_copies_stays(stages):
    kept = {r.doc_id for r in stages["near copies"]}
    assert len(kept & set(COPIES)) == 1
    assert kept | set(COPIES) == {r.doc_id for r in stages["language"]}


def test_personal_data_is_replaced_and_nothing_else(stages):
    before, after = ({r.doc_id: r for r in stages[name]} for name in ("near copies", "personal data"))
    assert set(before) == set(after)
    assert after[LETTER].text == before[LETTER].text.replace("jo.doe@example.org", "[EMAIL]")
    assert all(r.n_chars == len(r.text) for r in after.values())
    assert all(after[i] == r for i, r in before.items() if i != LETTER)


def test_mix_repeats_documents_towards_its_weights(stages):
    before, uses = {r.doc_id: r for r in stages["personal data"]}, Counter(r.doc_id for r in stages["mix"])
    assert set(uses) <= set(before) and max(uses.values()) == 2
    assert all(r == before[r.doc_id] for r in stages["mix"])
    size, taken = Counter(), Counter()
    for i, r in before.items():
        size[r.source] += len(r.text.split())
        taken[r.source] += uses[i] * len(r.text.split())
    # "books" weighs 3 and null 2, so both reach twice their size or close to it before "web", with 1, does.
    assert sum(taken.values()) == pytest.approx(1.5 * sum(size.values()), rel=0.02)
    assert taken["books"] / size["books"] > taken["web"] / size["web"]


def test_ids_are_those_of_the_vocabulary(stages):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    texts = {r.doc_id: r.text for r in stages["mix"]}
    assert Counter(r.doc_id for r in stages["encode"]) == Counter(r.doc_id for r in stages["mix"])
    for r in stages["encode"]:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.n_tokens == len(ids) and ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
