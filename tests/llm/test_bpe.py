"""Encoding against the tokenizers library, and decoding back."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lethe.llm import bpe

PARTS = ["the", " ", "ing", "tion", "  ", "!!", "123", "é", "ß", "'ll", "<|endoftext|>", "\r\n", "=", " ", "\x1c", "漢字", "😀", "aaaa"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(2)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(2000)]
    made += ["".join(chr(rng.choice([rng.randrange(1, 0x400), rng.randrange(0x2000, 0x3100)])) for _ in range(15)) for _ in range(2000)]
    return made + ["", " ", "a" * 5000, "ab" * 3000, " " * 3000]


def test_ids_equal_the_library(path, texts):
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.Vocabulary(open(path, encoding="utf-8").read()))
    library.no_truncation()
    library.no_padding()
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert encoder.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_large_batches_are_encoded_in_portions(path):
    encoder = bpe.Encoder(bpe.Vocabulary(open(path, encoding="utf-8").read()))
    texts = [f"{i} " + "the same words " * 700 for i in range(1500)] + [None]
    parts = [part.field("decoded").to_pylist() for part in bpe.encoded([pa.array(texts), pa.array(["last"])], encoder)]
    assert max(sum(map(len, part)) for part in parts) <= 5 << 20
    assert sum(parts, []) == [*texts[:-1], "", "last"]


def test_frame_keeps_other_columns(spark, path):
    rows = [(1, None, "a"), (1, "", "b"), (2, "two words", "c"), (2, "two words", "c")]
    found = bpe.encode(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), path).collect()
    assert sorted((r.doc_id, r.text or "", len(r.ids) // 4, r.decoded) for r in found) == [
        (1, "", 0, ""), (1, "", 0, ""), (2, "two words", 2, "two words"), (2, "two words", 2, "two words")]
