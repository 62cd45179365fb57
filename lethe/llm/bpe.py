"""Exact byte-pair encoding by one pass over the text, and decoding.

Byte-pair encoding cuts every text in one way only, and each prefix of a text has a unique last
token. So the last token of every prefix is found from left to right: of the tokens that end
there (all of them come from one automaton over the vocabulary), it is the one that may follow
the last token of the prefix before it. Following these tokens back from the end gives the ids
that merging pairs step by step would give, without merging anything.

Two tokens may stand side by side if no merge joins their ends while both grow: a table of the
merges answers that, and answers are remembered.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.text import portions

# How byte-level vocabularies of this family cut a text before encoding.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces, and pairs of tokens, that a worker remembers; each table starts afresh beyond that.
REMEMBERED = 200_000
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes, and at which merge each one appears; made from a vocabulary file's text."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_letters()
        model = data["model"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()
                      if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        ids = {self.bytes[i]: i for token, i in model["vocab"].items() if token not in self.special}
        # merge[(a, b)] is the step that joins a and b; made[t] the step that first gives t.
        self.merge: dict[tuple[int, int], int] = {}
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for step, pair in enumerate(model["merges"]):
            a, b = (ids[bytes(letters[c] for c in half)] for half in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[self.bytes[a] + self.bytes[b]]
            self.merge[a, b] = step
            if whole not in self.made:
                self.made[whole], self.parts[whole] = step, (a, b)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.made:
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that stand at one edge while ``token`` is built, outermost last: each with
        the steps at which it appears and at which it is merged into the next."""
        chain, until = [], _NEVER
        while True:
            since = self.made.get(token, -1)
            chain.append((token, since, until))
            if since < 0:
                return chain
            token, until = self.parts[token][side], since


class Follows(dict):
    """Whether one token may stand right after another."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.ends, self.starts = vocabulary, {}, {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        a, b = pair
        if (ends := self.ends.get(a)) is None:
            ends = self.ends[a] = self.vocabulary.edge(a, 1)
        if (starts := self.starts.get(b)) is None:
            starts = self.starts[b] = self.vocabulary.edge(b, 0)
        merge = self.vocabulary.merge
        fits = True
        for x, since, until in ends:
            for y, since_y, until_y in starts:
                if since < until_y and since_y < until and (step := merge.get((x, y))) is not None \
                        and max(step, since, since_y) < until and max(step, since, since_y) <= until_y:
                    fits = False
        self[pair] = fits
        return fits


class Encoder(dict):
    """Ids of each piece of text, as little-endian 32-bit integers; pieces are remembered."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.follows = vocabulary, Follows(vocabulary)
        names = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({names})") if names else None
        self.pieces = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text, follows = piece.encode("utf-8", "replace").decode("latin-1"), self.follows
        last: list[int] = [-1] * len(text)
        length = [0] * len(text)
        for end, (size, token) in self.vocabulary.automaton.iter(text):
            if last[end] < 0:
                start = end - size
                if start < 0 or (last[start] >= 0 and follows[last[start], token]):
                    last[end], length[end] = token, size
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= length[end]
        ids.reverse()
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``, packed. Special tokens in the text get their own ids."""
        if not text:
            return b""
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        out = []
        for place, part in enumerate(parts):
            if place % 2:
                out.append(struct.pack("<I", self.vocabulary.special[part]))
            else:
                out.extend(map(self.__getitem__, self.pieces(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.vocabulary.bytes.__getitem__, tokens)).decode("utf-8", "replace")


def encoded(batches: Iterable[pa.Array], encoder: Encoder) -> Iterator[pa.StructArray]:
    """``ids`` and ``decoded`` of every text, a few megabytes of text at a time: a whole batch with
    its ids and decoded texts would take several times its size."""
    for part in portions(pa.RecordBatch.from_arrays([texts], ["text"]) for texts in batches):
        ids = [encoder.encode(t) for t in part["text"].to_pylist()]
        yield pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])


def read_vocabulary(docs: DataFrame, path: str) -> str:
    """The vocabulary file, read where the path can be reached: by the driver, else by Spark."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian 32-bit integers in a binary column) and ``decoded``, their text.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON form of public tokenizers. A
    null or empty text has no ids. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs, vocabulary))

    @F.arrow_udf("ids binary, decoded string")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Made for each task: a worker that goes on to other work keeps nothing of it.
        return encoded(batches, Encoder(Vocabulary(shared.value)))

    kept = docs.select([c for c in docs.columns if c not in ("ids", "decoded")])
    return kept.withColumn("__out", tokenize(F.col(text))).select(*kept.columns, "__out.ids", "__out.decoded")
