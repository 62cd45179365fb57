"""Log-probabilities of texts under a model of three-word sequences over all words.

The model is an automaton with failure arcs. Each sequence of one or two words that training saw is
a state. It has an arc for every word that followed it in training, and a failure arc to the state
with one word less, taken for all others. A word's probability after two others mixes the count of
the three with its probability after the nearer one, and so on down to single words; each state
weighs as if ``PRIOR`` further words had been drawn from the shorter one (a hierarchy of Dirichlet
priors). Beside it stands a model of single words with add-one counts, which is also the empty state.

There are about as many states and arcs as the corpus has words, so the automaton is never in one
place. Texts are dealt into groups of bounded size. Each group asks for the counts of its own
sequences, which are added up by hash range, and builds the part of the automaton that its texts
run through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.text import WordHashes, mixed, portions, word_hashes
from lethe.session import work_dir
from lethe.sources.plans import input_bytes

PRIOR = 200.0
# Stands for the end sign among the hashes of words, and for what is before the first word.
END = np.uint64(0x2545F4914F6CDD1D)
# Bytes of input whose texts form a group, and whose sequences are counted in one place.
BYTES_PER_GROUP = 4 << 20
BYTES_PER_RANGE = 4 << 20
# Bytes of a hash that travel besides its range. Words must not be mixed up, as their counts are
# reported: of a billion words in 10,000 ranges, 0.2 pairs are expected to be. Of the longer
# sequences, about one in 200,000 shares its count with another.
WORD_BYTES, SEQUENCE_BYTES = 6, 5
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def tokens(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the words and the end sign."""
    return np.append(word_hashes(text, known), END)


class Sequences:
    """The tokens of some texts in one line, and the distinct sequences of one, two and three that
    end at each. ``names`` has no order of texts in it, so it can be made again from the same ones."""

    def __init__(self, texts: list, known: WordHashes):
        found = [tokens(t, known) for t in texts]
        self.lengths = np.array([len(t) for t in found])
        self.starts = np.cumsum(self.lengths) - self.lengths
        line = np.concatenate(found)
        before = np.append(END, line[:-1])  # each text ends with the sign that also stands before the next
        earlier = np.append(END, before[:-1])
        earlier[self.starts] = END
        pairs = mixed(before * _FACTOR + line)
        parts = [np.unique(h, return_inverse=True) for h in (line, pairs, mixed(pairs * _FACTOR + earlier))]
        self.names, self.words = np.concatenate([names for names, _ in parts]), len(parts[0][0])
        firsts = np.cumsum([0, *(len(names) for names, _ in parts)])
        self.places = [place + first for (_, place), first in zip(parts, firsts)]

    def times(self, counts: np.ndarray) -> np.ndarray:
        """How often each name occurs in the texts where ``counts`` is true."""
        weights = np.repeat(counts, self.lengths).astype(float)
        return sum(np.bincount(place, weights, len(self.names)) for place in self.places).astype(np.int32)


def _packed(values: np.ndarray) -> bytes:
    """Small numbers compressed: first the last bytes of all, then those before, mostly zeros."""
    return pa.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(table: pa.Table, name: str) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, size).T.copy().view(np.int64).ravel()
            for data, size in zip(table[name].to_pylist(), table["size"].to_pylist())]


class Dealt:
    """Distinct hashes in the order in which they are sent: by range, then by their last bytes."""

    def __init__(self, names: np.ndarray, ranges: int, sent: int, first: int = 0):
        part = (names >> np.uint64(8 * sent)) % np.uint64(ranges) + np.uint64(first)
        key = (part << np.uint64(8 * sent)) | (names & np.uint64((1 << 8 * sent) - 1))
        self.order = np.argsort(key)
        key = key[self.order]
        part = key >> np.uint64(8 * sent)
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(key)) if len(key) else np.zeros(1, int)
        self.spans, self.parts, self.key = list(zip(cuts[:-1], cuts[1:])), part[cuts[:-1]].astype(np.int32), key

    def rows(self, times: np.ndarray) -> pa.Table:
        """``(part, size, names, times)``: a row for each range; names as steps from one to the next."""
        times = times[self.order]
        return pa.table({"part": self.parts, "size": pa.array([int(b - a) for a, b in self.spans], pa.int32()),
                         "names": pa.array([_packed(np.append(self.key[a:a + 1], np.diff(self.key[a:b]))) for a, b in self.spans], pa.binary()),
                         "times": pa.array([_packed(times[a:b]) for a, b in self.spans], pa.binary())})


_ROWS = "part int, size int, names binary, times binary"


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.cumsum(steps) for steps in _unpacked(table, "names")]), np.concatenate(_unpacked(table, "times"))


def log_probabilities(texts: Sequences, n: np.ndarray, ends: int, bottom: int, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of all tokens: of the words alone, and along the automaton's path.

    ``n`` has the training counts of ``texts.names``, ``ends`` is that of the end sign. The last two
    words fix the state, so the states of all places are known at once, and the traversal is one
    look-up for each place.
    """
    one, two, three = (n[place].astype(float) for place in texts.places)
    first = np.zeros(len(one), bool)
    first[texts.starts] = True
    # How often the state of one, and that of two words, was left in training.
    near = np.where(first, ends, np.append(0, one[:-1]))
    far = np.where(first, ends, np.append(0, two[:-1]))
    alone = np.log10(one + 1) - np.log10(bottom)

    def follow(seen: np.ndarray, left: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        failure = np.log10(prior) - np.log10(left + prior)
        arc = np.log10(seen + prior * 10.0 ** shorter) - np.log10(left + prior)
        return np.where(seen > 0, arc, failure + shorter)

    return alone, follow(three, far, follow(two, near, alone))


def word_totals(docs: DataFrame, text: str, ranges: int) -> tuple[int, int, int]:
    """Numbers of all tokens, of distinct ones, and of texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches):
            names, n = np.unique(np.concatenate([tokens(t.as_py(), known) for t in batch.column(0)]), return_counts=True)
            yield from Dealt(names, ranges, WORD_BYTES).rows(n).to_batches()

    def count(table: pa.Table) -> pa.Table:
        names, n = _received(table)
        return pa.table({"tokens": [int(n.sum())], "words": [len(np.unique(names))]})

    sums = docs.select(text).mapInArrow(deal, _ROWS).groupBy("part").applyInArrow(
        count, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return sums[0] or 0, sums[1] or 0, docs.count()


def _questions(texts: Sequences, ranges: int) -> tuple[Dealt, Dealt]:
    """The texts' words, and their longer sequences, for ranges of their own."""
    return Dealt(texts.names[:texts.words], ranges, WORD_BYTES), Dealt(texts.names[texts.words:], ranges, SEQUENCE_BYTES, ranges)


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of one range over all groups, for each group that asked, in the order it asked."""
    names, times = _received(table)
    _, place = np.unique(names, return_inverse=True)
    n, cuts = np.bincount(place, times).astype(np.int64)[place], np.cumsum([0, *table["size"].to_pylist()])
    return pa.table({"group": table["group"], "part": table["part"], "size": table["size"],
                     "counts": pa.array([_packed(n[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
          prior: float = PRIOR) -> DataFrame:
    """``(key, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Rows where ``training`` is true teach both models. Tokens are the words and one end sign; a
    null or empty text has the end sign only. ``score`` is the text's log10 probability by
    sequences of three, ``base_score`` that of single words: the sum over tokens of
    log10((c + 1) / (N + V + 1)), with c the token's count and N and V the numbers of all and of
    distinct training tokens. Words that training never saw count as one more word in both.
    ``n_known`` counts the tokens with c > 0. Repeated rows count, and are returned, each time.
    """
    spark = docs.sparkSession
    work_dir(spark)
    read = input_bytes(docs)
    ranges, groups = max(8, read // BYTES_PER_RANGE), max(8, read // BYTES_PER_GROUP)
    total, distinct, ends = word_totals(docs.where(training), text, ranges)
    bottom = total + distinct + 1
    # The partition spreads rows that are repeated very often.
    group = F.pmod(F.xxhash64(F.col(key), F.col(text), F.spark_partition_id()), F.lit(groups)).cast("int")
    texts = docs.select(group.alias("group"), F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.col(text).alias("text")).repartition("group")

    def ask(table: pa.Table) -> pa.Table:
        found = Sequences(table["text"].to_pylist(), WordHashes())
        times = found.times(table["training"].to_numpy())
        words, longer = _questions(found, ranges)
        asked = pa.concat_tables([words.rows(times[:found.words]), longer.rows(times[found.words:])])
        return asked.append_column("group", pa.array([table["group"][0].as_py()] * asked.num_rows, pa.int32()))

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(table["text"].to_pylist(), WordHashes())
        words, longer = _questions(found, ranges)
        n = np.zeros(len(found.names), np.int64)
        n[np.append(words.order, longer.order + found.words)] = np.concatenate(_unpacked(answers.sort_by("part"), "counts"))
        alone, path = log_probabilities(found, n, ends, bottom, prior)
        known = (n[found.places[0]] > 0).astype(np.int64)
        sums = [np.add.reduceat(values, found.starts) for values in (known, alone, path)]
        return pa.table([table["key"], table["training"], pa.array(found.lengths), *map(pa.array, sums)],
                        ["key", "training", "n_tokens", "n_known", "base_score", "score"])

    counted = texts.groupBy("group").applyInArrow(ask, _ROWS + ", group int").groupBy("part").applyInArrow(
        _add_up, "group int, part int, size int, counts binary")
    kind = docs.schema[key].dataType.simpleString()
    scored = texts.groupBy("group").cogroup(counted.groupBy("group")).applyInArrow(
        run, f"key {kind}, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
