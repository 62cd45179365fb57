"""Phrase mining: word sequences that occur together far more often than chance, by language.

1. Words and pairs of neighbours are counted. A frequent phrase consists of frequent pairs, so a
   sequence ends at any other pair, as it does at punctuation.
2. Each place in a text that begins a sequence becomes a suffix of up to five words. Suffixes are
   dealt by their two leading words, so every phrase is counted in one place. Where two leading
   words are so common that they would fill one place, more words decide.
3. In each place a multikey three-way quicksort splits pointers to the suffixes by the word at the
   current depth. A middle part holds one phrase, and its size is the count; parts that are too
   small are left alone.
4. A phrase's score compares its count with those of its two parts, at the cut that explains it
   best. Phrases that only ever occur inside a longer one are dropped.

Words and phrases are named by 64-bit hashes. For a billion of them, the chance that any two share
a name is about one in forty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.text import KEPT, WordHashes, dealt, gathered, mixed, portions
from lethe.session import work_dir
from lethe.sources.plans import input_bytes

UNKNOWN_LANGUAGE = "und"
LONGEST = 5
TEXT_BYTES_PER_RANGE = 8 << 20
# Size of the table that tells which pairs may be frequent. A corpus with more frequent pairs
# than this has longer sequences to deal, and the same result.
PAIR_SLOTS = 1 << 24
# Leading words that start more than this share of all sequences are dealt by more words.
COMMON_SHARE = 1 / 512
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Pairs and common leading words are compared by the part of their names that ``dealt`` sends.
_SENT = np.uint64((1 << 8 * KEPT) - 1)
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"." * len(_ENDS) + b" ")


def pieces(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; ``.`` stands where a sequence ends."""
    return (text or "").encode("utf-8", "replace").lower().translate(_PLAIN).replace(b".", b" . ").split()


class _Names(WordHashes):
    """Names of one language's words; 0 for the end of a sequence."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh3_64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        value = 0 if word == b"." else xxhash.xxh3_64_intdigest(word, self.seed) or 1
        if len(self) >= 200_000:
            self.clear()
        self[word] = value
        return value


def _by_language(batch: pa.RecordBatch, known: dict[str, _Names]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Per language of a batch ``(lang, text)``: its words and their names, with an end after each text."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        found = texts.setdefault(UNKNOWN_LANGUAGE if lang is None else lang, [])
        found += pieces(text)
        found.append(b".")
    for lang, words in texts.items():
        names = known.setdefault(lang, _Names(lang))
        yield lang, words, np.fromiter(map(names.__getitem__, words), np.uint64, len(words))


def joined(rows: np.ndarray) -> np.ndarray:
    """Names of all leading parts of each row of word names: one column for each length."""
    names = rows.copy()
    for k in range(1, rows.shape[1]):
        names[:, k] = mixed(names[:, k - 1] * _FACTOR + rows[:, k])
    return names


def pairs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two words follow each other in a sequence, and the names of those pairs."""
    at = np.flatnonzero((names[:-1] != 0) & (names[1:] != 0))
    return at, mixed(names[at] * _FACTOR + names[at + 1])


def suffixes(names: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sequences of two to five words that begin at the places ``at``, where a sequence goes on
    to the next word; 0 fills up those that end before."""
    on = np.zeros(len(names) + LONGEST, bool)
    on[at] = True
    steps = np.arange(LONGEST)
    rows = np.append(names, np.zeros(LONGEST, np.uint64))[at[:, None] + steps]
    rows[:, 1:] *= np.minimum.accumulate(on[at[:, None] + steps[:-1]], axis=1)
    return rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's words, and all of them together with ``word`` null and ``name`` 0."""
    known: dict[str, _Names] = {}
    for batch in portions(batches):
        for lang, words, names in _by_language(batch, known):
            ids, first, n = np.unique(names, return_index=True, return_counts=True)
            ids, first, n = ids[ids != 0], first[ids != 0], n[ids != 0]
            text = [words[i].decode("utf-8", "replace") for i in first.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(ids) + 1), pa.string()), pa.array([*text, None], pa.string()),
                 pa.array(np.append(ids, np.uint64(0)).view(np.int64)), pa.array(np.append(n, n.sum()))],
                ["lang", "word", "name", "n"])


def frequent_pairs(docs: DataFrame, least: int, ranges: int) -> DataFrame:
    """``(pair, n, longer)``: pairs that occur ``least`` times or more, by the part of their names
    that was sent. Sequences of three and four words are listed too (``longer``), with their counts
    from the portions of text where they are common."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Names] = {}
        for batch in portions(batches):
            line = np.concatenate([names for _, _, names in _by_language(batch, known)])
            at, found = pairs(line)
            if not len(at):
                continue
            names, place, times = np.unique(found, return_inverse=True, return_counts=True)
            more = joined(suffixes(line, at)[times[place] > COMMON_SHARE * len(at)][:, :-1])[:, 2:].ravel()
            more, often = np.unique(more, return_counts=True)
            more, often = more[often > COMMON_SHARE * len(at)], often[often > COMMON_SHARE * len(at)]
            yield dealt(np.append(names, more), ranges, times=np.append(times, often).astype(np.int32),
                        longer=np.append(np.zeros(len(names), bool), np.ones(len(more), bool)))

    def count(table: pa.Table) -> pa.Table:
        names, times, longer = gathered(table, times=np.int32, longer=np.bool_)
        order = np.lexsort((longer, names))
        names, times, longer = names[order], times[order].astype(np.int64), longer[order]
        starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (longer[1:] != longer[:-1])))
        n = np.add.reduceat(times, starts)
        starts, n = starts[n >= least], n[n >= least]
        return pa.table({"pair": names[starts] & np.int64(_SENT), "n": n, "longer": longer[starts]})

    return docs.mapInArrow(deal, "part int, hashes binary, times binary, longer binary").groupBy("part").applyInArrow(
        count, "pair long, n long, longer boolean")


def _is_in(values: np.ndarray, sorted_names: np.ndarray) -> np.ndarray:
    if not len(sorted_names):
        return np.zeros(values.shape, bool)
    place = np.minimum(np.searchsorted(sorted_names, values), len(sorted_names) - 1)
    return sorted_names[place] == values


def frequent_prefixes(rows: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, pointers, counts)`` of the leading parts that stand in at least ``least`` rows.

    Pointers to the rows are split by the word at the current depth into those before, at and
    after a pivot, in all parts at once. A pointer stands for all rows with the same leading part.
    """
    at, part, depth = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    while len(at):
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        lengths = np.diff(starts, append=len(at))
        word = rows[at, depth]
        pivot = np.repeat(word[starts + lengths // 2], lengths)
        side = np.repeat(np.arange(len(starts)) * 3, lengths) + 1 + (word > pivot) - (word < pivot)
        order = np.argsort(side, kind="stable")
        at, depth, word, side = at[order], depth[order], word[order], side[order]
        starts = np.flatnonzero(np.diff(side, prepend=-1))
        size = np.add.reduceat(times[at], starts)
        equal, big, ends = side[starts] % 3 == 1, size >= least, word[starts] == 0
        for length in range(2, rows.shape[1] + 1):
            one = equal & big & ~ends & (depth[starts] + 1 == length)
            if one.any():
                yield length, at[starts[one]], size[one]
        on = big & ~(equal & (ends | (depth[starts] + 1 == rows.shape[1])))
        lengths = np.diff(starts, append=len(at))
        keep = np.repeat(on, lengths)
        at, part, depth = at[keep], side[keep], (depth + np.repeat(equal, lengths))[keep]


_PHRASE = "name long, heads array<long>, tails array<long>, words array<long>, n long"


def _phrase_table(rows: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Phrases of one length with the names of the parts before and after each cut."""
    k = rows.shape[1]
    names = joined(rows)
    tails = [joined(rows[:, cut:])[:, -1] for cut in range(1, k)]

    def lists(columns: np.ndarray) -> pa.Array:
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * columns.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(columns.astype(np.uint64).view(np.int64).ravel()))

    return pa.table({"name": names[:, -1].view(np.int64), "heads": lists(np.ascontiguousarray(names[:, :-1])),
                     "tails": lists(np.stack(tails, axis=1)), "words": lists(np.ascontiguousarray(rows)),
                     "n": pa.array(counts.astype(np.int64))})


def frequent_phrases(docs: DataFrame, total: int, least: int, ranges: int) -> DataFrame:
    """``(name, heads, tails, words, n)``: phrases of two to five words that occur at least ``least``
    times in ``docs (lang, text)``, which has ``total`` words."""
    spark = docs.sparkSession
    found = frequent_pairs(docs, least, ranges).checkpoint()
    slots = found.where("not longer").select((F.col("pair") % PAIR_SLOTS).cast("int").alias("slot")).distinct()
    may = np.zeros(PAIR_SLOTS, bool)
    may[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    leads = found.where(F.col("n") > total * COMMON_SHARE / 2).select("pair").distinct()
    common = np.sort(leads.toPandas()["pair"].to_numpy(np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast((np.packbits(may), common))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, leading = shared.value
        allowed, known = np.unpackbits(bits).view(bool), {}
        for batch in portions(batches):
            line = np.concatenate([names for _, _, names in _by_language(batch, known)])
            at, names = pairs(line)
            rows = suffixes(line, at[allowed[(names & _SENT) % np.uint64(PAIR_SLOTS)]])
            if not len(rows):
                continue
            names = joined(rows)
            _, first, times = np.unique(names[:, -1], return_index=True, return_counts=True)
            rows, names = rows[first], names[first]
            # Dealt by the shortest leading part of two or more words that is not common.
            crowded = np.minimum.accumulate(_is_in(names[:, 1:-1] & _SENT, leading), axis=1).sum(1)
            part = (names[np.arange(len(rows)), 1 + crowded] % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, rows, times = part[order], rows[order], times[order].astype(np.int32)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]), pa.array([rows[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([times[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "rows", "times"])

    def count(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.uint64).reshape(-1, LONGEST)
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32).astype(np.int64)
        leading, found = shared.value[1], []
        for length, at, n in frequent_prefixes(rows, times, least):
            phrases = rows[at, :length]
            whole = ~_is_in(joined(phrases)[:, -1] & _SENT, leading)
            found.append(_phrase_table(phrases[whole], n[whole]))
        # Common leading words are dealt to many places: each adds its part to their counts.
        for length in range(2, LONGEST):
            names = joined(rows[:, :length])[:, -1]
            here = np.flatnonzero(_is_in(names & _SENT, leading) & (rows[:, length - 1] != 0))
            _, first, place = np.unique(names[here], return_index=True, return_inverse=True)
            n = np.bincount(place, weights=times[here], minlength=len(first))
            found.append(_phrase_table(rows[here[first], :length], n))
        return pa.concat_tables(found)

    dealt = docs.mapInArrow(deal, "part int, rows binary, times binary")
    parts = dealt.groupBy("part").applyInArrow(count, _PHRASE)
    return parts.groupBy("name").agg(
        F.first("heads").alias("heads"), F.first("tails").alias("tails"), F.first("words").alias("words"),
        F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases by score.

    A phrase has two to five words within one piece of text between punctuation marks or line
    ends, and occurs ``a >= least`` times. Of the ways to cut it in two, the one counts where
    ``score = floor(1000 * a * n / (l * r))`` is lowest (then the one after fewer words), ``l`` and
    ``r`` being the counts of the two parts and ``n`` that of all words of the language. A phrase
    that never occurs outside one longer phrase is left out. Ties go to the larger ``a``, then to
    the phrase that is first by its UTF-8 bytes.

    A null text has no words, a null language is ``und``; repeated rows count each time. Without
    frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    ranges = min(1 << 20, max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes(docs) // TEXT_BYTES_PER_RANGE))
    counted = (docs.mapInArrow(_count_words, "lang string, word string, name long, n long")
               .groupBy("lang", "name", "word").agg(F.sum("n").alias("n"))
               .where((F.col("n") >= least) | F.col("word").isNull()).checkpoint())
    total = counted.where("word is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = frequent_phrases(docs, total, least, ranges).checkpoint()
    words = counted.where("word is not null")
    parts = words.select("name", "n", "lang").unionByName(phrases.select("name", "n", F.lit(None).cast("string").alias("lang")))

    longer = (phrases.where(F.size("words") > 2).select(F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1)))
                                                        .alias("name"), F.col("n").alias("outer"))
              .groupBy("name").agg(F.max("outer").alias("outer")))
    free = phrases.join(longer, "name", "left").where(F.coalesce(F.col("outer") < F.col("n"), F.lit(True)))
    cuts = free.select("name", F.col("n").alias("a"), "words", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "both"))
    cuts = cuts.select("name", "a", "words", "cut", F.col("both.heads").alias("head"), F.col("both.tails").alias("tail"))
    heads = parts.select(F.col("name").alias("head"), F.col("n").alias("l"), "lang")
    tails = parts.select(F.col("name").alias("tail"), F.col("n").alias("r"))
    # The part before the first cut is a single word, and tells the language.
    whole = cuts.join(heads, "head").join(tails, "tail").groupBy("name").agg(
        F.first("a").alias("a"), F.first("words").alias("words"), F.max("lang").alias("lang"),
        F.collect_list(F.struct("cut", "l", "r")).alias("cuts"))
    totals = counted.where("word is null").select("lang", F.col("n").alias("all_words"))

    def exact(value):
        return value.cast("decimal(38,0)")

    scored = whole.join(totals, "lang").withColumn("above", exact(F.lit(1000)) * exact(F.col("a")) * exact(F.col("all_words")))
    lowest = F.array_min(F.expr(
        "transform(cuts, c -> struct(above div (cast(c.l as decimal(38,0)) * cast(c.r as decimal(38,0))) as score, c.cut, c.l, c.r))"))
    scored = scored.select("lang", "name", "words", "a", F.col("all_words").alias("n"), lowest.alias("best"))
    scored = scored.select("lang", "name", "words", "a", "n", "best.score", "best.l", "best.r")
    order = [F.col("score").desc(), F.col("a").desc()]
    first = scored.withColumn("at", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("at") <= top)
    spelled = first.select("name", F.posexplode("words").alias("place", "word_name")).join(
        words.select(F.col("name").alias("word_name"), "word"), "word_name").groupBy("name").agg(
        F.array_join(F.expr("transform(array_sort(collect_list(struct(place, word))), x -> x.word)"), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, F.col("phrase")))
    return first.join(spelled, "name").withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
