"""Document fingerprints from the terms that tell documents apart.

Terms in a band of document frequency form the lexicon: common words say nothing, and words of
one or two documents are mostly noise. Random rankings of the lexicon define nested subsets (a
ranking's first term, its first two, and so on). A document's code for a ranking is the hash of
its distinct terms in the smallest of these subsets that has any. Two documents agree in a code
about as often as their lexicon terms agree, whatever the documents' length.

All of it is aggregation: codes combine before the shuffle, one small row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = 32
DIGITS = 4
# Share of documents that hold a lexicon term, from and to.
BAND = (0.001, 0.2)
# Near copies are told by the smallest hashes of their words, so many at a time and so many times.
# Groups of more than this share of all documents count as one document in the lexicon; smaller
# ones cannot bring a term out of the band.
GROUP_HASHES = 4
GROUP_TRIES = 4
GROUP_SHARE = 0.02
_SPACE = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE))


def _terms(text: str) -> Column:
    """The distinct words, one row for each; an empty text has one empty term."""
    return F.explode(_words(text))


def _weight(docs: DataFrame, count: int, text: str) -> Column:
    """1 for each document, but about 1 in all for a large group of copies or near copies."""
    hashes = F.transform(_words(text), lambda word: F.xxhash64(word))

    def least(seed: int) -> Column:
        return F.array_min(F.transform(F.col("__hashes"), lambda x: F.xxhash64(x, F.lit(seed))))

    names = F.array(*(F.xxhash64(F.lit(n), *(least(n * GROUP_HASHES + i) for i in range(GROUP_HASHES))) for n in range(GROUP_TRIES)))
    sizes = docs.select(hashes.alias("__hashes")).select(F.explode(names).alias("name")).groupBy("name").count()
    large = sizes.where(F.col("count") > max(1.0, GROUP_SHARE * count)).collect()
    if not large:
        return F.lit(1.0)
    held = F.create_map(*(F.lit(x) for row in large for x in (row["name"], row["count"])))
    found = F.transform(names, lambda name: F.coalesce(F.element_at(held, name), F.lit(1)))
    return 1.0 / F.array_max(found)


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """``(term)``: hashes of the terms that a share of all documents within ``band`` holds.

    A large group of near copies counts as one document, so its words stay in the lexicon. The
    lower bound also bounds the lexicon: it has at most the mean number of distinct words of a
    document, divided by ``band[0]``.
    """
    rows = docs.select(text).withColumn("__hashes", F.transform(_words(text), lambda word: F.xxhash64(word)))
    rows = rows.select(text, _weight(docs, docs.count(), text).alias("weight"))
    count = rows.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    terms = rows.select("weight", _terms(text).alias("term")).groupBy(F.xxhash64("term").alias("term")).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows"))
    return terms.where((F.col("rows") >= 2) & (F.col("weight") <= band[1] * count) & (
        (F.col("weight") >= band[0] * count) | (F.col("rows") >= GROUP_SHARE * docs.count()))).select("term")


def fingerprint(docs: DataFrame, terms: DataFrame, key: list[str], text: str = "text", codes: int = CODES) -> DataFrame:
    """``(*key, fingerprint)``: the codes as hexadecimal digits, 4 for each.

    ``key`` must tell rows apart; rows with equal keys and texts count once. A text without any
    lexicon term gets codes from all its words together, so that equal texts, null and empty ones
    too, have equal fingerprints.
    """
    words = docs.select(*key, _terms(text).alias("__word")).select(*key, F.xxhash64("__word").alias("__term"))
    held = terms.select(F.col("term").alias("__known"))
    words = words.join(F.broadcast(held), F.col("__term") == F.col("__known"), "left")
    # xxhash64 passes over nulls, so a word outside the lexicon must be left out by hand.
    ranks = [F.min(F.when(F.col("__known").isNotNull(), F.xxhash64("__known", F.lit(n)))).alias(f"__{n}") for n in range(codes)]
    rows = words.groupBy(*key).agg(*ranks, F.bit_xor(F.xxhash64("__term", F.lit(-1))).alias("__all"))
    code = [F.substring(F.lpad(F.hex(F.xxhash64(F.coalesce(f"__{n}", "__all"))), 16, "0"), 13, DIGITS) for n in range(codes)]
    return rows.select(*key, F.lower(F.concat(*code)).alias("fingerprint"))


def likeness(a: str | Column, b: str | Column, codes: int = CODES) -> Column:
    """Share of codes in which two fingerprints agree: 1 for equal texts."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [(F.substring(a, DIGITS * n + 1, DIGITS) == F.substring(b, DIGITS * n + 1, DIGITS)).cast("int") for n in range(codes)]
    return sum(same, F.lit(0)) / codes
