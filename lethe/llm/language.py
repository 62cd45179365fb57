"""Language identification of mixed-language texts.

Training counts hashed letter trigrams per language, and which scripts each language is written
in. To label a text, each word's script (a range of code points) leaves only the languages that
use it; each of those scores the word by its trigrams. A Viterbi path over the words, with a
penalty for every change of language, cuts the text into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
# First code points of the scripts told apart: Latin (with its signs and extensions), Greek,
# Cyrillic, Armenian, Hebrew, Arabic, Indic and South-East Asian blocks, Georgian, Hangul Jamo,
# Ethiopic and others, Latin and Greek extensions, kana, ideographs, Hangul syllables, the rest.
SCRIPTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0A00, 0x0A80,
                    0x0B00, 0x0B80, 0x0C00, 0x0C80, 0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000,
                    0x10A0, 0x1100, 0x1200, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0])
# A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
# Trigram evidence (natural log) that a change of language must outweigh.
SWITCH_PENALTY = 12.0
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


@dataclass
class LanguageModel:
    """Log-probability per trigram bucket and language, and the languages of each script."""
    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of the lower-case letters, where each word starts, and words' scripts."""
    clean = " " + _NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    codes = np.frombuffer(clean.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    # A trigram belongs to the word of its middle letter; the one around a space to the next word.
    starts = np.flatnonzero(codes[:-2] == 32)
    scripts = np.searchsorted(SCRIPTS, codes[starts + 1], side="right") - 1
    return buckets, starts, scripts


def train(docs: DataFrame, max_docs: int = 20_000, key: str = "doc_id", text: str = "text",
          lang: str = "lang") -> LanguageModel:
    """Learn from a sample of about ``max_docs`` labelled rows, chosen by a hash of the key.

    Rows without text or language teach nothing. The model's size depends on the number of
    languages only.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, text, lang)
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < round(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch[text], batch[lang]):
                total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                if _LETTER.search(value):
                    buckets, _, scripts = _trigrams(value)
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS))
        for name, total in totals.items():
            places = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "place": places, "n": total[places]})

    counts = sample.mapInPandas(count, "lang string, place long, n long").groupBy("lang", "place").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["place"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    seen, scripts = table[:BUCKETS], table[BUCKETS:]
    weights = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    uses = scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(0))
    return LanguageModel(languages, weights.astype(np.float32), uses)


def word_scores(text: str, model: LanguageModel) -> np.ndarray:
    """One row per word, one column per language. A word in a script that no language of the
    model uses says nothing (zeros); languages that do not use its script are out of reach."""
    buckets, starts, scripts = _trigrams(text)
    scores = np.add.reduceat(model.weights[buckets], starts, axis=0).astype(np.float64)
    used = model.uses[scripts]
    known = used.any(1)
    scores[~known] = 0
    scores[known[:, None] & ~used] = -1e4
    return scores


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path."""
    n, languages = scores.shape
    best = int(scores.sum(0).argmax())
    # If no stretch of words gains the penalty by another language, the path never leaves the
    # best one: each stretch away from it costs at least one change for each language in it.
    ahead = np.cumsum(scores - scores[:, [best]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(languages), ahead[:-1]]), axis=0)
    if (ahead - lowest).max() <= penalty:
        return np.full(n, best)
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(languages), key=total.__getitem__)
        least = total[top] - penalty
        came.append([k if total[k] >= least else top for k in range(languages)])
        total = [max(t, least) + s for t, s in zip(total, row)]
    path = [max(range(languages), key=total.__getitem__)]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def spans(text: str | None, model: LanguageModel) -> list[tuple[str, int, int]]:
    """The text's languages in order, each with its number of words, and how many of these are in
    a script that the model knows."""
    if not text or not model.languages or not _LETTER.search(text):
        return []
    scores = word_scores(text, model)
    path, known = best_path(scores), np.cumsum(np.append(False, scores.any(1)))
    cuts = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
    return [(model.languages[path[a]], int(b - a), int(known[b] - known[a])) for a, b in zip(cuts[:-1], cuts[1:])]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` (languages in order, with word counts).

    ``lang_pred`` is the language of most words and ``score`` its share of all words; words in a
    script that no learned language uses count for none, so a text of such words has score 0. A
    null text or one without a letter is ``und`` with score 0 and no spans. Columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, lang_spans array<struct<lang:string,words:int>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            found = spans(value, shared.value)
            words: dict[str, int] = {}
            for name, _, known in found:
                words[name] = words.get(name, 0) + known
            top = max(sorted(words), key=words.get, default=UNDETERMINED)
            rows.append((top, words[top] / sum(n for _, n, _ in found) if words else 0.0,
                         [{"lang": name, "words": n} for name, n, _ in found]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "lang_spans"])

    # Else a filter on the result would be pushed down with a second run of the labelling.
    label = label.asNondeterministic()
    made = ["lang_pred", "score", "lang_spans"]
    kept = docs.select([c for c in docs.columns if c not in made])
    out = kept.withColumn("__label", label(F.col(text)))
    return out.select(*kept.columns, *(F.col(f"__label.{c}").alias(c) for c in made))


def held_out(key: str | Column, folds: int, fold: int = 2) -> Column:
    """True for the rows kept from training: a fixed fold by checksum of the key's text."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds == fold
