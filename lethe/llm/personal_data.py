"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers, and secrets.

Strict patterns with checks (part sizes, check digits, lengths) give the certain spans. Looser
generators then propose further candidates, overlapping ones too: numbers set with other marks,
addresses with the at sign or the dot spelled out. Boosted trees judge a candidate's format and
context. They learn from the certain spans, also rewritten to the looser forms, and from numbers
that are no personal data; a threshold calibrated on spans kept from training selects the ones to add.

Everything is a column expression, the trees too: no text leaves the JVM or is shuffled.
Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.session import work_dir

KINDS = ("email", "ip", "card", "phone")
# The same matches as the plain patterns give, but a search starts only where a run of
# characters starts or the last match ended, and runs are never given back: one pass over any text.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
PATTERNS = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this cannot hold the kind.
_NEEDS = {"email": "@", "phone": "+", "ip": "."}
LOOSE = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++",
}
# The value given for a key, token or password: 16 characters or more, letters and digits both.
SECRET = (r"""(?<=(?i:key|token|secret|passw(?:or)?d)["']?[\x20\t]{0,2}[=:][\x20\t]{0,2}["']?)"""
          r"[A-Za-z0-9+/_.~-]{16,}+")
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,stop:int,hit:string,before:string,after:string>>"
CONTEXT = 12


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their positions and the text around them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["hit"])
        found = F.struct(start.alias("start"), stop.alias("stop"), pair["hit"].alias("hit"),
                         F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
                         F.left(pair["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(stop.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    pairs = F.transform(F.arrays_zip(hits.alias("hit"), F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"),
                                     F.slice(gaps, F.lit(2), F.size(hits)).alias("next")), lambda x: x)
    return F.aggregate(pairs, empty, step, lambda state: state["out"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts double."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    back = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(back, place, F.lit(1))
        return total + F.when(place % 2 == 1, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")).cast("int")

    return (F.length(digits) > 0) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(16, 19) & luhn(_digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    return F.lit(True)


def certain(text: Column, kind: str) -> Column:
    """Spans of ``kind`` by the strict rules; matches that fail their check are dropped."""
    spans = F.filter(matches(text, PATTERNS[kind]), lambda x: valid(kind, x["hit"]))
    possible = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(possible, spans).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def secrets(text: Column) -> Column:
    """Spans of access keys, tokens and passwords that the text names as such."""
    spans = F.filter(matches(text, SECRET), lambda x: x["hit"].rlike("[0-9]") & x["hit"].rlike("[A-Za-z]"))
    return F.when(text.rlike("(?i)key|token|secret|passw"), spans).otherwise(F.expr(f"cast(array() as {_SPAN})"))


FEATURES = {
    "digits": lambda x: F.length(_digits(x["hit"])),
    "length": lambda x: F.length(x["hit"]),
    "groups": lambda x: F.size(F.split(x["hit"], "[^0-9]+")),
    "dots": lambda x: F.length(F.regexp_replace(x["hit"], r"[^.]", "")),
    "brackets": lambda x: F.length(F.regexp_replace(x["hit"], r"[^()]", "")),
    "dashes": lambda x: F.length(F.regexp_replace(x["hit"], r"[^-]", "")),
    "checked": lambda x: luhn(_digits(x["hit"])).cast("int"),
    "letters": lambda x: F.length(F.regexp_replace(x["hit"], "[^A-Za-z]", "")),
    "joined_before": lambda x: x["before"].rlike(r"[\p{L}\p{N}_]$").cast("int"),
    "joined_after": lambda x: x["after"].rlike(r"^[\p{L}\p{N}_]").cast("int"),
    "quoted": lambda x: x["before"].rlike(r"[\"'=:#/]\s?$").cast("int"),
}


def candidates(text: Column) -> Column:
    """Spans of the loose generators; numbers of fewer than 8 digits are left out."""
    numbers = F.when(text.rlike("[0-9]"), F.filter(
        matches(text, LOOSE["number"]), lambda x: F.length(_digits(x["hit"])) >= 8))
    names = F.when(text.rlike(r"@|[(\[]at[)\]]"), matches(text, LOOSE["email"]))
    none = F.expr(f"cast(array() as {_SPAN})")
    return F.concat(F.coalesce(numbers, none), F.coalesce(names, none))


def _overlaps(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda y: (y["start"] < x["stop"]) & (x["start"] < y["stop"]))


_SPELLED_OUT = r"[(\[]at[)\]]"
_DATE = r"^(?:[12][0-9]{3}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[12][0-9]{3})(?![0-9])"


def _grouped(x: Column) -> Column:
    """Whether the digits stand in groups, as many as a phone number has."""
    return F.length(_digits(x["hit"])).between(8, 15) & x["hit"].rlike("[0-9][^0-9]+[0-9]")


def undecided(x: Column) -> Column:
    """Candidates of a form that people write personal data in, though no strict rule has it."""
    joined = x["before"].rlike(r"[\p{L}\p{N}_]$") | x["after"].rlike(r"^[\p{L}\p{N}_]")
    return x["hit"].rlike(_SPELLED_OUT) | (
        ~x["hit"].contains("@") & _grouped(x) & ~joined & ~x["hit"].rlike(_DATE))


def rewritten(text: Column) -> Column:
    """The certain addresses and phone numbers of a text as they look in the looser forms."""
    def changed(x: Column, hit: Column) -> Column:
        return F.struct(x["start"].alias("start"), x["stop"].alias("stop"), hit.alias("hit"),
                        x["before"].alias("before"), x["after"].alias("after"))

    def spelled(x: Column, at: str, dot: str) -> Column:
        return changed(x, F.regexp_replace(F.regexp_replace(x["hit"], r"\.(?=[^@]*$)", dot), "@", at))

    def numbers(x: Column) -> Column:
        bare = F.regexp_replace(x["hit"], r"^\+", "")
        local = F.regexp_replace(bare, r"^[0-9]{1,3}[\x20.-]+(?=[(0-9])", "")
        return F.array(*(changed(x, hit) for hit in (
            bare, local, *(F.regexp_replace(local, r"(?<=[0-9])[\x20().-]+(?=[0-9])", mark) for mark in (" ", ".", "-")))))

    names = F.transform(certain(text, "email"), lambda x: F.array(
        spelled(x, " (at) ", " (dot) "), spelled(x, "[at]", "[dot]"), spelled(x, " (at) ", ".")))
    phones = F.transform(certain(text, "phone"), numbers)
    return F.concat(F.flatten(names), F.filter(F.flatten(phones), _grouped))


@dataclass
class SpanModel:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)`` or leaf values."""
    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    threshold: float = 2.0

    def score(self, x: Column) -> Column:
        values = [make(x).cast("double") for make in FEATURES.values()]

        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            place, cut, left, right = node
            return F.when(values[place] <= cut, walk(left)).otherwise(walk(right))

        margin = sum((walk(t) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _tree(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def train(docs: DataFrame, max_docs: int = 20_000, precision: float = 0.98, key: str = "doc_id",
          text: str = "text") -> SpanModel:
    """Train on the candidates in a sample of about ``max_docs`` rows, chosen by a hash of the key.

    A candidate counts as personal data if a strict span overlaps it, and so do strict spans
    rewritten to the looser forms. Other candidates of these forms teach nothing, as they may be
    personal data or not. The threshold is the lowest
    one at which at least ``precision`` of the selected candidates in a held-out fifth are. If
    the sample cannot teach both answers, or no threshold will do, the model selects nothing.
    """
    work_dir(docs.sparkSession)
    some = docs.where(F.col(text).isNotNull())
    share = min(1.0, max_docs / max(1, some.count()))
    hashed = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    body = F.col("text")
    rows = some.where(hashed < round(share * 1_000_000)).select(hashed.alias("fold"), F.col(text).alias("text"))
    known = rows.select("fold", candidates(body).alias("found"),
                        F.concat(*(certain(body, kind) for kind in KINDS)).alias("sure"),
                        rewritten(body).alias("more"))
    labelled = F.transform("found", lambda x: F.struct(x.alias("x"), _overlaps(F.col("sure"), x).cast("double").alias("label")))
    labelled = F.filter(labelled, lambda row: (row["label"] == 1) | ~undecided(row["x"]))
    more = F.transform("more", lambda x: F.struct(x.alias("x"), F.lit(1.0).alias("label")))
    known = known.select("fold", F.explode(F.concat(labelled, more)).alias("row"))
    known = known.select((F.col("fold") % 5 == 0).alias("held"), "row.label",
                         *(make(F.col("row.x")).cast("double").alias(name) for name, make in FEATURES.items()))
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    known = known.select("held", "label", "features").repartition(4).checkpoint()
    learn = known.where(~F.col("held"))
    if learn.select("label").distinct().count() < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(learn)
    chance = fitted.transform(known.where("held")).select(
        (F.floor(vector_to_array("probability")[1] * 1000) / 1000).alias("p"), "label")
    steps = sorted(chance.groupBy("p").agg(F.count("*"), F.sum("label")).collect(), reverse=True)
    threshold, chosen, right = 2.0, 0, 0.0
    for p, count, good in steps:
        chosen, right = chosen + count, right + good
        if right >= precision * chosen:
            threshold = p
    return SpanModel([_tree(t._java_obj.rootNode()) for t in fitted.trees], list(fitted.treeWeights), threshold)


def _kind_of(x: Column) -> Column:
    """What a selected candidate is, by its form."""
    digits = F.length(_digits(x["hit"]))
    return (F.when(x["hit"].rlike(r"@|[(\[]at[)\]]"), "email").when(valid("ip", x["hit"]), "ip")
            .when(digits > 12, "card").otherwise("phone"))


def find(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``certain`` and ``spans``: arrays of ``(kind, start, stop)``, by kind and then start.

    ``certain`` has the spans of the strict rules, ``spans`` these, the ones that the model selects
    where no certain one is, and last those of kind ``secret``. A null or empty text has none.
    Columns of these names are replaced.
    """
    kept = docs.select([c for c in docs.columns if c not in ("certain", "spans")])
    body = F.coalesce(F.col(text), F.lit(""))

    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop")))

    out = kept.withColumn("certain", F.concat(*(named(certain(body, kind), kind) for kind in KINDS)))
    hidden = named(secrets(body), "secret")
    if not model.trees:
        return out.withColumn("spans", F.concat("certain", hidden))
    chosen = F.filter(candidates(body), lambda x: ~_overlaps(F.col("certain"), x))
    chosen = F.filter(chosen, lambda x: model.score(x) >= model.threshold)
    out = out.withColumn("__more", F.transform(chosen, lambda x: F.struct(
        _kind_of(x).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop"))))
    # A number inside a spelled-out address is part of the address.
    out = out.withColumn("__more", F.filter("__more", lambda x: (x["kind"] == "email") | ~_overlaps(
        F.filter("__more", lambda y: y["kind"] == "email"), x)))

    def of(kind: str) -> Column:
        return F.array_sort(F.filter(F.concat("certain", "__more"), lambda x: x["kind"] == kind))

    return out.withColumn("spans", F.concat(*map(of, KINDS), hidden)).drop("__more")


def listed(spans: str) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first gives the name and all are covered. A null text stays null.
    """
    # The row travels aside, so its columns cannot clash with the ones added here.
    rows = docs.select(F.struct(*docs.columns).alias("__row"), F.col(text).alias("__text"))
    body = F.col("__text")

    def step(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        cut = F.substring(body, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), F.when(fresh, F.concat(
            state["done"], cut, F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(state["done"]).alias("done"))

    by_start = F.array_sort(F.transform("spans", lambda x: F.struct(
        x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    clean = F.aggregate(by_start, start, step, lambda state: F.concat(
        state["done"], F.substring(body, state["at"] + 1, F.length(body))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(body)
    return find(rows, model, "__text").select(
        *((clean if c == text else F.col("__row")[c]).alias(c) for c in docs.columns))
