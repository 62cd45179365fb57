"""Delete rules: which rows of a table a purge removes, as semi and anti joins.

Parquet tables cannot be changed in place, so a delete returns the *surviving* rows: an anti
join against the set of doomed keys. A row that matches several times is still removed once,
rows whose key is null always survive (a null never equals anything), and repeated rows stay
repeated. Every rule resolves parents from the tables it is given, so a run evaluates all rules
against one snapshot and the order of deletes does not matter.

Each rule has two forms: ``doomed_*`` returns the doomed key set (a counted ``KeySet``) with the
target columns it applies to, and ``delete_*`` applies it. A cascade uses the first form so it
can report counts and chain several rules on one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.joins import KeySet, anti, key_set, present, semi


@dataclass
class Doom:
    """Doomed key tuples and the (target column, key column) pairs they match on."""

    keys: KeySet
    on: list[tuple[str, str]]

    def apply(self, table: DataFrame) -> DataFrame:
        return anti(table, self.keys, self.on)

    def matching(self, table: DataFrame) -> DataFrame:
        return semi(table, self.keys, self.on)


def _owned(table: DataFrame, keys: KeySet, doc_col: str = "doc_id") -> DataFrame:
    """Rows of ``table`` that belong to a document in ``keys``."""
    return semi(table, keys, [(doc_col, keys.columns[0])])


# -- rule: the row's own document is purged ---------------------------------------------------

def doomed_by_key(keys: KeySet, on: str = "doc_id") -> Doom:
    return Doom(keys, [(on, keys.columns[0])])


def delete_by_key(table: DataFrame, keys: KeySet, on: str = "doc_id") -> DataFrame:
    """Rows whose own document id is not in ``keys``."""
    return doomed_by_key(keys, on).apply(table)


# -- rule: the row's parent belongs to a purged document --------------------------------------

def doomed_via_parent(parent: DataFrame, keys: KeySet, fk: str, parent_col: str | None = None,
                      parent_doc: str = "doc_id") -> Doom:
    parent_col = parent_col or fk
    parents = key_set(_owned(parent, keys, parent_doc).select(F.col(parent_col).alias(fk)), fk)
    return Doom(parents, [(fk, fk)])


def delete_via_parent(table: DataFrame, parent: DataFrame, keys: KeySet, fk: str,
                      parent_col: str | None = None, parent_doc: str = "doc_id") -> DataFrame:
    """Rows whose ``fk`` names no parent row of a purged document (parents read from input)."""
    return doomed_via_parent(parent, keys, fk, parent_col, parent_doc).apply(table)


# -- rule: either of several parents belongs to a purged document ------------------------------

def doomed_via_any_parent(paths: Sequence[tuple[DataFrame, str, str]], keys: KeySet) -> list[Doom]:
    """One doomed set per ``(parent, fk, parent_col)`` path; a row matching any is deleted."""
    return [doomed_via_parent(parent, keys, fk, parent_col) for parent, fk, parent_col in paths]


def delete_via_any_parent(table: DataFrame, paths: Sequence[tuple[DataFrame, str, str]],
                          keys: KeySet) -> DataFrame:
    """Rows deleted when any path's parent is purged: one anti join per path, chained."""
    for doom in doomed_via_any_parent(paths, keys):
        table = doom.apply(table)
    return table


# -- rule: both parents belong to one and the same purged document -----------------------------

def doomed_via_parent_pair(table: DataFrame, a: DataFrame, b: DataFrame, keys: KeySet,
                           fks: tuple[str, str], parent_cols: tuple[str, str] | None = None,
                           doc_col: str = "doc_id") -> Doom:
    """Link keys ``(fa, fb)`` whose two parent rows share a purged document.

    The link table is joined to each parent by the parent's own key and the two document ids
    are compared; the parents are never joined with each other on the document, which would
    pair every row of one side with every row of the other within a document.
    """
    fa, fb = fks
    pa, pb = parent_cols or fks
    doc = keys.columns[0]
    owned_a = key_set(_owned(a, keys, doc_col).select(F.col(pa).alias(fa), F.col(doc_col).alias(doc)),
                      [fa, doc])
    owned_b = key_set(_owned(b, keys, doc_col).select(F.col(pb).alias(fb), F.col(doc_col).alias(doc)),
                      [fb, doc])
    links = table.select(fa, fb).where(F.col(fa).isNotNull() & F.col(fb).isNotNull())
    with_doc = links.join(owned_a.side(), fa)
    doomed = semi(with_doc, owned_b, [(fb, fb), (doc, doc)]).select(fa, fb)
    return Doom(key_set(doomed, [fa, fb]), [(fa, fa), (fb, fb)])


def delete_via_parent_pair(table: DataFrame, a: DataFrame, b: DataFrame, keys: KeySet,
                           fks: tuple[str, str], parent_cols: tuple[str, str] | None = None
                           ) -> DataFrame:
    """Link rows survive unless both parents belong to the same purged document."""
    return doomed_via_parent_pair(table, a, b, keys, fks, parent_cols).apply(table)


# -- rule: own document purged, and the referenced parent exists (under any document) ----------

def doomed_if_parent_exists(table: DataFrame, parent: DataFrame, keys: KeySet, fk: str,
                            parent_col: str = "doc_id", doc_col: str = "doc_id") -> Doom:
    owned = _owned(table, keys, doc_col).select(doc_col, fk).where(F.col(fk).isNotNull())
    wanted = key_set(owned.select(F.col(fk).alias("__ref")), "__ref")
    existing = key_set(present(parent, wanted, parent_col), "__ref")
    doomed = semi(owned, existing, [(fk, "__ref")])
    return Doom(key_set(doomed, [doc_col, fk]), [(doc_col, doc_col), (fk, fk)])


def delete_if_parent_exists(table: DataFrame, parent: DataFrame, keys: KeySet, fk: str,
                            parent_col: str = "doc_id", doc_col: str = "doc_id") -> DataFrame:
    """Rows of purged documents go only where ``fk`` names an existing parent row."""
    return doomed_if_parent_exists(table, parent, keys, fk, parent_col, doc_col).apply(table)


# -- rule: own document purged, and it has rows in every sibling table -------------------------

def doomed_if_siblings_exist(siblings: Sequence[DataFrame], keys: KeySet,
                             doc_col: str = "doc_id") -> Doom:
    doc = keys.columns[0]
    current = keys
    for sibling in siblings:
        current = key_set(present(sibling, current, doc_col), doc)
    return Doom(current, [(doc_col, doc)])


def delete_if_siblings_exist(table: DataFrame, siblings: Sequence[DataFrame], keys: KeySet,
                             doc_col: str = "doc_id") -> DataFrame:
    """Rows of a purged document go only if the document has rows in each sibling table."""
    return doomed_if_siblings_exist(siblings, keys, doc_col).apply(table)


# -- rule: match a purged parent row on several columns together -------------------------------

def doomed_by_composite_key(parent: DataFrame, keys: KeySet,
                            cols: Sequence[tuple[str, str]], parent_doc: str = "doc_id") -> Doom:
    """``cols`` pairs a target column with a parent column; all must match, none null."""
    pcols = [p for _, p in cols]
    rows = _owned(parent, keys, parent_doc).select(*[F.col(p).alias(f"__c{i}")
                                                     for i, p in enumerate(pcols)])
    ks = key_set(rows, [f"__c{i}" for i in range(len(pcols))])
    return Doom(ks, [(t, f"__c{i}") for i, (t, _) in enumerate(cols)])


def delete_by_composite_key(table: DataFrame, parent: DataFrame, keys: KeySet,
                            cols: Sequence[tuple[str, str]]) -> DataFrame:
    return doomed_by_composite_key(parent, keys, cols).apply(table)


# -- rule: shared header rows that a purged document points to through a bridge ----------------

def doomed_via_bridge(bridge: DataFrame, keys: KeySet, fk: str, bridge_doc: str = "doc_id") -> Doom:
    headers = key_set(_owned(bridge, keys, bridge_doc).select(fk), fk)
    return Doom(headers, [(fk, fk)])


def delete_via_bridge(header: DataFrame, bridge: DataFrame, keys: KeySet, fk: str) -> DataFrame:
    """Header rows named by any purged document's bridge row, shared or not."""
    return doomed_via_bridge(bridge, keys, fk).apply(header)


# -- rule: rows reached through a chain of hops ------------------------------------------------

def doomed_via_chain(hops: Sequence[tuple[DataFrame, str, str]], keys: KeySet,
                     target_col: str) -> Doom:
    """Follow ``(table, in_col, out_col)`` hops from the key set; the last out values doom."""
    current = keys
    for table, in_col, out_col in hops:
        reached = semi(table, current, [(in_col, current.columns[0])])
        current = key_set(reached.select(F.col(out_col).alias(f"__hop_{out_col}")),
                          f"__hop_{out_col}")
    return Doom(current, [(target_col, current.columns[0])])


def delete_via_chain(table: DataFrame, hops: Sequence[tuple[DataFrame, str, str]], keys: KeySet,
                     target_col: str) -> DataFrame:
    return doomed_via_chain(hops, keys, target_col).apply(table)


# -- rule: keys derived beforehand (e.g. group memberships) ------------------------------------

def doomed_by_derived_keys(derived: KeySet, on: str) -> Doom:
    return Doom(derived, [(on, derived.columns[0])])


def delete_by_derived_keys(table: DataFrame, derived: KeySet, on: str) -> DataFrame:
    return doomed_by_derived_keys(derived, on).apply(table)
