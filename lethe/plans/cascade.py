"""The cascade: a declared list of delete rules applied to one snapshot of related tables.

An ``Edge`` is plain data: the table it deletes from, the rule, the rule's parameters (which
name other tables of the snapshot), an ``audit`` tag for rules that run only when audit rows are
purged too, and an ``enabled`` flag for rules kept for reference but off by default. Several
edges on one table combine with OR, by chaining anti joins.

Every rule resolves its parents from the *input* tables, so the result does not depend on the
order of the edges or on batch size; the purge is one set-based pass per table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators import deletes as D
from lethe.operators.frames import union_all
from lethe.operators.joins import KeySet, flag, key_set
from lethe.operators.keys import assign_batches, batch_bounds, expand_group_keys
from lethe.operators.updates import failure_log_rows
from lethe.sources.plans import input_folders
from lethe.sources.sinks import append_table, write_tables

# Driver threads that submit independent small jobs (key-set counts) at the same time.
PARALLEL_JOBS = 8

RULES = ("by_key", "via_parent", "via_parent_pair", "if_parent_exists", "if_siblings_exist",
         "by_composite_key", "via_bridge", "via_chain", "by_group_members")


@dataclass(frozen=True)
class Edge:
    """One delete rule on one table.

    Parameters by rule (table names refer to the snapshot):

    * ``by_key``: ``on`` (document column, default ``doc_id``)
    * ``via_parent``: ``parent``, ``fk``, optional ``parent_col``
    * ``via_parent_pair``: ``parents`` (two tables), ``fks`` (two columns), optional ``parent_cols``
    * ``if_parent_exists``: ``parent``, ``fk``, optional ``parent_col`` and ``on``
    * ``if_siblings_exist``: ``siblings`` (tables), optional ``on``
    * ``by_composite_key``: ``parent``, ``cols`` (pairs of target and parent column)
    * ``via_bridge``: ``bridge``, ``fk``
    * ``via_chain``: ``hops`` (triples of table, column in, column out), ``fk`` on the target
    * ``by_group_members``: ``members`` table, ``on`` membership column, optional
      ``member_key``, ``doc_col`` and ``group_col`` of the members table
    """

    target: str
    rule: str
    params: tuple = ()
    audit: bool = False
    enabled: bool = True

    def p(self) -> dict:
        return dict(self.params)


def edge(target: str, rule: str, audit: bool = False, enabled: bool = True, **params) -> Edge:
    if rule not in RULES:
        raise ValueError(f"unknown delete rule {rule}")
    frozen = tuple(sorted((k, tuple(v) if isinstance(v, list) else v) for k, v in params.items()))
    return Edge(target, rule, frozen, audit, enabled)


def active_edges(edges: Sequence[Edge], audit: bool = False,
                 include_disabled: bool = False) -> list[Edge]:
    return [e for e in edges if (e.enabled or include_disabled) and (audit or not e.audit)]


@dataclass
class Cascade:
    """Survivors and doomed key sets of one purge, still lazy."""

    tables: Mapping[str, DataFrame]
    keys: KeySet
    dooms: dict[str, list[D.Doom]]
    report_tables: list[str]
    written_tables: list[str]
    _survivors: dict[str, DataFrame] = field(default_factory=dict)

    def survivors(self, name: str) -> DataFrame:
        if name not in self._survivors:
            df = self.tables[name]
            for doom in self.dooms.get(name, []):
                df = doom.apply(df)
            self._survivors[name] = df
        return self._survivors[name]

    def report(self) -> DataFrame:
        """Per table: rows before, rows deleted, rows after (repeated rows counted).

        One scan per table: each delete rule adds a match flag (a lookup in its doomed key set,
        broadcast when small), and one aggregation counts all rows and the flagged ones.
        """
        spark = next(iter(self.tables.values())).sparkSession

        def counts(name: str) -> DataFrame:
            table = self.tables[name]
            dooms = self.dooms.get(name, [])
            narrow = table.select(*sorted({t for d in dooms for t, _ in d.on})) if dooms else table
            hit = F.lit(False)
            for i, doom in enumerate(dooms):
                narrow = flag(narrow, doom.keys, doom.on, f"__hit{i}")
                hit = hit | F.col(f"__hit{i}")
            return narrow.agg(F.lit(name).alias("table_name"),
                              F.count(F.lit(1)).cast("long").alias("rows_before"),
                              F.count(F.when(hit, 1)).cast("long").alias("rows_deleted"))

        # Plans of the tables are independent; building them side by side saves driver time.
        with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
            rows = list(pool.map(counts, self.report_tables))
        if not rows:
            return spark.createDataFrame([], "table_name string, rows_before long, "
                                             "rows_deleted long, rows_after long")
        return union_all(rows).select("table_name", "rows_before", "rows_deleted",
                          (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"))

    def write(self, spark: SparkSession, out_dir: str, tables: Sequence[str] | None = None,
              extra: Mapping[str, DataFrame] | None = None,
              first: Sequence[str] = ()) -> dict[str, str]:
        """Write survivors of ``tables`` (default: every table that has a delete rule, active or
        not, so that the folder is a whole table set) under ``out_dir``."""
        names = list(tables) if tables is not None else self.written_tables
        outputs = {name: self.survivors(name) for name in names}
        outputs.update(extra or {})
        inputs = [path for df in self.tables.values() for path in input_folders(df)]
        return write_tables(spark, outputs, out_dir, inputs, first=first)

    def release(self) -> None:
        self.keys.release()
        for dooms in self.dooms.values():
            for doom in dooms:
                doom.keys.release()


def _resolve(e: Edge, tables: Mapping[str, DataFrame], keys: KeySet,
             derived: Mapping[tuple, KeySet]) -> D.Doom:
    """The doomed key set of one edge, resolved against the input snapshot."""
    p = e.p()
    t = tables
    if e.rule == "by_key":
        return D.doomed_by_key(keys, p.get("on", "doc_id"))
    if e.rule == "via_parent":
        return D.doomed_via_parent(t[p["parent"]], keys, p["fk"], p.get("parent_col"))
    if e.rule == "via_parent_pair":
        a, b = p["parents"]
        return D.doomed_via_parent_pair(t[e.target], t[a], t[b], keys, tuple(p["fks"]),
                                        tuple(p.get("parent_cols") or p["fks"]))
    if e.rule == "if_parent_exists":
        return D.doomed_if_parent_exists(t[e.target], t[p["parent"]], keys, p["fk"],
                                         p.get("parent_col", "doc_id"), p.get("on", "doc_id"))
    if e.rule == "if_siblings_exist":
        return D.doomed_if_siblings_exist([t[s] for s in p["siblings"]], keys,
                                          p.get("on", "doc_id"))
    if e.rule == "by_composite_key":
        return D.doomed_by_composite_key(t[p["parent"]], keys, [tuple(c) for c in p["cols"]])
    if e.rule == "via_bridge":
        return D.doomed_via_bridge(t[p["bridge"]], keys, p["fk"])
    if e.rule == "via_chain":
        hops = [(t[name], cin, cout) for name, cin, cout in p["hops"]]
        return D.doomed_via_chain(hops, keys, p["fk"])
    return D.doomed_by_derived_keys(derived[_member_spec(p)], p.get("on", _member_spec(p)[1]))


def _member_spec(p: dict) -> tuple:
    return (p["members"], p.get("member_key", "gsp_id"), p.get("doc_col", "doc_id"),
            p.get("group_col", "gsp_group_id"))


def build_cascade(tables: Mapping[str, DataFrame], edges: Sequence[Edge], keys: KeySet,
                  audit: bool = False, report_tables: Sequence[str] | None = None,
                  include_disabled: bool = False) -> Cascade:
    """Resolve every active edge against the input snapshot into doomed key sets.

    Each edge's key set is counted by its own small job; the jobs are independent, so they are
    submitted from a few driver threads at once and run side by side on the cluster.
    """
    active = active_edges(edges, audit, include_disabled)
    specs = {_member_spec(e.p()) for e in active if e.rule == "by_group_members"}

    def members(spec: tuple) -> KeySet:
        found = expand_group_keys(tables[spec[0]], keys, spec[1], spec[2], spec[3])
        return key_set(found, spec[1], distinct=False)

    class _Derived(dict):
        def __missing__(self, spec):
            return futures[spec].result()

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        # Shared derived key sets are submitted first, so edges waiting on them never hold
        # every worker while the derived work is still queued.
        futures = {spec: pool.submit(members, spec) for spec in sorted(specs)}
        derived = _Derived()
        resolved = list(pool.map(lambda e: _resolve(e, tables, keys, derived), active))
    dooms: dict[str, list[D.Doom]] = {}
    for e, doom in zip(active, resolved):
        dooms.setdefault(e.target, []).append(doom)
    names = list(report_tables) if report_tables is not None else list(tables)
    written = [t for t in dict.fromkeys(e.target for e in edges) if t in tables]
    return Cascade(tables, keys, dooms, names, written)


def run_cascade(spark: SparkSession, cascade: Cascade, out_dir: str, failure_log: str | None,
                script_name: str, run_ts: datetime, batch_size: int,
                extra: Mapping[str, DataFrame] | None = None,
                tables: Sequence[str] | None = None, first: Sequence[str] = (),
                batches: Callable[[], DataFrame] | None = None) -> dict[str, str]:
    """Write the survivors; if the write fails, log every pending batch as failed and raise.

    The inputs are never touched, so a failed run leaves them as they were and can simply be
    run again into a new folder. ``extra`` tables named in ``first`` are written before any
    other. ``batches`` makes the batches to log (bounds with a ``script_name``) in place of these.
    """
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    try:
        return cascade.write(spark, out_dir, tables, extra, first)
    except Exception as exc:
        if failure_log:
            bounds = batches() if batches else batch_bounds(
                assign_batches(cascade.keys.df, batch_size)).withColumn("script_name", F.lit(script_name))
            rows = failure_log_rows(bounds, started, datetime.now(timezone.utc).replace(tzinfo=None), str(exc))
            append_table(rows, failure_log)
        raise
