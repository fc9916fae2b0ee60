"""Running configured reports that read other reports' tables after those reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from attemptflow.functions.dates import as_date
from attemptflow.plans.reporting import ReportSpec, run_report
from attemptflow.sinks.warehouse import Warehouse


class ReportsBlocked(RuntimeError):
    """Some reports failed, or never ran; ``statuses`` and ``cycles`` say which and why."""

    def __init__(self, statuses: dict[str, str], cycles: list[list[str]]):
        self.statuses, self.cycles = statuses, cycles
        super().__init__(f"reports not ok: {({n: s for n, s in statuses.items() if s != 'ok'})}; cycles: {cycles}")


def tables_read(spark: SparkSession, sql: str) -> set[str]:
    """The tables that a query reads, in lower case, as Spark's parser sees them.

    Names that the query defines itself with WITH don't count where they hold.
    """
    def seq(items) -> list:
        return [items.apply(i) for i in range(items.size())]

    def walk(node, defined: frozenset[str]) -> Iterator[str]:
        kind = node.getClass().getSimpleName()
        if kind == "UnresolvedRelation":
            name = ".".join(seq(node.multipartIdentifier())).lower()
            if name not in defined:
                yield name
            return
        if kind == "UnresolvedWith":
            for relation in seq(node.cteRelations()):  # each may read the ones before it, but not itself
                yield from walk(relation._2(), defined)
                defined |= {relation._1().lower()}
        for child in seq(node.children()) + seq(node.subqueries()):
            yield from walk(child, defined)

    return set(walk(spark._jsparkSession.sessionState().sqlParser().parsePlan(sql), frozenset()))


def report_needs(wh: Warehouse, specs: list[ReportSpec]) -> dict[str, list[str]]:
    """For each spec the others whose tables its query reads; none for a query that can't be parsed."""
    needs = {}
    for spec in specs:
        try:
            read = tables_read(wh.spark, spec.table_dml)
        except Exception:  # it fails when it runs, with a message of its own
            read = set()
        found = {other.spec_name for other in specs if other is not spec and
                 {other.table_name.lower(), f"{wh.database}.{other.table_name}".lower()} & read}
        needs[spec.spec_name] = sorted(found, key=str.encode)
    return needs


def find_cycles(needs: dict[str, list[str]]) -> list[list[str]]:
    """Groups of specs that all need one another, directly or through others."""
    def reached(name: str) -> set[str]:
        found, waiting = set(), list(needs[name])
        while waiting:
            other = waiting.pop()
            if other not in found:
                found.add(other)
                waiting += needs[other]
        return found

    reach = {name: reached(name) for name in needs}
    groups = {frozenset(o for o in reach[n] if n in reach[o]) for n in needs if n in reach[n]}
    return sorted(sorted(g, key=str.encode) for g in groups)


def dependent_reports(wh: Warehouse, specs: list[ReportSpec], ds: str | dt.date, export_root: str,
                      raise_on_failure: bool = True) -> DataFrame:
    """Run every spec for ``ds`` after all specs it needs.

    Returns ``spec_name``, ``needs`` and ``status``: 'ok' or 'failed' as in
    ``configured_reports``, 'cycle' for specs that need themselves through
    others, and 'blocked' for those that need one that isn't ok. Blocked and
    cyclic specs don't run. Raises ``ReportsBlocked`` in the end if any spec
    isn't ok, unless ``raise_on_failure`` is False.
    """
    needs = report_needs(wh, specs)
    cycles = find_cycles(needs)
    status = {name: "cycle" for cycle in cycles for name in cycle}
    waiting = sorted((s for s in specs if s.spec_name not in status), key=lambda s: s.spec_name.encode())
    while waiting:  # without cycles, at least one spec is ready each time
        for spec in [s for s in waiting if all(n in status for n in needs[s.spec_name])]:
            ready = all(status[n] == "ok" for n in needs[spec.spec_name])
            status[spec.spec_name] = run_report(wh, spec, as_date(ds), export_root).status if ready else "blocked"
        waiting = [s for s in waiting if s.spec_name not in status]
    if raise_on_failure and set(status.values()) - {"ok"}:
        raise ReportsBlocked(status, cycles)
    return wh.spark.createDataFrame([(s.spec_name, needs[s.spec_name], status[s.spec_name]) for s in specs],
                                    "spec_name string, needs array<string>, status string")
