"""Physical plans of the main jobs have the shape wanted at scale.

No row-at-a-time Python functions, no Cartesian products, nested-loop joins
only against a broadcast single row, no exchange into a single partition
(an unpartitioned window or a global sort), and scans that read only the
columns a job uses.
"""

from __future__ import annotations

import pytest

from fundlens import catalog
from fundlens.operators.layout import split_records
from fundlens.sources.disclosures import scan_lines
from fundlens.sources.tables import Tables

FORBIDDEN = ["BatchEvalPython", "CartesianProduct"]

# Nodes that pass one child's rows through unchanged in number.
PASS_THROUGH = {
    "BroadcastExchangeExec", "BroadcastQueryStageExec", "ShuffleExchangeExec",
    "ShuffleQueryStageExec", "AQEShuffleReadExec", "ProjectExec", "FilterExec",
    "WholeStageCodegenExec", "InputAdapter", "ColumnarToRowExec",
}
AGGREGATES = {"HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec"}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _name(node) -> str:
    return node.getClass().getSimpleName()


def _children(node):
    name = _name(node)
    if name == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if name in ("ShuffleQueryStageExec", "BroadcastQueryStageExec"):
        return [node.plan()]
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


def _single_row(node) -> bool:
    """True when ``node`` yields one row: an aggregate with no grouping,
    reached through operators that keep the row count."""
    while True:
        name = _name(node)
        if name in AGGREGATES:
            return node.groupingExpressions().isEmpty()
        kids = _children(node)
        if name not in PASS_THROUGH or len(kids) != 1:
            return False
        node = kids[0]


def _single_row_shapes_only(df) -> list[str]:
    """Nested-loop joins and single-partition exchanges that do not carry
    a single row (per partition, for an exchange)."""
    df.write.format("noop").mode("overwrite").save()
    bad = []
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        name = _name(node)
        if name == "BroadcastNestedLoopJoinExec":
            side = node.buildSide().toString()
            build = node.right() if "Right" in side else node.left()
            if not _single_row(build):
                bad.append(name)
        elif name == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString():
            if not _single_row(node.child()):
                bad.append("SinglePartition exchange")
    return bad


@pytest.mark.parametrize("job", [
    "disclosure_ingest", "consensus_report", "holdings_matrix", "keep_last_position",
    "security_totals", "name_holdings_matrix", "match_fuzzy", "fund_overlap",
    "fund_concentration", "bar_dedup", "log_returns", "extract_quotes",
])
def test_no_forbidden_operators(spark, small_dir, job):
    df = getattr(catalog, job)(spark, small_dir)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{job}: {op}"
    # A nested-loop join is only ever the broadcast of one row, and only a
    # partial aggregate with no grouping (one row per partition) ever moves
    # into a single partition.
    assert _single_row_shapes_only(df) == [], job


def test_file_read_plan(spark, small_dir):
    t = Tables(spark, small_dir)
    df = split_records(scan_lines(t.fund_manifest, t.disclosure_lines))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan
    # Line dedup is a hash aggregate, not a sort aggregate over the text.
    assert "SortAggregate" not in plan
    # The manifest scan reads only the columns the job uses.
    manifest_scans = [line for line in plan.splitlines() if "fund_manifest" in line]
    assert manifest_scans and all("amc" not in line and "category" not in line for line in manifest_scans)


def test_listing_scan_is_pruned(spark, small_dir):
    plan = _plan(catalog.consensus_report(spark, small_dir))
    listing = [line for line in plan.splitlines() if "listed_securities" in line]
    assert listing
    assert all("isin" not in line and "listed_on" not in line for line in listing)


def test_symbol_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    df = catalog.bar_dedup(spark, small_dir).where(F.col("symbol") == "X")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,X)]" in plan
