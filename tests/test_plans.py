"""The physical plan of the selection has the shape that scales."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from termlens.plans import reviews


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_selection_plan(spark, sf001):
    plan = plan_text(reviews.select_terms(spark, sf001))
    # the top-N is limited per task before the category shuffle
    assert plan.count("WindowGroupLimit") >= 2
    # the category counts are broadcast, never shuffled against the pairs
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # no Python evaluation anywhere
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # only the two needed columns are read, with the filters pushed to the scan
    assert "ReadSchema: struct<reviewText:string,category:string>" in plan
    assert "PushedFilters: [IsNotNull(category), Not(EqualTo(category,))" in plan


def test_report_does_not_tokenize_twice(spark, sf001):
    plan = plan_text(reviews.report_lines(spark, sf001))
    # one Generate node: its tree line and its detail section
    assert plan.count("Generate") == 2
