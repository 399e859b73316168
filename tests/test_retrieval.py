"""Retrieval over collection files, with scores worked out by hand. The collection is made up for the test."""

from __future__ import annotations

import json
import math

from compare import dataset
from docpairs.plans import vector_jobs

FILLER = " ".join(["alpha", "beta", "gamma", "delta", "epsilon"] * 12)


def _lines(path, rows):
    path.write_text("".join(json.dumps(r) + "\n" for r in rows), encoding="utf-8")


def test_only_the_best_rows_of_a_task_are_shuffled(spark):
    ranked = vector_jobs.retrieval_top_k(spark, dataset("sf0.001"))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    plan = plan[: plan.index("Initial Plan")] if "Initial Plan" in plan else plan
    steps = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "WindowGroupLimit" in line]
    assert "Final" in steps[0] and "hashpartitioning(query_id" in steps[1] and "Partial" in steps[2]
    assert "hashpartitioning(doc_id" in steps[3] and not any("query_id" in s and "Exchange" in s for s in steps[3:])
