"""Plan checks: native jobs keep Python out of their plans and gather into a
single partition nothing but the per-range counts of a global ranking."""

import pytest

from sparktext.plans import chat_usage, corpus, monitoring
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [corpus.token_frequencies, corpus.review_vocab_coverage, monitoring.traffic_summary,
                                 monitoring.slo_compliance, monitoring.drift_psi, chat_usage.llm_cost_rollup],
                         ids=lambda j: j.__name__)
def test_native_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-range count table of a global ranking (one row per range) may be gathered.
            assert "HashAggregate(keys=[_range" in lines[i + 1], plan
