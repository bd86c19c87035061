"""Small stored results are gathered after they are computed, not by computing them in a single task."""

import pytest

from accessweave.streaming import jobs as S


@pytest.mark.parametrize("job", [S.stream_decision_counts_hourly, S.stream_refresh_type_policies])
def test_results_are_computed_by_all_tasks(spark, small_tables, monkeypatch, job):
    write, plans = S.VersionedTable.write, []

    def watched(table, df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0])
        return write(table, df, batch_id)

    monkeypatch.setattr(S.VersionedTable, "write", watched)
    job(spark, small_tables)
    assert plans and all(plan.startswith("Repartition 1, true") for plan in plans)
