"""Physical-plan properties: column pruning, filter pushdown, partial limits
and no Python on the hot path."""

from remitflow.operators import messages
from remitflow.plans import pipeline, reports
from remitflow.plans.inputs import TransferInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregation_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.transfer_volume_by_type(spark, sf001))
    assert "ReadSchema: struct<type:string,amount:double>" in plan


def test_dedup_pushes_filter_and_limits_before_the_shuffle(spark, sf001):
    kept = messages.kept_deliveries(TransferInputs(spark, sf001).messages)
    plan = _plan(kept)
    assert "PushedFilters: [IsNotNull(attributes.id)]" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_body_is_parsed_once(spark, sf001):
    plan = _plan(pipeline.transfer_paths(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_scans_only_payload_and_dedup_keys(spark, sf001):
    plan = _plan(pipeline.transfer_paths(spark, sf001))
    assert "ordering_key" not in plan
