"""Plan checks: normalization stays inside each record's row."""

from flatstream.operators import normalize as nz
from flatstream.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalization_needs_no_shuffle_join_or_python(spark, sf001):
    records = tables.topic_records(spark, sf001, topics=["store.orders"]).select(
        "topic", "kafka_partition", "kafka_offset", "msg_value")
    plan = _plan(nz.normalize_leaves(records))
    for node in ("Exchange", "Join", "EvalPython", "ArrowEvalPython", "BatchEvalPython"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns_and_pushes_the_topic_filter(spark, sf001):
    records = tables.topic_records(spark, sf001, topics=["store.orders"]).select(
        "topic", "kafka_partition", "kafka_offset", "msg_value")
    plan = _plan(nz.normalize_leaves(records))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "store.orders" in pushed
    assert "record_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]
