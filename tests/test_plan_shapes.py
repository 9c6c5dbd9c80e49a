"""Physical plan checks: shuffles, joins, pushdown and no Python on the default paths."""

import re

from lockstep.functions.columns import utc
from lockstep.operators import sync
from lockstep.plans import claims, customers
from lockstep.plans.common import load


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_soft_sync_uses_one_join_and_no_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    frame = sync.soft_sync_frame(load(spark, d, "customer_source"), load(spark, d, "customer_target"),
                                 "customer_id", utc(2024, 7, 1, 2))
    text = plan_text(frame)
    assert len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text)) == 1
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_hard_sync_plan_has_one_join(spark, data_root):
    d = f"{data_root}/sf0.001"
    frame = sync.hard_sync_frame(load(spark, d, "customer_source"), load(spark, d, "stage_customer"),
                                 "customer_id", utc(2024, 7, 1, 2))
    text = plan_text(frame)
    assert len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text)) == 1
    assert "Python" not in text


def test_filters_and_projections_reach_the_scan(spark, data_root):
    d = f"{data_root}/sf0.001"
    text = plan_text(customers.changed_since(spark, d))
    assert "PushedFilters: [IsNotNull(updated_time), GreaterThanOrEqual(updated_time" in text
    latest = claims._latest(claims.claims(spark, d)).select("claim_id", "class_code")
    scan = plan_text(latest)
    assert "EqualTo(load_id" in scan and "ReadSchema: struct<claim_id:bigint,load_id:int,class_code:string>" in scan


def test_generators_need_no_python_worker(spark, data_root):
    text = plan_text(customers.generate_customers(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text
