"""Physical plans: the nodes the operators rely on, and no Python UDFs."""

from __future__ import annotations

import pytest
from martline.operators.fraud import fraud_stats
from martline.operators.temperature import coldest_days, daily_mean, hottest_days
from martline.plans import payments, sensors, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def staged_sessions(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    return warehouse.read_collection(spark, src, "UserSessions").transform(warehouse.STAGE_RECIPES["UserSessions"])


def test_top_k_days_without_full_sort(spark, data_dir):
    daily = sensors.daily_mean_temperature(spark, f"{data_dir}/sf0.001")
    for df in (hottest_days(daily), coldest_days(daily)):
        assert "TakeOrderedAndProject" in plan(df)


def test_fraud_filter_and_columns_reach_the_scan(spark, data_dir):
    df = fraud_stats(payments.read_transactions(spark, f"{data_dir}/sf0.001"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,true)]" in p
    assert "ReadSchema: struct<user_id:bigint,amount:bigint,is_fraud:boolean>" in p
    assert "partial_count" in p


def test_staging_is_one_projection_without_shuffle(spark, data_dir):
    for table in warehouse.TABLES:
        df = warehouse.read_collection(spark, f"{data_dir}/sf0.001", table).transform(warehouse.STAGE_RECIPES[table])
        p = plan(df)
        assert "Exchange" not in p and not any(n in p for n in PYTHON_NODES), table


def test_daily_mean_is_partially_aggregated(spark, data_dir):
    readings = sensors.read_readings(spark, f"{data_dir}/sf0.001")
    p = plan(daily_mean(readings))
    assert "partial_avg" in p and "ReadSchema: struct<noted_date:timestamp,temp:int>" in p


def test_message_json_is_parsed_once(spark):
    from martline.operators.fraud import filter_flagged
    from martline.streaming.messages import decode_transactions

    values = spark.createDataFrame([('{"transaction_id":1,"is_fraud":true}',)], "value string")
    p = plan(filter_flagged(decode_transactions(values), "is_fraud").where("user_id is null"))
    assert p.count("from_json(") == 1


def test_records_are_parsed_once(spark):
    from martline.operators.flatten import flatten_records
    from martline.plans.records import PET_RECORD

    docs = spark.createDataFrame([('{"name":"A"}',)], "doc string")
    assert plan(flatten_records(docs, "doc", PET_RECORD)).count("from_json(") == 1
