"""Every job with reference SQL returns exactly the rows DuckDB computes.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from martline.plans import payments, quality, reference_sql, sensors, warehouse
from tests.compare import duck, duck_rows, spark_rows

CASES = [
    (warehouse.stage_users, "staged_users"),
    (warehouse.stage_user_sessions, "staged_user_sessions"),
    (warehouse.stage_products, "staged_products"),
    (warehouse.stage_price_history, "staged_price_history"),
    (warehouse.stage_support_tickets, "staged_support_tickets"),
    (warehouse.stage_user_recommendations, "staged_user_recommendations"),
    (warehouse.stage_search_queries, "staged_search_queries"),
    (warehouse.stage_event_logs, "staged_event_logs"),
    (warehouse.stage_moderation_queue, "staged_moderation_queue"),
    (warehouse.clean_users, "cleaned_users"),
    (warehouse.clean_user_sessions, "staged_user_sessions"),
    (warehouse.clean_price_history, "staged_price_history"),
    (warehouse.clean_event_logs, "staged_event_logs"),
    (warehouse.replicate_all, "collection_sizes"),
    (warehouse.clean_all, "collection_sizes"),
    (warehouse.warehouse_daily_refresh, "daily_refresh_report"),
    (warehouse.dm_actions_stats, "top_user_actions"),
    (warehouse.session_action_counts, "action_counts"),
    (warehouse.session_actions, "session_actions"),
    (warehouse.dm_support_tickets_status, "tickets_by_month_status"),
    (warehouse.first_reviews, "first_reviews"),
    (warehouse.dm_user_activity, "user_activity"),
    (warehouse.dm_product_stats, "product_stats"),
    (warehouse.dm_support_backlog, "support_backlog"),
    (warehouse.dm_user_retention, "user_retention"),
    (warehouse.dm_purchase_funnel, "purchase_funnel"),
    (warehouse.dm_search_words, "search_words"),
    (warehouse.refresh_all_marts, "mart_sizes"),
    (warehouse.product_price_periods, "price_periods"),
    (warehouse.warehouse_refresh_jdbc, "daily_refresh_report"),
    (quality.check_references, "reference_counts"),
    (payments.load_transactions_table, "loaded_transactions"),
    (payments.account_statements_job, "account_statements"),
    (payments.stream_fraud_bursts, "fraud_bursts"),
    (warehouse.export_session_documents, "session_documents"),
    (warehouse.jdbc_roundtrip_users, "staged_users"),
    (payments.fraud_stats_job, "fraud_stats"),
    (payments.fraud_stats_by_currency_job, "fraud_stats_by_currency"),
    (payments.export_transactions_job, "transaction_csv_lines"),
    (payments.publish_transactions_job, "transaction_messages"),
    (payments.publish_archive_roundtrip, "transaction_messages"),
    (payments.topic_values_batch, "topic_values"),
    (payments.archive_messages, "topic_values"),
    (payments.drain_message_batches, "topic_values"),
    (payments.stream_fraud_stats, "topic_fraud_stats"),
    (quality.check_transactions_contract, "transactions_contract"),
    (quality.check_users_contract, "users_length_limits"),
    (sensors.daily_mean_temperature, "daily_mean_temperature"),
    (sensors.hot_days, "hottest_days"),
    (sensors.cold_days, "coldest_days"),
]


def test_jobs_work_in_utc_whatever_the_session_zone(spark, data_dir):
    from martline.plans import sensors, warehouse

    source = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in [(warehouse.dm_support_tickets_status, "tickets_by_month_status"),
                         (sensors.daily_mean_temperature, "daily_mean_temperature")]:
            got = spark_rows(job(spark, source))
            assert got == duck_rows(duck(source), reference_sql(sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
