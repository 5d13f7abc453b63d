"""Shared-folder resolution and session defaults."""

from __future__ import annotations

import subprocess
import sys

from martline.session import DEFAULT_CONF, run_folder, shared_root, utc_job


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/") + "/martline/x-")


def test_utc_job_sets_the_zone_before_running(spark):
    seen = []

    @utc_job
    def job(session, value):
        seen.append(session.conf.get("spark.sql.session.timeZone"))
        return value * 2

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert job(spark, 21) == 42 and seen == ["UTC"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_defaults_keep_adaptive_execution_and_a_disk_state_store():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_working_tables_go_when_the_process_ends(tmp_path):
    code = f"""
from martline.session import build_session, run_folder
spark = build_session("w", master="local[1]", conf={{"spark.checkpoint.dir": "{tmp_path}"}})
path = run_folder(spark, "x")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3
print("done")
"""
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert "done" in found.stdout, found.stderr[-2000:]
    assert [p for p in tmp_path.rglob("*") if p.is_file()] == []
