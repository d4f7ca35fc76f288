"""Output folders: the configured checkpoint folder, or a local fallback."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_configured_folder_is_used(spark):
    from feedwright.workspace import run_dir, shared_dir, unique_name

    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(base) and b.startswith(base) and a != b
    assert unique_name("x-y") != unique_name("x-y") and unique_name("x-y").startswith("x_y_")


def test_local_session_without_setting_falls_back(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        from feedwright.workspace import shared_dir
        d = shared_dir(spark)
        assert spark.sparkContext.getCheckpointDir() is not None
        assert spark.range(3).checkpoint(eager=True).count() == 3
        print("OK", d)
        """
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "OK" in out.stdout, out.stderr[-2000:]
