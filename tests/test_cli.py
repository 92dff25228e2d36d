"""The command line lists every job and runs one."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_the_jobs():
    out = subprocess.run([sys.executable, "-m", "tickfeatures", "list"], capture_output=True, text=True, check=True, cwd=ROOT)
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"decode_ticks", "price_5_min", "feature_stream_job", "online_lookup", "watermark_sizing",
            "late_tick_alerts"} <= names
    # helpers that need more than (spark, base_dir) are not offered as jobs
    assert "feed_horizon" not in names


def test_run_writes_the_result(tmp_path, data_dir):
    import duckdb

    out = tmp_path / "out"
    subprocess.run(
        [sys.executable, "-m", "tickfeatures", "run", "reject_counts", f"{data_dir}/sf0.001", str(out),
         "--master", "local[2]", "--checkpoint-dir", str(tmp_path / "cp")],
        capture_output=True, text=True, check=True, cwd=ROOT,
    )
    rows = duckdb.sql(f"SELECT sum(frames) FROM '{out}/*.parquet'").fetchall()
    assert rows[0][0] > 0
