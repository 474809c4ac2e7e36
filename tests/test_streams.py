"""Streaming jobs: same result as the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from churnwise.plans import drift as D
from churnwise.plans.drift import drift_baseline
from churnwise.streaming.drift_monitor import covering_tables, merged_tables, run_drift_monitor, store_counts
from churnwise.streaming.log_ingest import ingest_user_logs

from tests.conftest import folder


def split_copy(src_dir: str, name: str, dst_dir: str, parts: int) -> str:
    """Copy table ``name`` into ``dst_dir/name.parquet/`` as ``parts`` files (a folder table)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    out = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_log_ingest_is_exact_across_restarts(spark, data_root, tmp_path):
    src = folder(data_root, "odd")
    staged = str(tmp_path / "in")
    os.makedirs(staged)
    table = str(tmp_path / "logs")
    ckpt = str(tmp_path / "ckpt")
    folder_table = split_copy(src, "user_logs", str(tmp_path / "all"), 4)
    files = sorted(os.listdir(folder_table))
    os.makedirs(os.path.join(staged, "user_logs.parquet"))
    for f in files[:2]:
        shutil.copy(os.path.join(folder_table, f), os.path.join(staged, "user_logs.parquet", f))
    ingest_user_logs(spark, staged, table, ckpt)
    for f in files[2:]:
        shutil.copy(os.path.join(folder_table, f), os.path.join(staged, "user_logs.parquet", f))
    ingest_user_logs(spark, staged, table, ckpt)
    out = ingest_user_logs(spark, staged, table, ckpt)
    expected = spark.read.parquet(os.path.join(src, "user_logs.parquet"))
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_drift_monitor_equals_report(spark, data_root, tmp_path):
    src = folder(data_root, "sf0.01")
    staged = str(tmp_path / "data")
    split_copy(src, "traffic_log", staged, 5)
    got = run_drift_monitor(spark, staged, drift_baseline(spark, src), str(tmp_path / "monitor"), max_files_per_trigger=1)
    expected = D.drift_report(spark, src)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert len(os.listdir(tmp_path / "monitor" / "verdicts")) >= 5


def test_stored_counts_are_read_by_few_tables():
    for n in range(1, 300):
        size = {m: m - (m & (m - 1)) for m in range(1, n + 1)}
        spans = [range(m - size[m] + 1, m + 1) for m in covering_tables(n)]
        assert sorted(b for span in spans for b in span) == list(range(1, n + 1))
        own = sorted(b for m in merged_tables(n) for b in range(m - size[m] + 1, m + 1))
        assert own + [n] == list(range(n - size[n] + 1, n + 1))
        assert len(covering_tables(n)) <= n.bit_length() and len(merged_tables(n)) < n.bit_length()


def test_replayed_batches_do_not_count_twice(spark, tmp_path):
    out, schema = str(tmp_path / "counts"), "column_name string, num double, cat string, c long"
    for n in range(1, 9):
        batch = spark.createDataFrame([("bd", float(n % 3), str(n % 3), n)], schema)
        for _ in range(1 + (n in (3, 4, 8))):
            total = store_counts(spark, batch, n, out)
        want = {str(k): sum(m for m in range(1, n + 1) if m % 3 == k) for k in range(3)}
        assert {r["cat"]: r["c"] for r in total.collect()} == {k: c for k, c in want.items() if c}
