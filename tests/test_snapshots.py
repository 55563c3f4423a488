"""Snapshots of the cell store: exact table names, and merges that leave other partitions alone."""

from pathlib import Path

from flatstream.operators import cells as ce
from flatstream.plans import cell_jobs

PUTS = "put_seq long, table_name string, row_key string, family string, qualifier string, cell_value string, cell_version long"


def test_merge_rewrites_only_the_bucket_of_the_new_puts(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    puts = [(i, "007", f"r{i:03}", "d", "q", f"v{i}", 1) for i in range(100)]
    cell_jobs.write_snapshot(ce.current_cells(spark.createDataFrame(puts, PUTS), keep_seq=True), path, buckets=8)
    before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    assert len(before) == len({f.parent for f in before}) == 8

    new = spark.createDataFrame([(100, "007", "r005", "d", "q", "new", 2)], PUTS)
    cell_jobs.merge_snapshot(spark, new, path, buckets=8)
    after = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    assert len(before.items() - after.items()) == len(after.items() - before.items()) == 1

    got = {(r.table_name, r.row_key): r.cell_value for r in cell_jobs.read_snapshot(spark, path).collect()}
    assert got == {("007", f"r{i:03}"): "new" if i == 5 else f"v{i}" for i in range(100)}
