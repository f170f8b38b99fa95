"""Result tables are written side by side."""

import threading

from ledgerlens.sources import tables


def test_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    meeting, write = threading.Barrier(2), tables.write_table

    def write_together(df, path, fmt="parquet"):
        meeting.wait(timeout=20)
        return write(df, path, fmt)

    monkeypatch.setattr(tables, "write_table", write_together)
    paths = tables.write_tables({"a": spark.range(3), "b": spark.range(5)}, str(tmp_path))
    assert list(paths) == ["a", "b"]
    assert [spark.read.parquet(p).count() for p in paths.values()] == [3, 5]
