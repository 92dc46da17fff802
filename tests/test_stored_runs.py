"""Span files of several runs, written by the tests, gathered into one table."""

import pyarrow as pa
import pyarrow.parquet as pq

from themescope.sources.stored_runs import STORED_SPANS, consolidate_runs

HEADER = "theme_text,span_id,comment_unique_key,relevant,score,pattern_check_date,_row_idx,run_id"


def _write(folder, name, *lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", newline="")


def test_files_of_every_kind_make_one_table(spark, tmp_path):
    root, out = tmp_path / "scored", str(tmp_path / "all runs")
    _write(root / "run_id=001", "a.csv", HEADER, '" a ""b""\r\nc ",1,0007,1.0,0.5,2024-01-01,0,other', ",2,NA,0,1,2024-01-01,1,other")
    _write(root / "run_id=001" / "shard=1", "b.csv", "span_id,recommend,theme_text", "3,,NA", "4,yes,12")
    _write(root / "run_id=001", "none.csv")
    _write(root / "run_id=001" / "_temporary", "half.csv", "span_id", "99")
    pq.write_table(pa.table({}), root / "run_id=001" / "none.parquet")
    (root / "run_id=2%3A5 +").mkdir()
    pq.write_table(pa.table({"score": pa.array([0.25], pa.float32()), "span_id": pa.array([5], pa.int32())}), root / "run_id=2%3A5 +" / "c.parquet")
    pq.write_table(pa.table({"score": [0.5], "span_id": [6], "theme_text": [""]}), root / "run_id=2%3A5 +" / "d.parquet")

    def rows():
        table = consolidate_runs(spark, str(root), out)
        assert table.columns == STORED_SPANS.names
        found = table.select("span_id", "run_id", "comment_unique_key", "theme_text", "score", "relevant", "recommend")
        return sorted(map(tuple, found.collect()))

    first = [
        (1, "001", "0007", ' a "b"\r\nc ', 0.5, 1, None),
        (2, "001", "NA", "", 1.0, 0, None),
        (3, "001", None, "NA", None, None, None),
        (4, "001", None, "12", None, None, "yes"),
    ]
    second = [(5, "2:5 +", None, None, 0.25, None, None), (6, "2:5 +", None, "", 0.5, None, None)]
    assert rows() == first + second
    assert rows() == first + second

    # A later call that finds one run only, changed, leaves the other as it is.
    root = tmp_path / "later" / "scored"
    _write(root / "run_id=001", "a.csv", "span_id,theme_text", "7,x")
    assert rows() == [*second, (7, "001", None, "x", None, None, None)]
    root = tmp_path / "last" / "scored"
    _write(root / "run_id=001", "a.csv", "span_id,theme_text")
    assert rows() == second


def test_no_runs(spark, tmp_path):
    assert consolidate_runs(spark, str(tmp_path / "missing"), str(tmp_path / "out")).count() == 0
