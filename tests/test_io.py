"""File sources and sinks: CSV round trips, input folders, run folders."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest

from themescope.schema import COMMENT_SCHEMA

# Made-up comment texts with every awkward shape a CSV cell can have.
TRICKY = [
    ("K-1", 'She said "thanks", twice'),
    ("K-2", "line one\nline two\r\nline three"),
    ("K-3", "\ttabbed\t"),
    ("K-4", "  spaced  "),
    ("K-5", "NA"),
    ("K-6", "null"),
    ("K-7", "emoji 😀 and ©"),
    ("K-8", "a,b,c"),
    ("K-9", None),
]


def test_catalog_tables_read_registered_views(spark):
    from themescope.sources.tables import catalog_tables

    spark.createDataFrame(TRICKY[:2], COMMENT_SCHEMA).createOrReplaceTempView("cc_view")
    spark.createDataFrame([("K-1", 3)], "comment_unique_key string, up_id long").createOrReplaceTempView("cf_view")
    c, f = catalog_tables(spark, "cc_view", "cf_view")
    assert c.count() == 2 and f.count() == 1


def test_theme_registry_from_json_keeps_model_order(spark, tmp_path):
    from themescope.sources.config import load_themes_json

    # Made-up model locations for the test.
    (tmp_path / "models.json").write_text(
        '{"Zeta": {"bucket": "b", "key": "z/model.tar.gz"}, "Alpha": {"bucket": "b", "key": "a/model.tar.gz"}}'
    )
    (tmp_path / "thresholds.json").write_text('{"Alpha": 0.8, "Unused": 0.3}')
    rows = load_themes_json(spark, str(tmp_path / "models.json"), str(tmp_path / "thresholds.json")).orderBy("theme_ord").collect()
    assert [(r.theme, r.theme_ord, r.threshold) for r in rows] == [("Zeta", 0, 0.5), ("Alpha", 1, 0.8)]
    assert rows[0].model_uri == "s3://b/z/model.tar.gz"


def test_exclusion_file_and_missing_file(spark, tmp_path):
    from themescope.sources.config import load_exclusions_file

    path = tmp_path / "exclude.txt"
    path.write_text("Thank You \nthank you\n\n   \n\"nothing\"\n,")
    got = sorted(r.phrase for r in load_exclusions_file(spark, str(path)).collect())
    assert got == ['"nothing"', ",", "thank you"]
    assert load_exclusions_file(spark, str(tmp_path / "absent.txt")).count() == 0
