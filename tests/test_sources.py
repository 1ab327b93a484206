"""Tests for readers and writers. All inputs are synthetic, and many are intentionally malformed."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from rankcast.plans.mood.panel import build_daily_panel, read_person_files
from rankcast.sources.csv_lines import parse_lines, read_csv
from rankcast.sources.tables import IMPRESSION_COLUMNS, read_impressions
from tests.helpers import assert_same_rows, read_table, settings, to_pandas

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def parse_to_dict(spark, lines, layout):
    rows = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "raw_line string"), layout
    ).collect()
    return {row.raw_line: row for row in rows}


def make_impression_line(**overrides):
    fields = {
        **dict.fromkeys(IMPRESSION_COLUMNS, "1"),
        "date_time": "2024-03-10 02:30:00",
        **overrides,
    }
    return ",".join(["0", *fields.values()])


def test_read_person_files_uses_per_file_headers(spark, tmp_path):
    file_contents = {
        "out_a b+c.1.csv": ",time,mood,other\n0,2022-01-01,7,1\n1,2022-01-02,high,\n2,2022-02-30,1,\n3,2022-0",
        "out_é.csv": "sms,time,mood\r\n1,2022-01-01,\r\n1,2022-01-01,\r\n",
        "out_header only.csv": ",time,mood",
        "out_old.csv.bak": ",time,mood\n0,2022-01-01,1\n",
    }
    (tmp_path / "person_files").mkdir()
    for filename, content in file_contents.items():
        (tmp_path / "person_files" / filename).write_bytes(content.encode())
    result = read_person_files(spark, str(tmp_path), "folder")
    result = result.selectExpr("person_id", "day(log_date)", "mood", "sms").collect()
    expected = [
        ("a b+c.1", 1, 7.0, None),
        ("a b+c.1", 2, None, None),
        ("é", 1, None, 1.0),
        ("é", 1, None, 1.0),
    ]
    assert sorted(map(tuple, result)) == expected


def test_panel_round_trips_through_per_person_files(spark, awkward, outputs):
    panel_df = build_daily_panel(spark, awkward, outputs.folder)
    assert (
        len(list(Path(outputs.path("per_person")).glob("*/*.csv")))
        == panel_df.select("person_id").distinct().count()
    )
    assert_same_rows(
        read_person_files(spark, outputs.folder, "panel").toArrow(), panel_df.toArrow()
    )


def test_impressions_round_trip_through_csv(spark, awkward, outputs):
    impressions_df = read_impressions(spark, awkward)
    outputs.csv(
        "train_impressions.csv",
        impressions_df.withColumnRenamed("display_position", "position"),
    )
    assert_same_rows(
        read_impressions(spark, outputs.folder).toArrow(), impressions_df.toArrow()
    )


def test_builds_daily_panel_from_raw_sensor_csv(spark, tmp_path):
    lines = [
        '"","id","time","variable","value"',
        '"1","NA",2025-03-09 02:30:00.250,"mood",7',
        '"2","NA",2025-03-09 09:00:00,"mood",NA',
    ]
    (tmp_path / "sensor_log.csv").write_text("\n".join(lines))
    (row,) = build_daily_panel(spark, str(tmp_path)).collect()
    assert (row.person_id, row.log_date, row.mood) == ("NA", dt.date(2025, 3, 9), 7.0)


def test_read_csv_drops_index_columns_and_infers_schema(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",Unnamed: 0,name,value\n0,0,a,1.5\n1,1,b,NaN\n"
    )
    assert list(
        map(tuple, read_csv(spark, str(tmp_path / "export.csv")).collect())
    ) == [("a", 1.5), ("b", None)]


def test_outputs_are_never_overwritten(spark, outputs):
    outputs.table("rows", spark.range(3), {"total": "sum(id)"})
    with pytest.raises(AnalysisException):
        outputs.table("rows", spark.range(5))
    with pytest.raises(FileExistsError):
        outputs.report("rows", {})
    assert outputs.read("rows").count() == 3 and outputs.read_report("rows") == {
        "total": 3
    }
