"""Tests for output folders, file formats and in-memory tables."""

from datetime import datetime
from math import nan
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyfit.sources.formats import FORMATS, export
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder, get_shared_dir
from tests.helpers import assert_same_rows, query


def test_default_folders_are_unique_and_under_shared_dir(spark):
    first = Folder.at(spark, None)
    second = Folder.at(spark, None)
    assert first.path != second.path and first.path.startswith(get_shared_dir(spark))


@pytest.mark.parametrize(
    "master", ["local[2]", "yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_uses_checkpoint_dir_or_falls_back_to_warehouse(master):
    session = Mock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    session.sparkContext.master, session.sparkContext.getCheckpointDir.return_value = (
        master,
        None,
    )
    assert get_shared_dir(session) == "hdfs:///warehouse/tallyfit-scratch"
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(session) == "hdfs:///shared"


def test_write_overwrites_only_named_output_and_resume_preserves_it(
    spark, out, configure
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    out.write_all(first=spark.range(1), second=spark.range(2))
    notes = Path(out.path, "notes.txt")
    notes.write_text("mine")
    assert out.write("first", spark.range(3)).count() == 3
    assert (
        Folder(spark, out.path, resume=True).write("first", spark.range(4)).count() == 3
    )
    assert out.read("second").count() == 2 and notes.read_text() == "mine"
    assert sorted(out.finished("*")) == ["first", "second"]


@pytest.mark.parametrize(
    "own_file",
    ["delivery", "delivery/june.csv", "delivery/k=5.txt", "delivery/part-1.csv"],
)
def test_does_not_overwrite_non_spark_files(spark, out, own_file):
    path = Path(out.path, own_file)
    path.parent.mkdir(parents=True)
    path.write_text("mine")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        out.write("delivery", spark.range(1))
    assert path.read_text() == "mine"


@pytest.mark.parametrize("own_file", ["notes.txt", "k=0/notes.txt", "drafts/_SUCCESS"])
def test_does_not_overwrite_existing_output_containing_non_spark_files(
    spark, out, own_file
):
    df = spark.range(2).selectExpr("id", "id AS k")
    for _ in range(2):
        out.write("delivery", df, partition_by="k")
    path = Path(out.path, "delivery", own_file)
    path.parent.mkdir(exist_ok=True)
    path.write_text("mine")
    with pytest.raises(FileExistsError, match=own_file):
        out.write("delivery", df, partition_by="k")
    assert path.read_text() == "mine" and out.finished("delivery")


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, out, file_format):
    rows = [
        (2**63 - 1, nan, "", datetime(2024, 3, 10, 2, 30, 0, 1)),
        (0, 0.1 + 0.2, ' "a"\n\U0001f600', datetime(2011, 12, 30)),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "id bigint, x double, text string, time timestamp_ntz"
    )
    assert_same_rows(export(df, out, file_format), rows, rel=0, absolute=0)


def test_local_table_registers_named_view(spark, data_dir):
    geyser_data = query(data_dir, "FROM geyser_log")
    local_table(
        spark, geyser_data, "eruptions double, waiting double", view="geyser_sheet"
    )
    assert_same_rows(spark.sql("SELECT * FROM geyser_sheet"), geyser_data)


def test_local_table_casts_to_schema_and_converts_nan_to_null(spark):
    df = local_table(spark, [(1, 2.0), (nan, None)], "x double, n int")
    assert df.dtypes == [("x", "double"), ("n", "int")]
    assert_same_rows(df, [(1.0, 2), (None, None)])
