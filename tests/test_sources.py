"""Tests for lossless round trips through every source and sink."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from stayfill.sources.capture_files import read_capture_folder, write_capture_folder
from stayfill.sources.csv_files import read_csv, read_export, write_report
from stayfill.sources.folders import Folder
from stayfill.sources.merged_table import MAX_PARTS, MergedTable
from tests.support import to_multiset, day, moment, collect_sorted_tuples


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        ' "a" ',
        "a\\",
        '\\"',
        "#a",
        "null",
        "\\N",
        "é星🌴",
        "\t",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "\0", "x" * 100_000]
    rows = [
        (text, moment(0, 1e-6 / 3600), date(1, 1, 1), -(2**63), None, 0.1, text)
        for text in texts
    ]
    schema = "first STRING, time TIMESTAMP_NTZ, day DATE, id BIGINT, flag BOOLEAN, share DOUBLE, last STRING"
    df = spark.createDataFrame(
        [*rows, (None,) * 7, ("a", None, None, None, False, None, None)], schema
    )

    write_report(df, str(output))

    assert to_multiset(read_csv(spark, str(output), schema)) == to_multiset(df)


def test_write_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_external_csv_in_lenient_and_strict_modes(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes('﻿id,flag,name\r\n1,True,"a\r\nb"\r\nseven,0,c\r\n'.encode())
    schema = "id BIGINT, flag BOOLEAN, name STRING"

    assert collect_sorted_tuples(
        read_csv(spark, str(path), schema, lenient=True).drop("name")
    ) == [(1, True), (None, False)]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), schema).collect()
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(path), "name STRING, flag BOOLEAN, id STRING").collect()


def test_invalid_boolean_raises_and_nan_parses_as_null(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("id,flag\n1,NaN\n2,flase\n")
    df = read_csv(spark, str(path), "id BIGINT, flag BOOLEAN")

    assert collect_sorted_tuples(df.filter("id = 1")) == [(1, None)]
    with pytest.raises(SparkRuntimeException, match="Not a flag: flase"):
        df.collect()


def test_read_export_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('Note,,Vendor No.,Note,id\n"a,\nb",x,9,y,1\n,,3,,1\n,,4,,seven\n')
    schema = "line BIGINT, id BIGINT, number STRING"
    headers = {"number": "Vendor No."}

    df = read_export(spark, str(path), schema, headers, position="line")

    assert [row[1:] for row in df.sort("line").collect()] == [
        (1, "9"),
        (1, "3"),
        (None, "4"),
    ]
    with pytest.raises(ValueError, match="lacks the columns line, number"):
        read_export(spark, str(path), schema)


def test_capture_folder_round_trip(spark, awkward, output):
    edge_case_names = ["", "..", "%/%", "星" * 80, "_" * 600, "x.gz", "a=b._COPYING_"]
    captures_df = awkward.table("captures").union(
        spark.createDataFrame([(name, "{}") for name in edge_case_names])
    )
    write_capture_folder(captures_df, f"{output}/with space")

    assert captures_df.filter("json_text = ''").count() > 0
    assert to_multiset(
        read_capture_folder(spark, f"{output}/with space", pattern="*")
    ) == to_multiset(captures_df)
    assert [entry.name for entry in output.iterdir()] == ["with space"]


def test_capture_folder_is_read_recursively(spark, tmp_path):
    (tmp_path / "march").mkdir()
    files = {
        ".y.json": b"1",
        "_x.json": b"2",
        "a.json": b"{}",
        "c%20d.json": b"3",
        "march/a.json": b"",
        "é.json": b"\xff",
    }
    for name, content in {**files, "notes.txt": b""}.items():
        (tmp_path / name).write_bytes(content)

    captures_df = read_capture_folder(spark, str(tmp_path))

    assert collect_sorted_tuples(captures_df) == [
        (name, content.decode(errors="replace")) for name, content in files.items()
    ]
    with pytest.raises(FileNotFoundError):
        read_capture_folder(spark, f"{tmp_path}/april")


def test_folder_does_not_overwrite_existing_text_file(spark, output):
    folder = Folder(spark, str(output))
    folder.create_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    with pytest.raises(PermissionError):
        folder.remove_own()
    assert (folder.names(), folder.read_text("note")) == (["note"], "first é")


class TestMergedTable:
    SCHEMA = "day DATE, amount BIGINT"

    @pytest.fixture
    def table(self, spark, output):
        return MergedTable(spark, str(output), self.SCHEMA, ["day"])

    @pytest.fixture
    def batch(self, spark):
        return lambda *offsets: spark.createDataFrame(
            [(day(offset), 1) for offset in offsets], self.SCHEMA
        )

    @staticmethod
    def add_up(existing_df, batch_df):
        return (
            existing_df.unionByName(batch_df)
            .groupBy("day")
            .agg(F.sum("amount").alias("amount"))
        )

    def test_only_changed_rows_are_written(self, spark, table, batch, output):
        unchanged_rows = [(day(offset), 1) for offset in range(-5000, 1)]
        assert table.read().isEmpty()
        table.merge(batch(*range(-5000, 2)), self.add_up)
        snapshot_df = table.read()
        table.merge(batch(1, 2), self.add_up)

        assert collect_sorted_tuples(table.read()) == [
            *unchanged_rows,
            (day(1), 2),
            (day(2), 1),
        ]
        assert collect_sorted_tuples(snapshot_df) == [*unchanged_rows, (day(1), 1)]
        assert [
            spark.read.parquet(str(part)).count()
            for part in sorted(output.glob("data/*"))
        ] == [5002, 2]

    def test_compacts_small_parts_and_expires_only_own_parts(
        self, spark, table, batch, output, monkeypatch
    ):
        previous_writer = MergedTable(spark, str(output), self.SCHEMA, ["day"])
        previous_writer.merge(batch(*range(-20_000, 0)), self.add_up)
        previous_writer.merge(
            batch(-1), lambda existing_df, deletes_df: existing_df.limit(0)
        )
        preexisting_parts = sorted(output.glob("data/*"))
        monkeypatch.delattr(Folder, "names")

        for _ in range(MAX_PARTS):
            table.merge(batch(0), self.add_up)
        table.expire(kept_versions=2)

        assert collect_sorted_tuples(table.read().filter(col("day") >= day(-2))) == [
            (day(-2), 1),
            (day(0), MAX_PARTS),
        ]
        assert sorted(output.glob("data/*"))[:-2] == preexisting_parts
        assert any(
            preexisting_parts[0].name in file for file in table.read().inputFiles()
        )

    def test_merge_is_idempotent_per_batch_id(self, table, batch):
        for batch_id, batch_df in [
            (0, batch(0)),
            (0, batch(0)),
            (1, batch()),
            (2, batch(0)),
            (1, batch(0)),
        ]:
            table.merge(batch_df, self.add_up, batch_id)
        assert (collect_sorted_tuples(table.read()), table.last_batch()) == (
            [(day(0), 2)],
            2,
        )

    def test_rows_can_be_deleted(self, table, batch):
        table.merge(batch(0, 1), self.add_up)
        table.merge(
            batch(1),
            lambda existing_df, deletes_df: existing_df.join(
                deletes_df, "day", "left_anti"
            ),
        )
        assert collect_sorted_tuples(table.read()) == [(day(0), 1)]

    def test_failure_before_commit_leaves_table_unchanged(
        self, table, batch, monkeypatch
    ):
        table.merge(batch(0), self.add_up, 0)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
            table.merge(batch(0), self.add_up, 1)
        assert collect_sorted_tuples(table.read()) == [(day(0), 1)]

        table.merge(batch(0), self.add_up, 1)
        assert collect_sorted_tuples(table.read()) == [(day(0), 2)]
