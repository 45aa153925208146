"""Tests for readers, writers and KeyedTable. The malformed CSV lines are synthetic test data."""

from __future__ import annotations

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from rentloom.limits import BROADCAST_BYTES
from rentloom.parallel import map_concurrently
from rentloom.plans.csv_types import infer_from_folder
from rentloom.schema import DELIVERED_LISTING_SCHEMA
from rentloom.sources import files
from rentloom.sources.csv_files import read_csv, write_csv
from rentloom.sources.csv_records import read_lines
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    materialize,
    get_shared_folder,
)
from rentloom.sources.tables import MissingColumnsError, Tables, create_small_df
from tests.helpers import collect_rows, settings

HEADER = ",".join(DELIVERED_LISTING_SCHEMA.names)
PAIR_SCHEMA = StructType().add("number", "double").add("text", "string")
VALID_RECORD = (
    '900,1,40,rent,available,"1 room, ""quiet""",balcony,new,2,yes,NA,,centro'
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    characters = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\U0001f600",
        "NA",
    ]
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        (text, i, rng.random() * 10**i % 7, text) for i, text in enumerate(texts[:300])
    ]
    rows += [
        (text, i, None, text[::-1]) for i, text in enumerate(texts[300:], start=300)
    ]
    df = create_small_df(
        spark, rows, "first string, at long, number double, last string"
    )

    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert collect_rows(reloaded_df, "at") == collect_rows(df, "at")

    python_rows = []
    for part_file in (tmp_path / "out").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            python_rows += [
                (int(row["at"]), row["first"]) for row in csv.DictReader(file)
            ]
    assert sorted(python_rows) == list(enumerate(texts))


def test_csv_without_ids_is_assigned_ids_in_file_order(spark, tmp_path):
    lines = [
        HEADER,
        VALID_RECORD,
        VALID_RECORD.replace("900", "NaN"),
        VALID_RECORD.replace("900", "700"),
    ]
    (tmp_path / "train_raw.csv").write_text("\n".join(lines))
    train_rows = collect_rows(Tables(spark, str(tmp_path)).train, "listing_id")
    assert [(row["listing_id"], row["y"]) for row in train_rows] == [
        (1, 900),
        (2, None),
        (3, 700),
    ]
    assert train_rows[0]["description"] == '1 room, "quiet"'
    assert train_rows[0]["energy_efficiency_class"] is None


def test_multiline_csv_is_read_across_partitions(spark, tmp_path):
    records = [
        VALID_RECORD.replace("900", str(rent)).replace(", ", ",\n")
        for rent in range(200)
    ]
    (tmp_path / "train_raw.csv").write_text("\n".join([HEADER, *records]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        train_rows = collect_rows(Tables(spark, str(tmp_path)).train, "listing_id")
    assert [row["y"] for row in train_rows] == list(range(200))
    assert {row["description"] for row in train_rows} == {'1 room,\n"quiet"'}


def test_malformed_csv_error_reports_line_number(spark, tmp_path):
    (tmp_path / "gazetteer.csv").write_text("place,lat,lon\na,1,2\nb,1\n")
    with pytest.raises(Exception, match="gazetteer.csv is malformed in line 3"):
        Tables(spark, str(tmp_path))["gazetteer"]


def test_csv_types_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\n1,1.5,x\n")
    inferred_df = read_csv(spark, str(tmp_path), infer_types=True)
    assert dict(inferred_df.dtypes) == {"a": "int", "b": "double", "c": "string"}


def test_files_with_same_name_are_distinguished_by_relative_path(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}/new +.csv").write_text(f"a,b\n{day},x\n")
    rows = collect_rows(
        read_lines(spark, str(tmp_path), PAIR_SCHEMA).filter("line_no = 2"), "line"
    )
    assert [(row["file_name"], row["line"]) for row in rows] == [
        ("day=1/new +.csv", "1,x"),
        ("day=2/new +.csv", "2,x"),
    ]


def test_failed_json_overwrite_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    for document in ("first", ["second"]):
        files.write_json(spark, path, document)
    with pytest.raises(TypeError):
        files.write_json(spark, path, object())
    assert files.read_json(spark, path) == ["second"]


def test_errors_report_missing_column_or_table_name(spark, market_dir, tmp_path):
    train_df = Tables(spark, market_dir).train
    with pytest.raises(MissingColumnsError, match="train_raw .* floor, zone"):
        Tables(spark, train_raw=train_df.drop("zone", "floor"))
    with pytest.raises(FileNotFoundError, match="test_raw.parquet"):
        Tables(spark, str(tmp_path))["test_raw"]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    lines = [f"{number},x" for number in range(1, 3001)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        rows = collect_rows(read_lines(spark, str(tmp_path), PAIR_SCHEMA), "line_no")
    assert [(row["line_no"], row["line"]) for row in rows] == list(
        enumerate(lines, start=1)
    )


def test_reads_multiline_records_without_merging_truncated_lines(spark, tmp_path):
    records = [
        "a,b",
        '1,"cut off',
        "2,ok",
        '3,"first\n\nsay ""hi""\nlast"',
        '4,"cut',
        '"5\n5",x',
    ]
    (tmp_path / "a.csv").write_text("\n".join([*records, 'stray",6', "7"]))
    rows = collect_rows(read_lines(spark, str(tmp_path), PAIR_SCHEMA), "line_no")
    assert [row["line"] for row in rows] == [*records, 'stray",6', "7"]
    assert [row["line_no"] for row in rows] == [1, 2, 3, 4, 8, 9, 11, 12]


def test_quoted_line_endings_and_commas_are_preserved(spark, tmp_path):
    record = '1,"first\r\nbright, quiet\nold\rmac"'
    (tmp_path / "a.csv").write_bytes(f"a,b\r\n{record}\r\n2,x\r\n".encode())
    rows = collect_rows(read_lines(spark, str(tmp_path), PAIR_SCHEMA), "line_no")
    assert [row["line"] for row in rows] == ["a,b", record, "2,x"]


@pytest.mark.parametrize("stray", ['12",x,y,z', '12",x'])
def test_schema_inference_keeps_rows_between_truncated_line_and_stray_quote(
    spark, tmp_path, stray
):
    valid_lines = [f"{n},text,{n}.5" for n in range(51)]
    lines = ["a,b,c", '7,"cut off', *valid_lines[:50], stray, valid_lines[50]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\n".join(lines))
    columns = collect_rows(
        infer_from_folder(spark, str(tmp_path / "in"), str(tmp_path)), "ordinal"
    )
    assert [(column["data_type"], column["n_rows"]) for column in columns] == [
        (data_type, 51) for data_type in ("bigint", "string", "double")
    ]


def test_reads_multiline_headers_and_records_without_schema(spark, tmp_path):
    records_by_file = {
        "narrow.csv": [
            ["note"],
            ["one\ntwo\nthree\nfour\nfive\nsix\nseven"],
            ["plain"],
        ],
        "pair.csv": [
            ["id", "note"],
            ["1", "Dear all,\nwell, well\nbye"],
            ["2", "plain"],
        ],
        "wide.csv": [
            ["a\nb", "c", "d"],
            ["1", "x\r\n\ny", '5"'],
            ["p\nq", "r\ns", "2"],
            [*"123"],
        ],
    }
    for name, records in records_by_file.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows(records)
    actual = {name: [] for name in records_by_file}
    for row in collect_rows(read_lines(spark, str(tmp_path)), "line_no"):
        actual[row["file_name"]] += csv.reader([row["line"]])
    assert actual == records_by_file


class TestKeyedTable:
    SCHEMA = "key string, version int, value string"

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], ["version"]
        )

    def test_out_of_order_upserts_keep_latest_version(
        self, spark, open_table, tmp_path
    ):
        table = open_table()
        assert table.read().count() == 0
        for version in (3, None, 7, 1, 7, 5, 2, 4):
            rows = [
                (key, version, f"v{version}") for key in ("a", None, f"only {version}")
            ]
            table.upsert(create_small_df(spark, rows, self.SCHEMA))
        assert (tmp_path / "generation-3/changes").exists()

        for broadcast_bytes in (BROADCAST_BYTES.default, 0):
            with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
                rows = KeyedTable.open(spark, str(tmp_path)).read().collect()
            stored = {row["key"]: row["value"] for row in rows}
            assert (stored["a"], stored[None], stored["only 1"], len(rows)) == (
                "v7",
                "v7",
                "v1",
                9,
            )

    def test_partially_written_generation_is_ignored(self, spark, open_table, tmp_path):
        open_table().upsert(create_small_df(spark, [("a", 1, "kept")], self.SCHEMA))
        (tmp_path / "generation-2/base").mkdir(parents=True)
        (tmp_path / "generation-2/base/part-0.parquet").write_text("cut off")
        assert open_table().read().collect() == [("a", 1, "kept")]
        open_table().replace(create_small_df(spark, [("b", 1, "new")], self.SCHEMA))
        assert open_table().read().collect() == [("b", 1, "new")]

    def test_instance_removes_only_its_own_old_generations(
        self, spark, open_table, tmp_path
    ):
        df = create_small_df(spark, [("a", 1, "x")], self.SCHEMA)
        open_table().replace(df)
        table = open_table()
        for _ in range(4):
            table.replace(df)
        assert sorted(path.name[-1] for path in tmp_path.glob("generation-*")) == [
            "1",
            "4",
            "5",
        ]


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_folder_is_optional_only_in_local_mode():
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_space_releases_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with ScratchSpace() as scratch:
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
    after_df = materialize(spark.range(4))
    scratch.release()
    exists = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, *scoped_dfs, after_df)
    ]
    assert exists == [True, False, False, True]
