import csv
import gzip
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martwright.session import run_concurrently
from martwright.sources import dialects, scratch
from martwright.sources.exports import read_export
from martwright.sources.literals import create_df
from martwright.sources.locations import Location
from martwright.sources.readers import read_csv, read_json
from martwright.sources.stored import FILE_COLUMN, StoredTable
from tests.support import bag, get_physical_plan, collect_tuples

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " pad ",
    "back\\",
    '\\"',
    "#1",
    "जल",
]


@pytest.mark.parametrize(("separator", "line_end"), [(",", "\r\n"), (";", "\n")])
def test_csv_strings_round_trip_unchanged(spark, tmp_path, separator, line_end):
    rows = [(text, text) for text in EDGE_CASE_STRINGS] + [(None, None)]
    for name in ("first file.csv", "second.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter=separator, lineterminator=line_end)
            writer.writerows([("a", "b"), *rows])
    assert bag(read_csv(spark, str(tmp_path))) == Counter(rows * 2)


def test_csv_type_inference_is_lossless(spark, tmp_path):
    csv_text = "n,x.y,zip,day,bad_day,ok,none\n"
    csv_text += "1,1.5,007,2023-01-31,2023-02-30,true,\n,2.25,8,,,false,\n"
    (tmp_path / "typed.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    df = read_csv(spark, str(tmp_path))
    assert collect_tuples(df)[0] == (
        1,
        1.5,
        "007",
        date(2023, 1, 31),
        "2023-02-30",
        True,
        None,
    )


def test_numeric_column_stays_string_if_cast_changes_formatting(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("id,price\n1.50,1.50\n2,20.00\n")
    assert collect_tuples(read_csv(spark, str(tmp_path))) == [
        ("1.50", Decimal("1.50")),
        ("2", 20),
    ]


def test_csv_dialect_is_detected_per_file(spark, tmp_path):
    files = {
        "day=1/windows 1.csv": 'a,b\r\n"x\ny",1\r\n',
        "day=1/unix.csv": 'a;b\n"x\r\ny";2\n',
        "day=2/old mac.csv": "a|b\rx|3\r",
        "day=2/mixed [1].csv": "a,b\r\nx,4\ny,5\r\n",
        "day=2/empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    expected = [("x\ny", 1, 1), ("x\r\ny", 2, 1), ("x", 3, 2), ("x", 4, 2), ("y", 5, 2)]
    assert bag(read_csv(spark, str(tmp_path))) == Counter(expected)


def test_reads_multiline_csv_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,"b\nc"\r\nx,y\r\n', newline="")
    df = read_csv(spark, str(tmp_path))
    assert (df.columns, collect_tuples(df)) == (["a", "b\nc"], [("x", "y")])


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    csv_text = "n,text\n" + "".join(f"{n},{'x' * 1000}\n" for n in range(10_000))
    for name, last_row, expected_partitions in (
        ("plain.csv", "0,end", 3),
        ("broken.csv", '0,"the\nend"', 1),
    ):
        (tmp_path / name).write_text(csv_text + last_row)
        df = read_csv(spark, str(tmp_path / name), "n int, text string")
        assert (df.rdd.getNumPartitions(), df.count()) == (expected_partitions, 10_001)


def test_csv_without_header_and_with_quoted_empty_cells(spark, tmp_path):
    (tmp_path / "bare.csv").write_text('""|1\n|2\n')
    options = {"schema": "a string, b int", "header": False, "separator": "|"}
    assert collect_tuples(read_csv(spark, str(tmp_path), **options)) == [
        (None, 1),
        (None, 2),
    ]
    quoted_empty_df = read_csv(spark, str(tmp_path), keep_quoted_empty=True, **options)
    assert collect_tuples(quoted_empty_df) == [("", 1), (None, 2)]


@pytest.mark.parametrize("as_array", [True, False])
def test_reads_json_arrays_and_json_lines(spark, tmp_path, as_array):
    records = [{"day": "2023-01-31", "n": 1}, {"day": "", "n": None}, {}]
    text = (
        json.dumps(records, indent=2)
        if as_array
        else "\n".join(map(json.dumps, records))
    )
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text(f"\n {text}")
    expected = Counter([("2023-01-31", 1), ("", None), (None, None)] * 2)
    assert bag(read_json(spark, str(tmp_path))) == expected
    assert bag(read_json(spark, str(tmp_path), "day string, n bigint")) == expected


def test_json_format_is_detected_per_file(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{"n": 1, "late": None}] * 20, indent=1)
    )
    (tmp_path / "b.json").write_text('{"n": 2.5, "late": 7}\n' * 10)
    (tmp_path / "c.json").write_text('[{"n": 3}, {"n": 3}]\n' * 2)
    expected = {(None, 1): 20, (7, 2.5): 10, (None, 3): 4}
    assert bag(read_json(spark, str(tmp_path))) == expected
    assert bag(read_json(spark, str(tmp_path), "late bigint, n double")) == expected


def test_json_format_detection_avoids_sort(spark, tmp_path, monkeypatch):
    (tmp_path / "array.json").write_text(
        "\n \n" + json.dumps([{"a": 1}, {"a": 2}], indent=1)
    )
    (tmp_path / "lines.json").write_text('{"a": 3}\n{"a": 4}\n')
    plans, original_grouped = [], dialects._grouped

    def capture_plan(files_df, *args):
        plans.append(get_physical_plan(files_df))
        return original_grouped(files_df, *args)

    monkeypatch.setattr(dialects, "_grouped", capture_plan)
    assert sorted(collect_tuples(read_json(spark, str(tmp_path)))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    (plan,) = plans
    assert "Sort" not in plan


def test_reading_truncated_json_raises(spark, tmp_path):
    # Synthetic input, deliberately corrupted for this test.
    (tmp_path / "cut.json").write_text('[{"n": 1},\n{"n":')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), "n bigint").collect()


def test_read_export_numbers_rows_casts_types_and_records_unparseable_cells(
    spark, tmp_path
):
    header = (
        "transaction_id,date,store_name,store_city,product_name,category,units_sold,"
    )
    header += "unit_price,customer_id\r\n"
    (tmp_path / "1.csv").write_text(
        header + "T1,1/2/2023,S,,P,c,2,9.50,C\r\n", newline=""
    )
    second_csv = header + "T2,x,S,Y,P,c,many,1,C\r\nT3,y,S,Y,P,c,1,1,C\r\n"
    (tmp_path / "2.csv").write_text(second_csv, newline="")
    defaults = {"export_date": F.lit(date(2023, 2, 2))}
    df = read_export(spark, str(tmp_path), "retail_transactions", defaults).orderBy(
        "line_no"
    )
    assert collect_tuples(
        df, "line_no", "date_text", "units_sold", "unit_price", "unreadable_cells"
    ) == [
        (1, "1/2/2023", 2, Decimal("9.50"), []),
        (2, "x", None, 1, [{"column": "units_sold", "text": "many"}]),
        (3, "y", 1, 1, []),
    ]
    with pytest.raises(ValueError, match="export_date"):
        read_export(spark, str(tmp_path), "retail_transactions")


def test_table_supports_append_partition_overwrite_and_schema_evolution(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "a table"), "month")
    schema = "month int, x string"
    assert table.read(if_missing=schema).isEmpty()
    first_snapshot_df = table.write(
        create_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema), by="me"
    ).read()
    table.replace([1, 2], create_df(spark, [(1, "A")], schema))
    table.append(create_df(spark, [(3, "d", True)], f"{schema}, y boolean"))
    assert sorted(collect_tuples(table.read())) == [
        (1, "A", None),
        (3, "c", None),
        (3, "d", True),
    ]
    assert collect_tuples(table.read([1, 2])) == [(1, "A", None)]
    assert (table.version, table.notes, first_snapshot_df.count()) == (
        3,
        {"by": "me"},
        3,
    )
    compacted_table = StoredTable(spark, table.path).write(table.read())
    assert len(compacted_table.parts) == 2 and compacted_table.read([3]).count() == 2


def test_replace_files_preserves_other_files_in_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), "month")
    table.write(spark.range(0, 6, 1, 3).withColumn("month", F.lit(1)))
    for id_to_delete in (0, 2):
        files = [
            table.read_with_files()
            .filter(F.col("id") == id_to_delete)
            .first()[FILE_COLUMN]
        ]
        table.replace_files(
            files, table.read_files(files).filter(F.col("id") != id_to_delete)
        )
    assert sorted(collect_tuples(table.read([1]), "id")) == [(1,), (3,), (4,), (5,)]


def test_interrupted_write_leaves_table_unchanged(
    spark, tmp_path, stop_before_publishing
):
    table = StoredTable(spark, f"{tmp_path}/numbers").write(spark.range(2))
    stop_before_publishing("numbers")
    with pytest.raises(InterruptedError):
        table.write(spark.range(5))
    assert table.read().count() == 2
    assert table.write(table.read().filter("id > 0")).read().count() == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_job_deletes_only_its_own_intermediate_files(spark):
    existing_df = scratch.materialize(spark.range(1))
    with scratch.discarding_steps():
        (intermediate_df,) = run_concurrently(
            spark, lambda: scratch.materialize(existing_df)
        )
        file = Location(spark, intermediate_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists() and existing_df.count() == 1


def make_stub_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_dir(configured_session) == "hdfs:///shared"
    assert scratch.get_scratch_dir(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(make_stub_session("yarn", {}))
