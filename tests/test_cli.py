import pytest

from martwright.cli import main
from tests.samples import NOON, REGIONS, add_row_numbers, make_sale, make_stay
from tests.support import collect_tuples, write_tables


def test_loads_warehouse_and_reports_monthly_revenue(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        retail_transactions=add_row_numbers([make_sale("T1")]),
        city_regions=REGIONS,
    )
    input_paths = [
        f"{tmp_path}/{name}.parquet" for name in ("retail_transactions", "city_regions")
    ]
    main(["merge-export", *input_paths, f"{tmp_path}/warehouse", "1"])
    main(
        [
            "sales-report",
            "monthly-revenue",
            f"{tmp_path}/warehouse",
            "--output",
            f"{tmp_path}/a",
        ]
    )
    main(["query", "monthly_revenue", str(tmp_path), "--output", f"{tmp_path}/b"])
    for name in "ab":
        assert collect_tuples(spark.read.parquet(f"{tmp_path}/{name}")) == [
            (2023, "January", 1, 10)
        ]


def test_ask_answers_from_streamed_note_index(spark, tmp_path, capsys):
    # The clinical note is synthetic.
    write_tables(
        spark,
        tmp_path,
        admissions=[make_stay(7, note="Mild fever.", note_finalised_at=NOON)],
    )
    main(
        ["stream", "note-index", f"{tmp_path}/admissions.parquet", f"{tmp_path}/notes"]
    )
    main(["ask", f"{tmp_path}/notes/passages", "Who had fever?", "--full"])
    assert 'Admission 7: "Mild fever." [1]' in capsys.readouterr().out


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "monthly_category_revenue" in capsys.readouterr().err
