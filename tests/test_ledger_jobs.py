"""End-to-end ledger tests: CSV ingestion, table load and export. All data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, read_output, collect_rows, write_file
from tidymill.plans.ledger import jobs
from tidymill.plans.ledger.cleaning import FILE_COLUMNS
from tidymill.plans.ledger.files import assign_export_numbers
from tidymill.plans.ledger.loading import TARGET_SCHEMA
from tidymill.sources import staging
from tidymill.sources.tables import open_table

HEADER = ",".join(name.replace("_", " ").capitalize() for name in FILE_COLUMNS)
MORNING = datetime(2026, 1, 15, 6)
EVENING = datetime(2026, 1, 15, 18)


def line(num: str, amount: str, day: int = 2, category: str = "rent") -> str:
    details = ' none ,east,N/A,"two\nlines",Bank:Main:Till'
    return f'{category},1/{day}/2025,bill,{num},{details},"{amount}",'


def write_export(path: Path, *lines: str) -> str:
    return write_file(path, "\n".join([HEADER, *lines, ""]))


def read_amounts(spark, table: str) -> list[tuple]:
    return collect_rows(open_table(spark, table).read().select("num", "amount"))


def test_precleaned_files_are_cleaned_in_line_order(spark, tmp_path):
    heading = "rent,,,,,,,,,,"
    total = "Total for rent,,,,,,,,,$5,"
    write_export(
        tmp_path / "raw/books-10.csv", line("9", "1", category=""), line("8", "oops")
    )
    raw_path = write_export(
        tmp_path / "raw/books-9.csv",
        heading,
        line("007", "($1,000.50)", 3, "-"),
        HEADER,
        total,
    )
    original_bytes = Path(raw_path).read_bytes()
    assert jobs.preclean_ledger_files(spark, f"{tmp_path}/raw", f"{tmp_path}/pre") == {
        "rows": 5
    }
    report = jobs.clean_ledger_files(spark, f"{tmp_path}/pre", f"{tmp_path}/clean")

    header, records = read_output(tmp_path / "clean")
    assert header == ["line_id", "export_no", *FILE_COLUMNS, "category_filled"]
    details = ["None", "EAST", "", "two\nlines", "Bank:Main:Till"]
    assert [record[1:] for record in records] == [
        ["9", "Rent", "2025-01-03", "Bill", "007", *details, "-1000.5", "", "true"],
        ["10", "Rent", "2025-01-02", "Bill", "8", *details, "", "", "false"],
    ]
    assert (
        report["rows_loaded"],
        report["unparsed_dates"],
        report["rows_dropped"],
    ) == (5, 2, 3)
    assert list(report["nulls"].items()) == [
        ("balance", 2),
        ("class_full_name", 2),
        ("amount", 1),
    ]
    assert Path(raw_path).read_bytes() == original_bytes


def test_cleaning_options_and_custom_null_markers(spark, tmp_path):
    path = write_export(
        tmp_path / "books.csv",
        line("1", "5"),
        line("1", "6"),
        line("?", "7"),
        line("?", "8"),
    )
    jobs.clean_ledger_files(
        spark, path, f"{tmp_path}/out", ("?",), drop_repeats=True, split_accounts=True
    )
    header, records = read_output(tmp_path / "out")
    assert header[-4:] == ["acct_level1", "acct_level2", "amount", "balance"]
    assert [record[-4:-1] for record in records] == [
        ["Bank", "Main:Till", amount] for amount in ("5.0", "7.0", "8.0")
    ]


def test_missing_columns_are_skipped_unless_required(spark, tmp_path, caplog):
    path = write_file(
        tmp_path / "a.csv",
        "Transaction Type,Note,Category,Transaction Date\nbill,x,rent,\n",
    )
    assert jobs.clean_ledger_files(spark, path, f"{tmp_path}/out")["rows_kept"] == 1
    assert read_output(tmp_path / "out")[0][2:] == [
        "transaction_type",
        "note",
        "category",
        "transaction_date",
    ]
    assert "lacks the columns num, name" in caplog.text
    with pytest.raises(ValueError, match="category"):
        jobs.clean_ledger_files(
            spark, write_file(tmp_path / "b.csv", "Num\n1\n"), f"{tmp_path}/out"
        )
    with pytest.raises(ValueError, match="num"):
        jobs.load_ledger_batch(spark, f"{tmp_path}/out", f"{tmp_path}/ledger")


def test_batches_are_created_upserted_and_exported(spark, tmp_path, table_name):
    def clean_and_load(name, run_time, *lines, **options):
        jobs.clean_ledger_files(
            spark, write_export(tmp_path / f"{name}.csv", *lines), f"{tmp_path}/{name}"
        )
        report = jobs.load_ledger_batch(
            spark, f"{tmp_path}/{name}", table, run_time=run_time, **options
        )
        return tuple(report.values())

    table = table_name("ledger")
    first_batch = [line("01", "1", 9), line("01", "2"), line("02", "3"), line("", "4")]
    assert clean_and_load("dry", MORNING, *first_batch, dry_run=True) == (
        0,
        4,
        0,
        4,
        0,
        4,
    )
    assert not open_table(spark, table).exists()
    assert clean_and_load("first", MORNING, *first_batch) == (0, 4, 0, 4, 0, 4)
    second_batch = [line("01", "5"), line("1", "6"), line("1", "6"), line("", "7")]
    assert clean_and_load("second", EVENING, *second_batch) == (4, 4, 2, 2, 1, 5)
    assert clean_and_load("again", EVENING, *second_batch) == (5, 4, 4, 0, 1, 5)
    assert clean_and_load("empty", EVENING) == (5, 0, 0, 0, 5, 5)

    ledger_df = open_table(spark, table).read()
    assert ", ".join(map(" ".join, ledger_df.dtypes)) == TARGET_SCHEMA
    load_metadata = ("2025-01-02 to 2025-01-02", EVENING)
    assert_same_rows(
        ledger_df.select("num", "amount", "export_date", "run_timestamp"),
        [("02", 3.0, "2025-01-02 to 2025-01-09", MORNING)]
        + [
            (*row, *load_metadata)
            for row in [("01", 5.0), ("1", 6.0), ("1", 6.0), (None, 7.0)]
        ],
    )
    assert collect_rows(ledger_df.select("name", "transaction_date").distinct()) == [
        ("None", date(2025, 1, 2))
    ]

    sql = f"SELECT num, run_timestamp FROM {Path(table).name} WHERE amount = 3"
    export = jobs.export_ledger(spark, table, f"{tmp_path}/exports", "old", sql)
    assert (export["rows"], export["columns"]) == (1, ["num", "run_timestamp"])
    assert read_output(export["path"])[1] == [["02", "2026-01-15 06:00:00"]]


def test_load_supports_typed_composite_key(spark, tmp_path):
    table = f"{tmp_path}/ledger"
    keys = ("num", "transaction_date")
    batches = ["a,2025-01-02,1\na,2025-01-03,2\na,,3\n", "a,2025-01-03,20\na,,30\n"]
    for i, records in enumerate(batches):
        batch_path = write_file(
            tmp_path / f"{i}.csv", "Num,Transaction Date,Amount\n" + records
        )
        jobs.load_ledger_batch(spark, batch_path, table, keys)
    assert_same_rows(read_amounts(spark, table), [("a", 1.0), ("a", 20.0), ("a", 30.0)])


def test_audit_previews_load_and_statement_reads_table(spark, tmp_path):
    table = f"{tmp_path}/ledger"
    first_path = write_export(tmp_path / "1.csv", line("a", "1.10"), line("b", "2.20"))
    jobs.replay_ledger_backlog(spark, first_path, table, f"{tmp_path}/export")
    second_path = write_export(
        tmp_path / "2.csv", line("b", "5") + "5", line("c", "1") + "7"
    )
    report = jobs.audit_ledger_batch(spark, second_path, table, f"{tmp_path}/audit")
    assert (report["balance_breaks"], report["account_rollup"]) == (1, 3)
    changes = read_output(tmp_path / "audit/key_changes")[1]
    assert dict(change[:2] for change in changes) == {
        "a": "keep",
        "b": "update",
        "c": "insert",
    }

    jobs.write_ledger_statement(spark, table, f"{tmp_path}/statement")
    assert read_output(tmp_path / "statement")[1] == [
        ["Rent", "2025-01-01", "2", "3.3", "3.3"]
    ]


def test_unreadable_target_is_not_treated_as_missing(spark, tmp_path):
    jobs.clean_ledger_files(
        spark, write_export(tmp_path / "a.csv", line("1", "1")), f"{tmp_path}/batch"
    )
    # Simulate a corrupt table with an invalid Parquet file.
    corrupt_path = write_file(tmp_path / "ledger/part-0.parquet", "not parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        jobs.load_ledger_batch(spark, f"{tmp_path}/batch", f"{tmp_path}/ledger")
    assert Path(corrupt_path).read_text() == "not parquet"
    (tmp_path / "hollow").mkdir()
    with pytest.raises(AnalysisException):
        jobs.load_ledger_batch(spark, f"{tmp_path}/batch", f"{tmp_path}/hollow")


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.mark.parametrize("moment", ["staging", "overwriting", "recording", "dropping"])
def test_replay_recovers_from_crash_at_any_step(
    spark, tmp_path, table_name, monkeypatch, moment
):
    write_export(
        tmp_path / "in/books-1.csv", line("a", "1"), line("b", "1"), line("c", "1", 9)
    )
    write_export(
        tmp_path / "in/books-2.csv", line("b", "2"), line("b", "2"), line("c", "2")
    )
    write_export(tmp_path / "in/books-10.csv", line("c", "10"))
    table = table_name("ledger")

    def replay():
        return jobs.replay_ledger_backlog(
            spark, f"{tmp_path}/in", table, f"{tmp_path}/out", MORNING, 1
        )

    # Crash points in the second export's load: the function to patch and the call that fails.
    patch_target, func_name, fail_on_call = {
        "staging": (staging, "_note", 3),
        "overwriting": (type(open_table(spark, table)), "refill", 2),
        "recording": (staging, "_note", 4),
        "dropping": (staging, "discard_scratch", 2),
    }[moment]
    original_func = getattr(patch_target, func_name)
    calls = []

    def inject_crash(*args, **kwargs):
        calls.append(func_name)
        if len(calls) < fail_on_call:
            return original_func(*args, **kwargs)
        if moment == "overwriting":
            original_func(args[0], args[1].filter("num = 'c'"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(patch_target, func_name, inject_crash)
        replay()

    if moment == "overwriting":
        with pytest.raises(ValueError, match="has not finished"):
            jobs.export_ledger(spark, table, str(tmp_path), "partial")
    assert replay()["exports_loaded"] == ([2, 10] if moment == "staging" else [10])
    assert replay() == {"exports_loaded": [], "final_rows": 4}
    assert_same_rows(
        read_amounts(spark, table), [("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 10.0)]
    )
    date_ranges = {record[3]: record[-2] for record in read_output(tmp_path / "out")[1]}
    assert date_ranges["a"] == "2025-01-02 to 2025-01-09"


def test_replay_does_not_reread_loaded_exports(spark, tmp_path):
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/ledger", f"{tmp_path}/out")
    write_export(tmp_path / "in/books-1.csv", line("a", "1"))
    jobs.replay_ledger_backlog(*args)
    # Deliberately malformed: rereading this file would fail on the extra field.
    write_export(tmp_path / "in/books-1.csv", line("a", "1") + ",surplus")
    write_export(tmp_path / "in/books-2.csv", line("b", "2"))
    assert jobs.replay_ledger_backlog(*args) == {"exports_loaded": [2], "final_rows": 2}


def test_replay_rejects_out_of_order_export(spark, tmp_path):
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/ledger", f"{tmp_path}/out")
    write_export(tmp_path / "in/books-2.csv", line("a", "2"))
    jobs.replay_ledger_backlog(*args)
    write_export(tmp_path / "in/books-1.csv", line("a", "1"))
    with pytest.raises(ValueError, match="older"):
        jobs.replay_ledger_backlog(*args)
    assert read_amounts(spark, f"{tmp_path}/ledger") == [("a", 2.0)]


@pytest.mark.parametrize(
    "names", [("2024-12", "2025-1"), ("20241231235959", "20250101060000")]
)
def test_replay_keeps_row_from_latest_file(spark, tmp_path, names):
    for amount, name in enumerate(names):
        write_export(tmp_path / f"in/ledger-{name}.csv", line("a", str(amount)))
    jobs.replay_ledger_backlog(
        spark, f"{tmp_path}/in", f"{tmp_path}/ledger", f"{tmp_path}/out"
    )
    assert read_amounts(spark, f"{tmp_path}/ledger") == [("a", 1.0)]


def test_load_rewrites_only_affected_month_partitions(spark, tmp_path):
    def load_and_list_files(name: str, records: str) -> dict:
        batch_path = write_file(tmp_path / name, "Num,Transaction Date\n" + records)
        jobs.load_ledger_batch(spark, batch_path, f"{tmp_path}/ledger")
        return {
            part.parent.name[-2:]: part.name
            for part in tmp_path.glob("ledger/*/*.parquet")
        }

    before = load_and_list_files(
        "1.csv", "a,2025-01-02\nb,2025-02-02\nc,2025-03-02\nd,2025-03-02\n"
    )
    after = load_and_list_files("2.csv", "b,2025-04-02\nc,2025-04-02\n")
    assert [month for month in before if before[month] == after[month]] == ["01"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ledger").selectExpr(
            "num", "month(transaction_date)"
        ),
        [("a", 1), ("b", 4), ("c", 4), ("d", 3)],
    )


def test_schema_evolution_adds_and_retains_new_column(spark, tmp_path, table_name):
    table = table_name("ledger")
    batches = [
        "Num,Amount\na,1\n",
        "Cost Centre,Amount,Num\n07,2,b\n08,3,c\n",
        "Num\nc\n",
    ]
    for i, batch in enumerate(batches):
        jobs.load_ledger_batch(spark, write_file(tmp_path / f"{i}.csv", batch), table)
    ledger_df = open_table(spark, table).read()
    assert (
        ", ".join(map(" ".join, ledger_df.dtypes))
        == f"{TARGET_SCHEMA}, cost_centre string"
    )
    expected = [("a", 1.0, None), ("b", 2.0, "07"), ("c", None, None)]
    assert_same_rows(ledger_df.select("num", "amount", "cost_centre"), expected)


def test_history_reconstructs_ledger_as_of_any_export(spark, tmp_path):
    table = f"{tmp_path}/ledger"
    history = f"{tmp_path}/history"
    jobs.load_ledger_batch(
        spark, write_file(tmp_path / "0.csv", "Num,Amount\na,0\n,0\n"), table
    )
    write_export(tmp_path / "in/1.csv", line("a", "1"), line("a", "1"), line("b", "1"))
    write_export(
        tmp_path / "in/3.csv",
        line("a", "3"),
        line("", "3"),
        line("b", "3", category=""),
    )
    for _ in range(2):
        assert jobs.write_ledger_history(spark, f"{tmp_path}/in", table, history) == {
            "rows": 7
        }
    for export_no, expected in {0: "0 a0", 2: "0 a1 a1 b1", 3: "3 a3 b1"}.items():
        jobs.export_ledger_as_of(spark, history, export_no, f"{tmp_path}/out")
        actual = sorted(
            record[5] + record[11][0] for record in read_output(tmp_path / "out")[1]
        )
        assert actual == expected.split()
    assert_same_rows(read_amounts(spark, table), [("a", 0.0), (None, 0.0)])


def test_export_numbers_are_derived_from_file_names():
    parts = [
        "file:///in/books%207/part-00000-9f3.csv",
        "file:///in/books%207/part-00001-9f3.csv",
    ]
    assert assign_export_numbers([*parts, "file:///in/books-2025-03.csv"]) == [
        7,
        7,
        202503,
    ]
    assert assign_export_numbers(["file:///in/early.csv", "file:///in/late.csv"]) == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="by name, but after it by number"):
        assign_export_numbers(["file:///in/2025-01-15.csv", "file:///in/2025-02.csv"])
    with pytest.raises(ValueError, match="own number"):
        assign_export_numbers(
            ["file:///in/a1.csv", "file:///in/b1.csv"], require_numbers=True
        )


def test_stored_sketches_count_earlier_exports_without_rereading(spark, tmp_path):
    for export_no, nums in {1: "abc", 2: "bcde"}.items():
        path = write_export(
            tmp_path / f"books-{export_no}.csv", *[line(num, "1") for num in nums]
        )
        for _ in range(2):
            report = jobs.estimate_ledger_distincts(spark, path, f"{tmp_path}/sketches")
    assert (report["row_count"], report["approx_nums"], report["approx_names"]) == (
        7,
        5,
        1,
    )


def test_suggestions_are_written_with_actual_categories(spark, tmp_path):
    write_export(tmp_path / "in/1.csv", line("a", "1"), line("b", "1", category=""))
    write_export(
        tmp_path / "in/2.csv", line("c", "1"), line("d", "1", category="wages")
    )
    report = jobs.suggest_ledger_categories(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert report == {"rows": 3, "held_out_lines": 2, "accuracy": 0.5}
    suggestions = [record[2:4] for record in read_output(tmp_path / "out")[1]]
    assert suggestions == [["", "Rent"], ["Rent", "Rent"], ["Wages", "Rent"]]
