"""Tests for CSV I/O, tables, staged table replacement and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_frame,
    read_output,
    collect_rows,
    write_file,
)
from tidymill.session import session_settings
from tidymill.sources import csv_files, staging, storage, tables
from tidymill.sources.positions import with_source_order


def test_csv_round_trip_preserves_free_text(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "a\nb",
        '"',
        '""',
        'a,"b"',
        "x\\",
        " 007 ",
        "#x",
        "NULL",
        "🎉\u200e",
        "y" * 99_999,
    ]
    df = make_frame(
        spark, "a string, b string", [(text, text) for text in [*texts, "", None]]
    )
    assert csv_files.write_csv(df.repartition(9), f"{tmp_path}/out") == len(texts) + 2
    expected = [(text, text) for text in [*texts, None, None]]
    assert_same_rows(
        csv_files.read_csv_typed(spark, f"{tmp_path}/out", df.schema), expected
    )
    assert_same_rows(csv_files.read_csv_strings(spark, f"{tmp_path}/out"), expected)
    assert_same_rows(
        read_output(tmp_path / "out")[1], [(text, text) for text in [*texts, "", ""]]
    )


def test_csv_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng, alphabet = random.Random(7), '""",,\r\n\\ \t#a\x00\ufeff'
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 8, 200])))
            for _ in range(3)
        )
        for _ in range(20_000)
    ]
    df = make_frame(spark, "a string, b string, c string", rows)
    csv_files.write_csv(df, f"{tmp_path}/nested/out")
    assert_same_rows(csv_files.read_csv_strings(spark, str(tmp_path)), rows)


def test_reads_values_as_strings_and_normalizes_headers(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", '\ufeff Row ID ,No.\r\n007,N/A\r\n"1,5", N/A\r\n'
    )
    df = csv_files.read_csv_strings(spark, path, null_tokens=["N/A"])
    assert df.columns == ["row_id", "no."]
    assert collect_rows(df) == [("007", None), ("1,5", " N/A")]


def test_reads_custom_encoding_and_infers_schema(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "Name,,Price\nMuñoz,1,2\nZoë,2,2.5\n", "latin-1"
    )
    df = csv_files.read_csv_inferred(spark, path, encoding="latin-1")
    assert df.dtypes == [
        ("name", "string"),
        ("column_2", "bigint"),
        ("price", "double"),
    ]
    assert collect_rows(df) == [("Muñoz", 1, 2.0), ("Zoë", 2, 2.5)]


@pytest.mark.parametrize("header", ["a,a", "A,a", "a b,a_b", "a, a"])
def test_colliding_headers_fail(spark, tmp_path, header):
    with pytest.raises(ValueError, match="collide"):
        csv_files.read_csv_strings(
            spark, write_file(tmp_path / "a.csv", f"{header}\n1,2\n")
        )


def test_mismatched_headers_across_files_fail(spark, tmp_path):
    write_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_file(tmp_path / "2.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv_strings(spark, str(tmp_path)).collect()


def test_short_records_are_padded(spark, tmp_path):
    path = write_file(tmp_path / "short.csv", 'a,b\n"x,\ny,z"\n1,2\n')
    assert collect_rows(csv_files.read_csv_strings(spark, path)) == [
        ("x,\ny,z", None),
        ("1", "2"),
    ]
    assert csv_files.read_csv_strings(spark, path).count() == 2


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "record", ["pen,$1,200", "pen,2,,lost", "pen,2,", 'pen,"a"",b",c']
)
def test_extra_fields_fail_regardless_of_column_pruning(
    spark, tmp_path, record, multiline
):
    path = write_file(tmp_path / "long.csv", f"item,price\n{record}\n")
    df = csv_files.read_csv_strings(spark, path, multiline=multiline)
    for action in (df.collect, df.select("price").collect, df.count):
        with pytest.raises(Exception, match="more cells than its header: pen"):
            action()


def test_file_is_splittable_unless_it_has_multiline_fields(spark, tmp_path):
    records = "".join(f'{n},5" nail,"say ""{n}"", twice"\n' for n in range(999))
    plain_path = write_file(tmp_path / "plain.csv", "a,b,c\n" + records)
    multiline_path = write_file(
        tmp_path / "spanning.csv", f'a,b,c\n{records}1,2,"3\n4,5,6"\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        dfs = [
            csv_files.read_csv_strings(spark, path)
            for path in (plain_path, multiline_path)
        ]
        assert [df.rdd.getNumPartitions() for df in dfs] == [9, 1]
        assert [df.count() for df in dfs] == [999, 1000]
    with pytest.raises(ValueError, match="spanning.csv has a line break"):
        csv_files.read_csv_strings(spark, multiline_path, multiline=False)


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = make_frame(spark, "n int", [(1,), (None,), (None,)])
    csv_files.write_csv(df, f"{tmp_path}/out")
    assert_same_rows(csv_files.read_csv_typed(spark, f"{tmp_path}/out", "n int"), df)


def test_read_optional_skips_only_missing_files(spark, tmp_path, caplog):
    assert csv_files.read_optional(spark, f"{tmp_path}/absent.csv") is None
    assert "absent.csv is missing" in caplog.text
    with pytest.raises(ValueError, match="no header"):
        csv_files.read_optional(spark, write_file(tmp_path / "blank.csv", ""))


def test_source_order_follows_file_name_and_line_order_across_splits(spark, tmp_path):
    for part, numbers in {
        2: range(50),
        10: range(50, 5000),
        11: range(5000, 5003),
    }.items():
        write_file(
            tmp_path / f"a b%_{part}.csv", "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = with_source_order(
            csv_files.read_csv_strings(spark, str(tmp_path), multiline=False)
        )
        assert df.rdd.getNumPartitions() > 5
        by_position = {row.line_id: int(row.n) for row in df.collect()}
    assert [by_position[position] for position in sorted(by_position)] == list(
        range(5003)
    )


def test_rerun_overwrites_output_and_empty_dataframe_writes_header(spark, tmp_path):
    path = f"{tmp_path}/new/out"
    csv_files.write_csv(spark.range(5), path)
    assert csv_files.write_csv(spark.range(5).filter("id < 0").distinct(), path) == 0
    assert read_output(path) == (["id"], [])


def test_write_csv_does_not_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    unrelated_file = write_file(tmp_path / "raw" / "orders.csv", "a\n1\n")
    for path in (unrelated_file, f"{tmp_path}/raw"):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), path)
    assert Path(unrelated_file).exists()

    path = f"{tmp_path}/my out"
    csv_files.write_csv(spark.range(3), path)
    with pytest.raises(ValueError, match="while reading"):
        csv_files.write_csv(csv_files.read_csv_strings(spark, path), path)
    assert len(read_output(path)[1]) == 3


def test_skip_empty_creates_no_output_but_truncates_existing_output(spark, tmp_path):
    df = make_frame(spark, "a int, b int", [(1, 2)])
    path = f"{tmp_path}/out"
    assert not csv_files.write_records(df.limit(0), path, ["b", "a"], skip_empty=True)
    assert not Path(path).exists()
    assert csv_files.write_records(df, path, ["b", "a"], skip_empty=True)
    assert read_output(path) == (["b", "a"], [["2", "1"]])
    assert not csv_files.write_records(df.limit(0), path, ["b", "a"], skip_empty=True)
    assert read_output(path) == (["b", "a"], [])


def test_snapshots_are_versioned_and_exports_are_overwritten(spark, tmp_path):
    for row_count, overwrite in [(1, False), (2, True), (3, False), (4, True)]:
        csv_files.export_snapshot(
            spark.range(row_count), str(tmp_path), "ids", overwrite
        )
    row_counts = {path.name: len(read_output(path)[1]) for path in tmp_path.iterdir()}
    assert row_counts == {"ids": 4, "ids_snapshot_00001": 1, "ids_snapshot_00002": 3}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv(
            spark.range(1), f"{tmp_path}/ids_snapshot_00001", overwrite=False
        )
    with pytest.raises(ValueError, match="plain name"):
        csv_files.export_snapshot(spark.range(1), str(tmp_path), "..")


def test_tables_are_cloned_typed_and_queried(spark, table_name):
    source, target = (
        tables.open_table(spark, table_name(name)) for name in ("source", "copy")
    )
    assert collect_rows(tables.read_existing_keys(source, "n int")) == []
    df = make_frame(spark, "x string, y int", [("7", 1), ("8", 2)])
    for _ in range(2):
        tables.load_typed_table(df, source, "n int, label string")
        assert_same_rows(tables.clone_table(source, target), [(7, "1"), (8, "2")])
    assert_same_rows(tables.read_existing_keys(target, "n int"), [(7,), (8,)])

    name = Path(table_name("copy")).name
    query = f"SELECT label FROM {name} WHERE label <> '{{x}}' ORDER BY n DESC;"
    assert collect_rows(tables.scan_table(target, query)) == [("2",), ("1",)]
    with pytest.raises(ParseException):
        tables.scan_table(target, f"DROP TABLE {name}")


def test_staged_load_can_overwrite_its_source_table(spark, table_name):
    table = tables.open_table(spark, table_name("numbers"))
    staging.replace_table(spark.range(3), table)
    load = staging.stage_load(
        table.read().select((F.col("id") * 10).alias("id")), table, [4]
    )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert staging.get_loaded_batches(table) == set()
    staging.publish_load(load, table)
    assert_same_rows(table.read(), [(0,), (10,), (20,)])
    assert staging.get_loaded_batches(table) == {4}
    assert not storage.path_exists(spark, load.staging)


def test_another_process_recovers_pending_load_from_table_staging_path(
    spark, table_name, monkeypatch
):
    table = tables.open_table(spark, table_name("numbers"))
    load = staging.stage_load(spark.range(3), table)
    assert load.staging.startswith(f"{table.location()}_staging")
    assert storage.get_shared_folder(spark) not in load.staging
    table.replace(spark.range(1))
    monkeypatch.setattr(storage, "_own_folders", set())
    staging.recover_pending_load(table)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_staging_failure_leaves_table_unchanged(spark, table_name):
    table = tables.open_table(spark, table_name("numbers"))
    table.replace(spark.range(3))
    failing_df = table.read().filter(
        F.assert_true(F.col("id") < 2, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        staging.replace_table(failing_df, table)
    staging.recover_pending_load(table)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_superseded_load_is_not_recovered(spark, table_name):
    table = tables.open_table(spark, table_name("numbers"))
    staging.stage_load(spark.range(1), table, [1])
    staging.replace_table(spark.range(5, 6), table, [2])
    staging.recover_pending_load(table)
    assert (collect_rows(table.read()), staging.get_loaded_batches(table)) == (
        [(5,)],
        {2},
    )


def test_orphaned_load_journal_is_rejected(spark):
    table = tables.open_table(spark, "dropped")
    staging.replace_table(spark.range(1), table, [1])
    spark.sql("DROP TABLE dropped")
    with pytest.raises(ValueError, match="drop dropped_loads"):
        staging.get_loaded_batches(table)


def test_overwrite_preserves_catalog_table_partitioning_and_drops_stale_partitions(
    spark,
):
    spark.sql(
        "CREATE TABLE by_part (n int, part int) USING parquet PARTITIONED BY (part)"
    )
    table = tables.open_table(spark, "by_part")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for row in [(1, 10), (2, 20)]:
            staging.replace_table(make_frame(spark, "part int, n int", [row]), table)
    assert collect_rows(table.read()) == [(20, 2)]
    assert collect_rows(spark.sql("SHOW PARTITIONS by_part")) == [("part=2",)]


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_uses_shared_folder_and_cleanup_removes_only_owned_folders(
    spark, tmp_path
):
    scratch_path = storage.create_scratch_folder(spark, "test")
    assert scratch_path.startswith(storage.get_shared_folder(spark))
    for path in (scratch_path, str(tmp_path)):
        storage.discard_scratch(spark, path)
    assert not storage.path_exists(spark, scratch_path) and tmp_path.exists()


def test_scratch_tables_are_deleted_on_exit_and_result_is_retained(spark):
    with storage.ScratchTables(spark) as scratch:
        intermediate_df = scratch.store(spark.range(3), "step")
        result_df = scratch.result(intermediate_df.filter("id > 1"), "result")
    assert not any(
        storage.path_exists(spark, file) for file in intermediate_df.inputFiles()
    )
    assert collect_rows(result_df) == [(2,)]
