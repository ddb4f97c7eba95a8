"""End-to-end CLI tests for the remaining jobs, using real files. Inline records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, read_output, write_file
from tidymill import cli
from tidymill.plans.catalog import discover_queries
from tidymill.plans.layoffs.queries import COMPANY_INDUSTRIES
from tidymill.plans.sales.cleaning import STORE_HEADERS
from tidymill.plans.sales.jobs import MalformedDataError
from tidymill.plans.social.flatten import FLAT_FILE_COLUMNS
from tidymill.sources.csv_files import read_csv_typed, write_csv
from tidymill.sources.tables import open_table, read_dataset

QUERIES = discover_queries()
SHIPMENTS = """Sales Person,Country ,Product,Date,Amount,Boxes Shipped
o'neil,  new   zealand,70% dark,,$5,1
ann lee,UK,mint,25/12/2022,"$1,234.505 ",2.9
ann lee,UK,mint,31/2/2022, oops ,3
bo,uk,mint,3/4/2022,,
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command on the test Spark session and return its parsed JSON report."""
    monkeypatch.setattr(cli, "get_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


def assert_csv_matches(spark, path, expected_df) -> None:
    """Assert that a CSV directory matches a DataFrame, with empty strings read back as null."""
    actual_df = read_csv_typed(spark, str(path), expected_df.schema)
    assert_same_rows(actual_df, expected_df.replace("", None))


def test_every_command_has_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert f"usage: tidymill {command}" in capsys.readouterr().out


def test_shipments_are_cleaned_sorted_validated_and_quarantined(run, tmp_path):
    source = write_file(tmp_path / "shipments.csv", SHIPMENTS)
    for _ in range(2):
        report = run("clean-shipments", source, tmp_path / "out")
    assert (report["rows"], report["rejected_rows"]) == (3, 1)
    assert read_output(tmp_path / "out") == (
        ["sales_person", "country", "product", "date", "amount", "boxes_shipped"],
        [
            ["Bo", "Uk", "Mint", "2022-04-03", "", ""],
            ["Ann Lee", "Uk", "Mint", "2022-12-25", "1234.51", "2"],
            ["O'Neil", "New Zealand", "70% Dark", "", "5.0", "1"],
        ],
    )
    assert read_output(tmp_path / "out_rejected")[1] == [
        ["ann lee", "UK", "mint", "31/2/2022", " oops ", "3"]
    ]
    assert ["label", "Uk", "2"] in read_output(report["validation"])[1]


def test_strict_mode_fails_before_writing_output(run, tmp_path):
    source = write_file(tmp_path / "shipments.csv", SHIPMENTS)
    with pytest.raises(MalformedDataError, match="31/2/2022"):
        run("clean-shipments", source, tmp_path / "out", "--strict")
    with pytest.raises(ValueError, match="overlaps"):
        run("clean-shipments", source, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["shipments.csv"]


def test_record_with_extra_fields_is_quarantined_unless_strict(run, tmp_path):
    malformed_record = "bo,uk,mint,3/4/2022,$1,234,7"
    header, *records = SHIPMENTS.splitlines()
    source = write_file(
        tmp_path / "in.csv",
        "\r\n".join([header, records[0], malformed_record, records[1]]),
    )
    with pytest.raises(MalformedDataError, match="surplus"):
        run("clean-shipments", source, tmp_path / "out", "--strict")
    assert [path.name for path in tmp_path.iterdir()] == ["in.csv"]
    report = run("clean-shipments", source, tmp_path / "out")
    assert (report["rows"], report["rejected_rows"]) == (2, 1)
    assert read_output(tmp_path / "out_malformed") == (
        ["raw_record"],
        [[malformed_record]],
    )


def test_line_breaks_option_rejects_multiline_csv(run, tmp_path):
    source = write_file(tmp_path / "notes.csv", 'id,note\n1,"two\nlines"\n')
    with pytest.raises(ValueError, match="notes.csv has a line break"):
        run("--line-breaks", "refuse", "infer-types", source)
    assert run("infer-types", source)["columns"][0]["whole_cells"] == 1


def test_sales_ledger_and_social_jobs_accept_custom_datetime_formats(run, tmp_path):
    format_args = ("--date-layouts", "MMM d, yyyy", "M/d/yy")
    shipments = SHIPMENTS.replace("25/12/2022", '"Dec 25, 2022"').replace(
        "3/4/2022", "3/4/22"
    )
    run(
        "clean-shipments",
        write_file(tmp_path / "a.csv", shipments),
        tmp_path / "a",
        *format_args,
    )
    assert [row[3] for row in read_output(tmp_path / "a")[1]] == [
        "2022-03-04",
        "2022-12-25",
        "",
    ]

    ledger = "Category,Transaction type,Transaction date\nrent,bill,1/2/25\nrent,bill,1/2/2025\n"
    run(
        "clean-ledger",
        write_file(tmp_path / "b.csv", ledger),
        tmp_path / "b",
        *format_args,
    )
    assert [row[-1] for row in read_output(tmp_path / "b")[1]] == ["2025-01-02", ""]

    insights = (
        "page_name,metric,value,end_time\nPage,page_fans,3,2024-05-01T01:00:00+02:00\n"
    )
    write_file(tmp_path / "c/page_insights.csv", insights)
    run(
        "transform-feeds",
        tmp_path / "c",
        tmp_path / "d",
        "--time-layouts",
        "yyyy-MM-ddTHH:mm:ssX",
    )
    totals = read_output(tmp_path / "d/insights_daily_totals")[1]
    assert totals == [["2024-04-30", "page_fans", "3.0"]]


def test_parse_dates_converts_columns_and_reports_unparsed_values(spark, run, tmp_path):
    source = write_file(
        tmp_path / "bills.csv", "No,Due\n1,13.2.2024\n2,2.13.2024\n3,soon\n4, \n"
    )
    table = f"{tmp_path}/bills"
    date_formats = '{"due": ["d.M.yyyy", "M.d.yyyy"]}'
    date_range = dict.fromkeys(["first_date", "last_date"], "2024-02-13")
    assert run("parse-dates", source, table, "--dates", date_formats)[
        "due"
    ] == date_range | {"unread_cells": 1}
    due_date = date(2024, 2, 13)
    expected = [("1", due_date, 0), ("2", due_date, 0), ("3", None, 1), ("4", None, 0)]
    assert_same_rows(open_table(spark, table).read(), expected)


def test_import_csv_numbers_all_records_and_infers_types_from_valid_rows(
    spark, run, tmp_path
):
    write_file(tmp_path / "in/9.csv", 'Name,Size\n"Zoë\nB",1\nwide,big,\n', "latin-1")
    write_file(tmp_path / "in/10.csv", "Name,Size\n Muñoz ,2.5\n", "latin-1")
    args = ("import-csv", tmp_path / "in", tmp_path / "people", "--encoding", "latin-1")
    with pytest.raises(ValueError, match="record 2 has surplus cells"):
        run(*args, "--strict")
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    for _ in range(2):
        report = run(*args)
    assert [report[name] for name in ("records_read", "rows", "rejected_records")] == [
        3,
        2,
        1,
    ]
    people = [(1, "Zoë\nB", 1.0), (3, " Muñoz ", 2.5)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/people"), people)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/people_rejected"), [(2, "wide,big,")]
    )


@pytest.mark.parametrize(
    "accounts, warning",
    [
        (None, "is missing"),
        ({"error": {"message": "no access"}}, "failed at page 1 (no access)"),
        ({"data": []}, "is empty"),
    ],
)
def test_unusable_listing_skips_only_dependent_feeds(
    run, tmp_path, caplog, accounts, warning
):
    def write_responses(folder, *responses):
        records = [
            dict(
                request_id=n, feed=feed, parent_id="7", page_no=1, body=json.dumps(body)
            )
            for n, (feed, body) in enumerate(responses)
        ]
        write_file(
            tmp_path / "in" / folder / "1.json", "\n".join(map(json.dumps, records))
        )

    item = {
        "id": "1",
        "created_time": "2024-05-01T07:00:00+0000",
        "shares": {"count": 4},
    }
    write_responses(
        "responses", ("page_posts", {"data": [item]}), ("campaigns", {"data": [item]})
    )
    write_responses("pages", (None, {"data": [{"id": "7", "name": "Seven"}] * 2}))
    if accounts is not None:
        write_responses("ad_accounts", (None, accounts))
    report = run("social-flow", tmp_path / "in", tmp_path / "out")
    assert set(report["reports"]) == {"own_posts", "page_posts"}
    assert f"ad_accounts {warning}; skipping campaigns" in caplog.text
    summary = read_output(tmp_path / "out/reports/page_posts_summary")[1]
    assert summary == [["Seven", "1", "0", "0", "4", "4.0"]]


def test_online_sales_from_csv_match_table_query(spark, run, folders, tmp_path):
    write_csv(
        read_dataset(spark, folders["awkward"], "online_sales"), f"{tmp_path}/raw"
    )
    run("clean-online-sales", tmp_path / "raw", tmp_path / "out")
    assert_csv_matches(
        spark,
        tmp_path / "out",
        QUERIES["online_sales_clean"](spark, folders["awkward"]),
    )


def test_sales_dashboard_applies_grain_and_ranking_options(
    spark, run, folders, tmp_path
):
    folder = folders["supplied"]
    run("query", "online_sales_clean", folder, tmp_path / "clean")
    options = ("--grain", "year", "--top", 3, "--rank-by", "profit")
    run("sales-dashboard", tmp_path / "clean", tmp_path / "out", *options)
    trend_df = QUERIES["sales_trend"](spark, folder, "year")
    assert_csv_matches(spark, tmp_path / "out/sales_trend", trend_df)
    top_products_df = QUERIES["top_products"](spark, folder, 3, "profit")
    assert_csv_matches(spark, tmp_path / "out/top_products", top_products_df)


def test_store_orders_from_latin_1_csv_match_table_query(spark, run, folders, tmp_path):
    raw_df = read_dataset(spark, folders["supplied"], "store_orders").orderBy("line_id")
    orders_pdf = raw_df.drop("line_id").withColumnsRenamed(STORE_HEADERS).toPandas()
    # The later file is the larger one, which Spark would read first.
    for name, part in {
        "orders_9.csv": orders_pdf[:1000],
        "orders_10.csv": orders_pdf[1000:],
    }.items():
        write_file(tmp_path / "raw" / name, part.to_csv(index=False), "latin-1")
    report = run("clean-store-orders", tmp_path / "raw", tmp_path / "out")
    expected_df = QUERIES["store_orders_clean"](spark, folders["supplied"])
    assert (
        report["columns"] == list(STORE_HEADERS.values())
        and report["rejected_rows"] > 0
    )
    assert_csv_matches(
        spark, tmp_path / "out", expected_df.withColumnsRenamed(STORE_HEADERS)
    )

    run("group-customers", tmp_path / "raw", tmp_path / "customers")
    assert_csv_matches(
        spark,
        tmp_path / "customers",
        QUERIES["customer_identity_groups"](spark, folders["supplied"]),
    )
    errors = run("forecast-sales", tmp_path / "raw", tmp_path / "forecast", 2024)
    assert 0 < errors["forecast_error"] < errors["baseline_error"]


def test_files_and_tables_are_profiled_and_imported(spark, run, tmp_path, table_name):
    source = write_file(
        tmp_path / "a.csv", "Day,Boxes\n25/1/2024,1\n3/4/2024,\n3/4/2024,\nsoon,2\n"
    )
    profile = run("profile", source)
    assert (profile["rows"], profile["duplicate_rows"], len(profile["sample"])) == (
        4,
        1,
        3,
    )
    assert profile["columns"]["boxes"] == {"type": "bigint", "nulls": 2}
    assert [
        column["text_cells"] for column in run("infer-types", source)["columns"]
    ] == [4, 0]
    run("import-csv", source, table_name("days"))
    table_profile = run("profile", table_name("days"), "--is-table")
    assert table_profile["columns"]["day_parsed"] == {"type": "date", "nulls": 1}


def test_landed_responses_produce_flat_files_and_reports(spark, run, folders, tmp_path):
    landing_dir = folders["supplied"]
    assert all(run("extract-feeds", landing_dir, tmp_path / "flat")["written"].values())
    for name, columns in FLAT_FILE_COLUMNS.items():
        assert read_output(tmp_path / "flat" / name)[0] == list(columns)
    assert_csv_matches(
        spark,
        tmp_path / "flat/failed_requests",
        QUERIES["feed_failed_requests"](spark, landing_dir),
    )

    report = run("transform-feeds", tmp_path / "flat", tmp_path / "reports")
    run("summarize-pages", landing_dir, tmp_path / "direct")
    assert len(list((tmp_path / "reports").iterdir())) == 12
    assert report["contacts"]["steps"][0]["rows_removed"] > 0
    assert_csv_matches(
        spark,
        tmp_path / "reports/contacts_transform",
        QUERIES["contacts_transform"](spark, landing_dir),
    )
    for folder in ("reports", "direct"):
        summary_path = tmp_path / folder / "page_posts_summary"
        assert_csv_matches(
            spark, summary_path, QUERIES["feed_to_page_summary"](spark, landing_dir)
        )


def test_transform_feeds_skips_missing_files_and_writes_outputs_for_empty_files(
    run, tmp_path, caplog
):
    write_file(
        tmp_path / "flat/own_posts.csv", ",".join(FLAT_FILE_COLUMNS["own_posts"]) + "\n"
    )
    posts = [
        f'Page,1,{day},"hello,\n""you""",2020-05-0{day}T00:00:00+0000,5,x,1'
        for day in (1, 2, 3)
    ]
    write_file(
        tmp_path / "flat/page_posts.csv",
        "\n".join([",".join(FLAT_FILE_COLUMNS["page_posts"]), *posts]),
    )
    date_range_args = ("--date-from", "2020-05-02", "--date-to", "2020-05-03")
    report = run(
        "transform-feeds", tmp_path / "flat", tmp_path / "out", *date_range_args
    )

    assert report["own_posts"]["outputs"] == {
        "own_posts_transform": 0,
        "own_posts_daily_summary": 0,
    }
    assert (
        set(report) == {"own_posts", "page_posts"}
        and "campaigns.csv is missing" in caplog.text
    )
    (step,) = report["page_posts"]["steps"]
    assert (step["rows_before"], step["rows_after"]) == (3, 2)
    assert read_output(tmp_path / "out/own_posts_transform")[0][-2:] == [
        "has_text",
        "date",
    ]
    assert read_output(tmp_path / "out/page_posts_summary")[1] == [
        ["Page", "2", "10", "0", "2", "6.0"]
    ]


def test_all_metrics_option_pivots_every_input_metric(run, tmp_path):
    insights = (
        "page_name,metric,value,end_time\nPage,page_views,3,2024-05-01T07:00:00+0000\n"
    )
    write_file(tmp_path / "flat/page_insights.csv", insights)
    run("transform-feeds", tmp_path / "flat", tmp_path / "out", "--all-metrics")
    header, records = read_output(tmp_path / "out/insights_pivot")
    assert (header[2:], records) == (["page_views"], [["Page", "2024-05-01", "3.0"]])


def test_admissions_pipeline_from_raw_table_to_dashboard(
    spark, run, folders, tmp_path, table_name
):
    folder = folders["supplied"]
    raw_table, clean_table, standardized_table = map(
        table_name, ("raw", "clean", "standard")
    )
    open_table(spark, raw_table).replace(read_dataset(spark, folder, "admissions"))
    with pytest.raises(ValueError, match="untouched"):
        run("clean-admissions", raw_table, raw_table)
    findings = run(
        "check-admissions", raw_table, tmp_path / "findings", "--max-age", 90
    )
    assert (
        findings["duplicates"]
        == QUERIES["admissions_duplicates"](spark, folder).count()
    )
    assert (
        findings["out_of_range"]
        > QUERIES["admissions_out_of_range"](spark, folder).count()
    )
    for _ in range(2):
        run("clean-admissions", raw_table, clean_table)
        run("standardize-admissions", clean_table, standardized_table)
    assert_same_rows(
        open_table(spark, raw_table).read(), read_dataset(spark, folder, "admissions")
    )
    assert_same_rows(
        open_table(spark, standardized_table).read(),
        QUERIES["admissions_standardize"](spark, folder),
    )

    run(
        "admissions-dashboard",
        standardized_table,
        tmp_path / "acute",
        "--admission-types",
        "emergency",
        "URGENT",
    )
    acute_df = QUERIES["admission_kpis_sliced"](spark, folder).filter(
        "selection = 'acute'"
    )
    assert_csv_matches(spark, tmp_path / "acute/kpis", acute_df.drop("selection"))
    assert (
        run("score-risk", standardized_table, tmp_path / "risk", "2024-01-01")["auc"]
        > 0.6
    )


def test_layoffs_are_staged_and_cleaned_with_custom_rules(
    spark, run, folders, tmp_path, table_name
):
    raw_table, clean_table = map(table_name, ("raw", "clean"))
    open_table(spark, raw_table).replace(
        read_dataset(spark, folders["awkward"], "layoffs")
    )
    staging_report = run("stage-layoffs", raw_table, table_name("staging"))
    run(
        "clean-layoffs",
        raw_table,
        clean_table,
        "--company-industries",
        '{"acme": "Anvils"}',
        "--backfill",
    )
    assert (
        open_table(spark, clean_table)
        .read()
        .filter("company = 'ACME'")
        .first()
        .industry
        == "Anvils"
    )
    industries_json = json.dumps(COMPANY_INDUSTRIES)
    cleaning_report = run(
        "clean-layoffs", raw_table, clean_table, "--company-industries", industries_json
    )
    assert (
        cleaning_report["clean_rows"]
        == staging_report["rows"] - staging_report["surplus_copies"]
    )
    assert_same_rows(
        open_table(spark, clean_table).read(),
        QUERIES["layoffs_clean"](spark, folders["awkward"]),
    )
    searches = {
        "layoffs_company_lookup": ["--equals", "Lodgequil", "vapelorn"],
        "layoffs_prefix_search": ["--prefix", "ZINDREL"],
        "layoffs_missing_industry": ["--column", "industry", "--missing"],
    }
    for query, options in searches.items():
        assert (
            run("search-layoffs", clean_table, tmp_path / "found", *options)["rows"] > 0
        )
        assert_csv_matches(
            spark, tmp_path / "found", QUERIES[query](spark, folders["awkward"])
        )
    assert run("cluster-companies", clean_table, tmp_path / "names") == {"names": 12}


def test_stream_ingests_csv_files_and_exports_results(spark, run, folders, tmp_path):
    write_csv(
        read_dataset(spark, folders["awkward"], "posts").repartition(2),
        f"{tmp_path}/in",
    )
    run(
        "stream",
        "engagement",
        tmp_path / "in",
        tmp_path / "state",
        "--file-format",
        "csv",
    )
    run("export-stream", "engagement", tmp_path / "state", tmp_path / "out")
    expected_count = run(
        "query", "page_posts_transform", folders["awkward"], tmp_path / "detail"
    )["rows"]
    assert (
        sum(int(record[2]) for record in read_output(Path(tmp_path, "out"))[1])
        == expected_count
        > 0
    )
