"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

import pytest

from tests.support import assert_same_rows, dataset, evaluate, make_frame
from tidymill.operators.date_layouts import profile_date_columns
from tidymill.plans.admissions.cleaning import age_bracket
from tidymill.plans.catalog import discover_queries
from tidymill.sources.tables import read_dataset


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on one table of rows; omitted fields default to null."""

    def run_query(query: str, table: str, rows: list[dict]):
        schema = read_dataset(spark, dataset("sf0.001"), table).schema.toDDL()
        make_frame(spark, schema, rows).write.parquet(
            f"{tmp_path}/{query}/{table}.parquet"
        )
        return discover_queries()[query](spark, f"{tmp_path}/{query}")

    return run_query


def ledger_lines(*rows: dict) -> list[dict]:
    defaults = {"export_no": 1, "category": "rent", "transaction_type": "bill"}
    return [
        defaults | {"line_id": line_id} | overrides
        for line_id, overrides in enumerate(rows, 1)
    ]


def test_campaign_summaries_average_ratios_of_eligible_campaigns(answer):
    defaults = dict(
        account_name="A", objective="REACH", status="ACTIVE", campaign_id="c"
    )
    defaults["start_time"] = "2024-06-01T00:00:00+0000"
    rows = [
        defaults | dict(impressions="10", clicks="1", spend="2.50", reach="4"),
        defaults
        | dict(
            status="PAUSED", campaign_id=None, impressions="0", clicks="0", spend="1"
        ),
        defaults
        | dict(
            status="COMPLETED",
            objective="reach",
            impressions="3",
            clicks="1",
            spend="1",
        ),
        defaults | dict(status="ARCHIVED", impressions="99"),
        defaults | dict(start_time="2025-12-31T00:00:01+0000", impressions="99"),
        defaults | dict(start_time="2024-01-01T00:59:59+0100", impressions="99"),
    ]
    assert_same_rows(
        answer("campaigns_by_objective", "campaigns", rows),
        [
            ("REACH", 1, 3.5, 10, 1, 4, 5.0, 1.25, 125.0),
            ("reach", 1, 1.0, 3, 1, 0, 33.33, 1.0, 333.33),
        ],
    )
    mean_click_rate = (10 + 0 + 33.3333) / 3
    by_account = answer("campaigns_by_account", "campaigns", rows)
    assert_same_rows(by_account, [("A", 2, 4.5, 13, 2, mean_click_rate)])


def test_age_bracket_boundaries(spark):
    brackets = {
        1: "1-20",
        20: "1-20",
        21: "21-30",
        30: "21-30",
        31: "31-40",
        40: "31-40",
    }
    brackets |= {
        41: "41-50",
        50: "41-50",
        51: "51-60",
        60: "51-60",
        61: "61-70",
        70: "61-70",
    }
    brackets |= {71: "71-80", 80: "71-80"} | dict.fromkeys([81, 0, -1, None], "80+")
    assert evaluate(spark, age_bracket, brackets, "int") == list(brackets.values())


def test_only_exact_null_tokens_are_read_as_null(answer):
    spreadsheet_tokens = (
        "#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|NaN|nan"
    )
    null_tokens = (
        f"| |  |   |-|N/A|n/a|NA|NULL|null|None|none|{spreadsheet_tokens}".split("|")
    )
    non_null_values = ["    ", " N/A", "Nan", "NONE", "na", "--", "007"]
    lines = ledger_lines(*({"name": value} for value in null_tokens + non_null_values))
    result_df = answer("ledger_read_null_tokens", "ledger_exports", lines).orderBy(
        "line_id"
    )
    assert [row.name for row in result_df.collect()] == [None] * 24 + non_null_values


def test_only_unreconciled_balances_are_reported_as_breaks(answer):
    lines = ledger_lines(
        dict(amount="0.10", balance="99.20"),
        dict(amount="5", balance="77", category="wages"),
        dict(amount="0.10", balance="99.30"),
        dict(amount="($1.00)", balance="98.31"),
        dict(amount="7", balance="7"),
        dict(amount="1", balance="oops"),
        dict(amount="1", balance="50"),
        dict(amount="1", balance="49"),
        dict(amount="1", balance="3", export_no=2),
    )
    assert_same_rows(
        answer("ledger_balance_breaks", "ledger_exports", lines),
        [
            (4, 1, "Rent", None, 99.3, -1.0, 98.31, 0.01),
            (8, 1, "Rent", None, 50.0, 1.0, 49.0, -2.0),
        ],
    )


def test_amounts_roll_up_to_every_ancestor(answer):
    amounts = {
        "A": "1",
        " A : B ": "20",
        "A::B:C": "300",
        "A:B": None,
        "a": "4",
        ":": "9",
    }
    lines = ledger_lines(
        *(dict(item_split_account=path, amount=amounts[path]) for path in amounts)
    )
    assert_same_rows(
        answer("ledger_account_rollup", "ledger_exports", lines),
        [
            (1, "A", 1, 4, 321.0, 1.0),
            (1, "A:B", 2, 3, 320.0, 20.0),
            (1, "A:B:C", 3, 1, 300.0, 300.0),
            (1, "a", 1, 1, 4.0, 4.0),
        ],
    )


def test_infers_day_month_order_from_all_values(spark):
    values = (
        ["25/4/2022"] * 3
        + ["4/25/2022"]
        + ["3/4/2022"] * 2
        + ["4/4/2022", "2022-04-03"]
    )
    values += ["31/2/2022", "soon", " ", None]
    df = make_frame(
        spark, "day string, note string", [(value, "text") for value in values]
    )
    assert_same_rows(
        profile_date_columns({"file": df}),
        [("file", "day", 10, 3, 1, 2, 2, "day_first")],
    )
