"""Synthetic test dataset in which nearly every value is an edge case."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import RAW_TABLES, dataset

BLANK_VALUES = [None, "", " ", "    ", "\t", "\xa0"]
LABELS = [
    *BLANK_VALUES,
    *(
        "Café",
        "CAFE",
        "cafe ",
        " café",
        "o'neil  mc-RAE",
        "70% dark 3d",
        "\tnew\u2003zealand\n",
    ),
    *(
        "x X x",
        "A",
        "Ångström",
        "Nan",
        "N/A",
        " N/A",
        "a,b",
        'say "hi"',
        "back\\",
        "two\r\nlines",
    ),
]
DATES = [
    *BLANK_VALUES,
    *(
        "3/4/2022",
        "03/04/2024",
        "12/12/2023",
        "1/13/2024",
        "13/1/2024",
        "2/29/2024",
        "29/2/2023",
    ),
    *(
        "4-3-2022",
        "2024-03-10",
        " 2023-11-05\xa0",
        "2024-3-1",
        "3/4/22",
        "3/4-2022",
        "1/1/0000",
    ),
    *(
        "1/1/0150",
        "12/31/9999",
        "003/4/2022",
        "44927",
        "soon",
        "3/4/2022 10:00",
        "٣/٤/٢٠٢٢",
    ),
]
NUMBERS = [
    *BLANK_VALUES,
    *(
        "0",
        "1",
        "3",
        "128",
        "007",
        "+5",
        "-3.7",
        "12.",
        ".5",
        "1e2",
        "1E-2",
        "\xa012 ",
        "0.125",
    ),
    *(
        "1.015",
        "2.675",
        "-0.001",
        "1,204",
        "1.2K",
        "1d",
        "nan",
        "Infinity",
        "1e999",
        "0x1F",
        "--1",
    ),
]
MONEY = [
    *NUMBERS,
    "$1,234.50",
    "-$5",
    "$ 12",
    "$",
    "(45.00)",
    "($1,000.50)",
    "(-5)",
    "12.50 CR",
]
DOUBLES = [None, 0.0, -0.0, 0.125, 1.015, 2.675, -19.999, 100.0, 123456789.125]
DOUBLES_WITH_NON_FINITE = [*DOUBLES, float("nan"), float("inf"), float("-inf")]
TIMES = [
    *BLANK_VALUES,
    *(
        "2024-01-01T00:00:00+0000",
        "2024-01-01T07:59:59+0800",
        "2023-12-31T19:00:00-0500",
    ),
    *(
        "2025-12-31T00:00:00+0000",
        "2025-12-31T00:00:01+0000",
        "2024-03-10T02:30:00+0000",
    ),
    *(
        " 2024-11-03T14:00:00+0530\t",
        "2024-06-01T00:10:00-0030",
        "2024-02-30T10:00:00+0000",
    ),
    *("2024-06-01T25:00:00+0000", "2024-06-01T10:00:00Z", "2024-06-01T10:00:00+08:00"),
    "2024-06-01",
]
IDS = [None, "", " ", "7", "007", "7 ", "EFT", "eft", *map(str, range(20, 60))]
ACCOUNTS = [
    *BLANK_VALUES,
    "Cash",
    "cash",
    "A:B:C",
    " A : B ",
    "A::B",
    ":A",
    "A:",
    ":",
    "A:B\n:C",
]
COMPANIES = [
    *BLANK_VALUES,
    *(
        "Lodgequil",
        " LODGEQUIL",
        "lodgéquil",
        "Lodgequill",
        "Lodgeqil",
        "\tLodgequil",
        "Vapelörn",
    ),
    *("Zindrel", "zindrél labs", "Azindrel", "abcde", "abcdef", "abcdeg", "abcdefg"),
    *("Acme", "ACME"),
]
_LEDGER_TEXT_POOLS = {
    "category": [None, "-", "    ", "rent", "Rent ", "WAGES", "Total for rent"],
    "transaction_type": [None, "none", "\t", "invoice", " Transaction type"],
    "num": IDS,
    "item_split_account": ACCOUNTS,
}
_POST_VALUE_POOLS = {
    "created_time": TIMES,
    **dict.fromkeys(["likes", "comments", "shares"], NUMBERS),
}
_PARSEABLE_DATES = ["3/4/2022", "25-12-2023", "2024-02-29", None] * 12

# Values to sample for each column. Text columns not listed here default to LABELS.
VALUE_POOLS = {
    "shipments": {
        "date": DATES + _PARSEABLE_DATES,
        "amount": MONEY,
        "boxes_shipped": NUMBERS,
    },
    "online_sales": {
        "order_date": DATES,
        "quantity": [None, 0, -2, 5],
        "sales": DOUBLES_WITH_NON_FINITE,
        "profit": DOUBLES_WITH_NON_FINITE,
    },
    "store_orders": {
        "row_id": [None, *range(400)],
        "order_id": IDS,
        "customer_id": [*IDS, *map(str, range(100, 300))],
        "order_date": DATES + _PARSEABLE_DATES,
        "ship_date": DATES + _PARSEABLE_DATES,
        "postal_code": [
            None,
            float("nan"),
            0.0,
            -0.5,
            5401.0,
            5401.9,
            90210.0,
            12.0,
            13.0,
        ],
        "sales": DOUBLES_WITH_NON_FINITE,
    },
    "ledger_exports": {
        **_LEDGER_TEXT_POOLS,
        "export_no": [-1, 2, 7],
        "transaction_date": [*DATES, "TRANSACTION DATE", "transaction_date"],
        "amount": MONEY,
        "balance": MONEY,
    },
    "ledger_target": {
        **_LEDGER_TEXT_POOLS,
        "num": [*IDS, *map(str, range(100, 140))],
        "transaction_date": [
            None,
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(1500, 1, 1),
        ],
        "amount": [None, 0.0, -19.99, 0.1, 1e10, 0.0001],
        "balance": DOUBLES,
        "run_timestamp": [datetime(2024, 3, 10, 2, 30, 5, 999999)],
    },
    "admissions": {
        **dict.fromkeys(
            ["blood_type", "doctor", "hospital", "medication"], ["Élan", None]
        ),
        "age": [None, -1, 0, 1, 20, 21, 30, 80, 81, 120, 121],
        "medical_condition": [
            None,
            "",
            " ",
            "anemia",
            "ANÉMIA",
            "heart FAILURE ",
            "post-VIRAL x",
        ],
        "admission_type": [None, "", "elective", "Urgent ", "émergency"],
        "insurance_provider": [
            None,
            "",
            "Médivarn",
            "MEDIVARN",
            "medivarn ",
            "zandorcare",
        ],
        "test_results": [None, "", " ABNORMAL", "Abnormál", "normal", "Inconclusive"],
        "date_of_admission": DATES,
        "discharge_date": DATES,
        "billing_amount": DOUBLES,
        "room_number": [None, 1],
    },
    "layoffs": {
        "company": COMPANIES,
        "industry": [
            None,
            "",
            " ",
            "crypto currency",
            "CRŸPTO",
            " Crypto",
            "Rétail",
            "retail",
        ],
        "country": [None, "United States.", "united states", " United States", "Perú"],
        "date": DATES,
        "total_laid_off": [None, 5],
        "funds_raised_millions": [None, 0],
    },
    "posts": {"feed": ["own_posts", "page_posts", "other"], **_POST_VALUE_POOLS},
    "page_insights": {
        "metric": [
            None,
            "page_reach",
            " page_reach",
            "PAGE_REACH",
            "page_fans",
            "other",
        ],
        "value": NUMBERS,
        "end_time": TIMES,
    },
    "campaigns": {
        **dict.fromkeys(
            ["daily_budget", "lifetime_budget", "spend", "ctr", "cpc"], NUMBERS
        ),
        **dict.fromkeys(["impressions", "clicks", "reach"], NUMBERS),
        "status": [None, "ACTIVE", " PAUSED\t", "COMPLETED", "active", "DELETED"],
        "start_time": TIMES,
    },
    "vendor_bills": {
        "issued": [
            *DATES,
            "24.03.2024",
            "3.24.2024",
            "3.4.2024",
            "31.2.2024",
            "1.2/2024",
        ],
        "due": [
            *BLANK_VALUES,
            "Jan 2, 2025",
            "2 JANUARY 2025",
            "june 31, 2024",
            "Sept 2, 2025",
        ],
        "posted": [
            *DATES,
            "2025-01-02 23:59:59",
            "2025-01-02 24:00:00",
            "2025-01-02 00:00:60",
        ],
        "paid": [*DATES, "1/2/25", "12/31/99", "2/29/00", "2/29/01", "1/2/025"],
        "received_at": [*TIMES, "2024-03-10T02:30:00", "2024-06-01T10:00:00z"],
    },
}


def _random_json_item(rng: random.Random):
    def sample_fields(**pools):
        return {
            name: rng.choice(values)
            for name, values in pools.items()
            if rng.random() < 0.8
        }

    counts = [None, 0, 12, -3, "12", 1.5, True, [1], 10**30]
    metrics = sample_fields(impressions=NUMBERS, clicks=[None, "3", 4], spend=NUMBERS)
    item = sample_fields(
        id=[*IDS, 12],
        name=LABELS,
        message=[*LABELS, "an error 🎉"],
        story=LABELS,
        status=LABELS,
        created_time=TIMES,
        likes=[None, "many", {"summary": sample_fields(total_count=counts)}],
        comments=[
            [],
            {"summary": None},
            {"summary": sample_fields(total_count=counts)},
        ],
        shares=[7, sample_fields(count=counts)],
        values=[
            None,
            "none",
            [],
            [sample_fields(value=[None, 12, "12", "x"], end_time=TIMES), None, 3],
        ],
        insights=[
            None,
            {"data": []},
            {"data": [metrics, {"clicks": "99"}]},
            {"data": [5]},
        ],
    )
    return rng.choice([item] * 12 + [None, 5, '{"id": "in a string"}', [item]])


def _random_json_body(rng: random.Random) -> str | None:
    page = {"data": [_random_json_item(rng) for _ in range(rng.randrange(5))]}
    text = json.dumps(page, ensure_ascii=rng.random() < 0.5)
    non_errors = [
        "{}",
        '{"data": "x"}',
        '{"data": {"id": 1}}',
        json.dumps(page | {"error": None}),
    ]
    errors = [
        json.dumps(page | {"error": e})
        for e in ({"message": "slow down"}, {}, "x", False)
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        "<html>",
        "{'a': 1}",
        text[:-1],
        text + " x",
        text * 2,
    ]
    return rng.choice([text, f" {text}\n"] * 50 + non_errors + errors + malformed)


def _generate_responses(rng: random.Random, count: int) -> list[dict]:
    feeds = ["own_posts", "page_posts", "insights", "campaigns", "contacts", "other"]
    page_keys = {(rng.randrange(count // 4), rng.randrange(1, 9)) for _ in range(count)}
    return [
        {
            "request_id": request_id,
            "page_no": page_no,
            "feed": rng.choice(feeds),
            "parent_id": rng.choice(IDS),
            "fetched_at": datetime(2026, 3, 8, 2)
            + timedelta(seconds=rng.random() * 3600),
            "body": _random_json_body(rng),
        }
        for request_id, page_no in sorted(page_keys)
    ]


def _perturb_strings(row: dict, rng: random.Random) -> dict:
    transforms = [str.upper, str.lower, str, lambda text: text.replace("é", "e")]
    return {
        name: rng.choice(transforms)(v) if isinstance(v, str) else v
        for name, v in row.items()
    }


def _rows(table: str, columns: list[str], count: int, rng: random.Random) -> list[dict]:
    if table == "feed_owners":
        owners = IDS[1:30] if count else []
        return [
            {"owner_id": owner, "kind": "page", "name": rng.choice(LABELS)}
            for owner in owners
        ]
    if table == "feed_responses":
        rows = _generate_responses(rng, count)
    else:
        pools = {name: VALUE_POOLS[table].get(name, LABELS) for name in columns}
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
    rows += rng.choices(rows, k=count // 5)
    if table in ("admissions", "layoffs") and count:
        rows += [
            _perturb_strings(row, rng) for row in rng.choices(rows, k=count // 2)
        ] + [{}, {}]
    if "line_id" in columns:
        line_ids = rng.sample(range(-(2**17), 2**18), len(rows))
        rows = [row | {"line_id": line_id} for row, line_id in zip(rows, line_ids)]
    rng.shuffle(rows)
    return rows


def write_edge_case_dataset(folder: Path, rows: int, seed: int = 1) -> str:
    """Write each raw table with roughly ``rows`` rows, using the supplied dataset's schemas."""
    rng = random.Random(seed)
    for table in RAW_TABLES:
        schema = pq.read_schema(f"{dataset('sf0.001')}/{table}.parquet")
        records = pa.Table.from_pylist(_rows(table, schema.names, rows, rng), schema)
        pq.write_table(records, folder / f"{table}.parquet", row_group_size=100)
    return str(folder)
