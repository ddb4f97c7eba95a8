"""Check the exact corpus queries against their DuckDB SQL equivalents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_matches_sql, dataset
from tidymill.llm import duckdb_sql, queries

SQL_BY_QUERY = {
    queries.exact_top_k: duckdb_sql.EXACT_TOP_K,
    queries.line_dedup: duckdb_sql.LINE_DEDUP,
    queries.jaccard_join: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.suffix_array_dedup: duckdb_sql.SUFFIX_DEDUP,
    queries.substring_dedup: duckdb_sql.SUBSTRING_DEDUP,
}


def make_borderline_texts() -> list[str | None]:
    """Generate synthetic texts on both sides of each operator's threshold."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab " * 80, "é" * 120]
    texts += [f"{n}\n {'Footer' if n % 2 else 'FOOTER'}\r\nÉté" for n in range(9)] + [
        "footer\nété"
    ]
    for words in (generate_words(rng, 34), generate_words(rng, 35)):
        texts += [" ".join(["one", *words]), "\t".join([*words, "two"])]
    for length in (99, 100):
        shared = "".join(rng.choices("abcdefgh", k=length))
        texts += [f"<{shared}>", f"({shared})", f"{shared}é", f"{shared}è"]
    for prefix_length in (83, 84):
        words = generate_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:prefix_length]).upper()]
    return texts


@pytest.fixture(scope="module", params=["supplied", "borderline"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "supplied":
        return dataset("sf0.01")
    path = tmp_path_factory.mktemp("corpus")
    texts = make_borderline_texts()
    vectors = [[n % 3 - 1.0, n % 5 / 7] for n in range(301)]
    vectors[99:103] = [[0.0, 0.0], None, [None, 1.0], [float("inf"), 1.0]]
    vectors[200] = [float("nan"), 1.0]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder), SQL_BY_QUERY[query], folder, ["documents", "embeddings"]
    )
