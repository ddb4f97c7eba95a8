"""Small test corpora. All texts are synthetic, and malformed or unusual ones are intentional."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import dataset, make_frame

TEXTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
# Column names the operators use internally, plus some that require quoting.
CLASHING_NAMES = [
    *"variant ranges anchors size count key keep_flips fingerprint digest_high length id".split(),
    *"component_id n_links vector score shard position start ids offset _0 _1 _salt".split(),
    "a.b",
    "two words",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \x0b\x0c\r",
    "x",
    "1234 !!! 5,6",
    "a\x00b \x00",
    "no\u00a0break \u2003 wide\u3000 \u0085 spaces\u00a0 \n end",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \u0301 ﬁ",
    "日本語のテキスト。 😀👩\u200d👩\u200d👧 done",
    "it's we'LL 'd.'s a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    "ab " * 400,
]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate synthetic words, some with multi-byte characters."""
    return [
        f"{'wäé語'[n % 4]}{n:x}"
        for n in (rng.randrange(vocabulary) for _ in range(n_words))
    ]


def make_overlapping_corpus(seed: int, documents: int = 120) -> list[tuple]:
    """Build documents from shared passages, including edge-case texts, ids and duplicates."""
    rng = random.Random(seed)
    passages = [
        generate_words(rng, rng.choice([8, 20, 34, 35, 36, 90])) for _ in range(12)
    ]
    texts = []
    for _ in range(documents):
        words = []
        for _ in range(rng.randrange(1, 5)):
            passage = passages[0] if rng.random() < 0.3 else rng.choice(passages)
            words += passage[rng.choice([0, 0, 1, 5]) :] + generate_words(
                rng, rng.choice([0, 1, 30])
            )
        texts.append(
            "".join(word + rng.choice([" "] * 60 + ["\n", "  "]) for word in words)
        )
    texts += [*EDGE_CASE_TEXTS, texts[0], texts[1]]
    ids = rng.sample(range(-50, 10**12, 10**9 + 7), len(texts))
    rows = list(zip(ids, texts))
    unique_text = " ".join(generate_words(rng, 60))
    return rows + [
        (3, unique_text),
        (3, unique_text),
        (ids[4], texts[5] + " more"),
        (None, texts[2]),
    ]


def make_documents_frame(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        make_frame(spark, TEXTS_SCHEMA, rows).repartition(partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_results(df: DataFrame, output_col: str) -> list[tuple]:
    """Collect ``(doc_id, text, result)`` tuples and assert that the extra columns are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return [(row["doc_id"], row["text"], row[output_col]) for row in rows]


def read_table_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read columns of a supplied table without Spark."""
    data = pq.read_table(f"{dataset(scale)}/{table}.parquet", columns=list(columns))
    return list(zip(*data.to_pydict().values()))


def make_clustered_vectors(
    seed: int, sizes: list[int], noise: float, dimension: int = 24
) -> np.ndarray:
    """Generate vector clusters of the given sizes around random centroids, with varying norms."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.standard_normal((len(sizes), dimension)), sizes, axis=0)
    vectors = centroids + noise * rng.standard_normal(centroids.shape)
    return vectors * rng.lognormal(0, 0.5, (len(vectors), 1))
