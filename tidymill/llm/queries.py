"""Queries that run each corpus operator on a full dataset table and report counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm import bpe
from tidymill.llm.embedding_dedup import dedup_embeddings
from tidymill.llm.jaccard_join import jaccard_groups
from tidymill.llm.language_id import fit_language_model, identify_languages
from tidymill.llm.line_dedup import dedup_lines
from tidymill.llm.packing import tokenize_and_split, pack_pieces
from tidymill.llm.substring_dedup import dedup_substrings
from tidymill.llm.suffix_dedup import dedup_suffixes
from tidymill.llm.support.tokens import resolve_tokenizer_path
from tidymill.llm.token_files import read_token_files, write_token_files
from tidymill.llm.top_k import top_k_inner_products
from tidymill.sources.storage import create_scratch_folder
from tidymill.sources.tables import read_dataset

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.93), group and keep flag."""
    embeddings = read_dataset(spark, sf_dir, "embeddings")
    return dedup_embeddings(embeddings, threshold=0.93).select("vec_id", "group.*")


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for every 100th vector."""
    embeddings = read_dataset(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    matches = top_k_inner_products(
        queries, embeddings, k=10, scale=1024, exclude_self=True
    )
    return matches.withColumnRenamed("item_id", "vec_id")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, sf_dir), resolve_tokenizer_path(WORD_VOCABULARY)
    ).select(
        "doc_id",
        "encoded.n_tokens",
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.text", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that occur in 10 or more documents."""
    return dedup_lines(
        _read_texts(spark, sf_dir), min_documents=10, min_length=1
    ).select(
        "doc_id",
        "deduplicated.n_lines",
        "deduplicated.n_dropped",
        _sha256(F.col("deduplicated.text")).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document piece in a 4096-token training sequence."""
    pieces = tokenize_and_split(
        _read_texts(spark, sf_dir),
        resolve_tokenizer_path(WORD_VOCABULARY),
        1,
        capacity=4096,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and group at a Jaccard threshold of 0.8."""
    groups = jaccard_groups(_read_texts(spark, sf_dir), threshold=0.8, shingle_words=5)
    return groups.select("doc_id", "group.*")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    return dedup_suffixes(_read_texts(spark, sf_dir), min_length=100).select(
        "doc_id",
        "deduplicated.n_bytes",
        "deduplicated.n_removed",
        F.size("deduplicated.spans").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bit-packed token files and read back each document's position and token checksum."""
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(
        _read_texts(spark, sf_dir),
        folder,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        end_id=0,
    )
    tokens = read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_dataset(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        "identified.score",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing words covered by a duplicated 35-word window."""
    return dedup_substrings(
        _read_texts(spark, sf_dir), window=35, keep_spacing=False
    ).select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        _sha256(F.col("deduplicated.text")).alias("kept_sha256"),
    )
