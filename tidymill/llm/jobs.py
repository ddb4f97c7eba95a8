"""CLI commands for the corpus operators. Each reads Parquet; its output path must not exist."""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.cli import add_commands, print_report
from tidymill.functions.aggregates import sum_or_zero
from tidymill.llm import bpe
from tidymill.llm.embedding_dedup import dedup_embeddings
from tidymill.llm.jaccard_join import jaccard_groups
from tidymill.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from tidymill.llm.line_dedup import dedup_lines
from tidymill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tidymill.llm.substring_dedup import dedup_substrings
from tidymill.llm.suffix_dedup import dedup_suffixes
from tidymill.llm.support.tokens import TOKEN_ID_DTYPE
from tidymill.llm.token_files import write_token_files
from tidymill.llm.top_k import top_k_inner_products
from tidymill.session import get_session
from tidymill.sources.storage import path_exists


def _write(rows: DataFrame, output: str, **metrics: Column) -> dict:
    """Write Parquet and compute metrics from the written files to avoid rerunning the operator."""
    rows.write.parquet(output)
    agg_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return rows.sparkSession.read.parquet(output).agg(*agg_exprs).first().asDict()


def label_languages(
    spark: SparkSession, documents: str, output: str, labelled: str
) -> dict:
    """Add each document's language, using a model trained on labelled ``text`` and ``lang``."""
    model = fit_language_model(spark.read.parquet(labelled))
    df = identify_languages(spark.read.parquet(documents), model)
    is_undetermined = F.col("identified.language") == UNDETERMINED
    return _write(df, output, undetermined=F.count_if(is_undetermined))


def remove_common_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 10,
    keep_first: bool = False,
) -> dict:
    """Add deduplicated text, with lines shared by many documents removed."""
    df = dedup_lines(
        spark.read.parquet(documents), min_documents, keep_first=keep_first
    )
    return _write(
        df, output, dropped_lines=sum_or_zero(F.col("deduplicated.n_dropped"))
    )


def group_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = 0.8,
    count_links: bool = False,
) -> dict:
    """Cluster near-duplicate documents by the Jaccard similarity of five-word shingles."""
    df = jaccard_groups(
        spark.read.parquet(documents), threshold, count_links=count_links
    )
    return _write(
        df, output, surplus=F.count_if(F.col("group.component_id") != F.col("doc_id"))
    )


def remove_later_passages(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 100
) -> dict:
    """Add deduplicated text, with long passages that occur earlier in the corpus removed."""
    df = dedup_suffixes(spark.read.parquet(documents), min_bytes)
    return _write(
        df, output, removed_bytes=sum_or_zero(F.col("deduplicated.n_removed"))
    )


def remove_repeated_runs(
    spark: SparkSession, documents: str, output: str, words: int = 35
) -> dict:
    """Add deduplicated text, with all occurrences of long repeated word sequences removed."""
    df = dedup_substrings(spark.read.parquet(documents), words)
    return _write(
        df, output, removed_words=sum_or_zero(F.col("deduplicated.n_removed"))
    )


def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.93
) -> dict:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    df = dedup_embeddings(spark.read.parquet(embeddings), threshold)
    min_recall = F.min("group.audited_recall")
    return _write(
        df, output, surplus=F.count_if(~F.col("group.kept")), lowest_recall=min_recall
    )


def search_embeddings(
    spark: SparkSession, embeddings: str, output: str, queries: str, k: int = 10
) -> dict:
    """Find the top-k embeddings for each query by inner product."""
    df = top_k_inner_products(
        spark.read.parquet(queries), spark.read.parquet(embeddings), k
    )
    return _write(df, output)


def encode_documents(
    spark: SparkSession, documents: str, output: str, vocabulary: str
) -> dict:
    """Add each document's token ids."""
    df = bpe.encode(spark.read.parquet(documents), vocabulary)
    return _write(df, output, tokens=sum_or_zero(F.col("encoded.n_tokens")))


def pack_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    vocabulary: str,
    end_id: int,
    capacity: int = 4096,
) -> dict:
    """Tokenize documents and write one row per packed training sequence."""
    pieces = tokenize_and_split(
        spark.read.parquet(documents), vocabulary, end_id, capacity
    )
    n_tokens = sum_or_zero((F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"))
    return _write(
        assemble_sequences(pack_pieces(pieces, capacity)), output, tokens=n_tokens
    )


def write_tokens(
    spark: SparkSession, documents: str, output: str, vocabulary: str, end_id: int
) -> dict:
    """Tokenize documents into bit-packed files that support random access during training."""
    return write_token_files(spark.read.parquet(documents), output, vocabulary, end_id)


COMMANDS = {
    "label-languages": label_languages,
    "remove-common-lines": remove_common_lines,
    "group-documents": group_documents,
    "remove-later-passages": remove_later_passages,
    "remove-repeated-runs": remove_repeated_runs,
    "group-embeddings": group_embeddings,
    "search-embeddings": search_embeddings,
    "encode-documents": encode_documents,
    "pack-documents": pack_documents,
    "write-tokens": write_tokens,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    parser = argparse.ArgumentParser(
        prog="tidymill.llm", description="Prepare a text corpus."
    )
    add_commands(parser, COMMANDS)
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    spark = get_session(f"tidymill {command}")
    # Fail fast: operators do most of their work before the write would detect an existing path.
    if path_exists(spark, args["output"]):
        raise FileExistsError(f"{args['output']} exists already")
    print_report(COMMANDS[command](spark, **args))
