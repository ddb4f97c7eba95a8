"""Pipeline that turns raw documents into packed training sequences.

The pipeline filters out documents in no known language, removes boilerplate lines, keeps one
document per near-duplicate group, and removes later occurrences of long passages. The remaining
text is tokenised and packed. Each stage reads the previous stage's output from Parquet, so losing
an executor never forces a completed stage to be recomputed.

All stages except the last preserve their input columns, regardless of name, and keep ``n_chars``
in sync with the text. See each operator's docstring for how it handles nulls, duplicates and
empty input.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm.jaccard_join import jaccard_groups
from tidymill.llm.language_id import HAS_LETTER, fit_language_model, identify_languages
from tidymill.llm.line_dedup import dedup_lines
from tidymill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tidymill.llm.suffix_dedup import dedup_suffixes
from tidymill.llm.support.tokens import resolve_tokenizer_path
from tidymill.session import get_session
from tidymill.sources.storage import ScratchTables
from tidymill.sources.tables import read_dataset

# Keeps documents with a foreign-language quotation but drops those split evenly between languages.
MIN_LANGUAGE_SCORE = 0.65
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def _unused_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))


def _apply_text_dedup(docs: DataFrame, dedup_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace the ``text`` column with the output of a deduplication operator."""
    tmp_col = _unused_name(docs)
    deduped = (
        dedup_fn(docs, output=tmp_col)
        .withColumn("text", F.col(tmp_col)["text"])
        .drop(tmp_col)
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low score from a model trained on the input's labels.

    Existing language labels may be null or wrong and are left unchanged. If no document is
    labelled, only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(HAS_LETTER))
    tmp_col = _unused_name(docs)
    identified = identify_languages(docs, model, output=tmp_col)
    return identified.filter(F.col(tmp_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        tmp_col
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents left empty are kept."""
    return _apply_text_dedup(docs, dedup_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, plus all rows with a null id."""
    tmp_col = _unused_name(docs)
    groups = jaccard_groups(docs, output=tmp_col)
    return groups.filter(
        F.col(tmp_col)["component_id"].eqNullSafe(F.col("doc_id"))
    ).drop(tmp_col)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 100 bytes or more. Documents left empty are kept."""
    return _apply_text_dedup(docs, dedup_suffixes)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table and return the packed pieces."""
    docs = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return scratch.result(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Write one Parquet row per training sequence into a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    packed = run(get_session("corpus-pipeline"), args.dataset)
    assemble_sequences(packed).write.parquet(args.output)


if __name__ == "__main__":
    main()
