"""Language identification for documents and for spans within mixed-language documents.

A conditional random field (CRF) is fitted on a bounded sample of labelled documents and broadcast.
Tasks then label every word of every text without a shuffle. A document's language is the one with
the largest expected fraction of its words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.llm.kernels import arrays
from tidymill.llm.kernels.crf import LetterWords, WordCrf
from tidymill.llm.support.tasks import Columns, per_row
from tidymill.operators.columns import column

UNDETERMINED = "und"
# The model takes 1 MB per language, so this caps the broadcast size.
MAX_LANGUAGES = 256
HAS_LETTER = r"\p{L}"
# A passage is up to 32 words. Words over 64 characters count as several, to bound the passage size.
_PASSAGE = r"(?:\S{1,64}+\s?+){1,32}+"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the fitted CRF; both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    crf: WordCrf | None = None


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = 400,
    passages_per_language: int = 1_000,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents that contain a letter.

    About ``documents_per_language`` distinct texts per language are sampled by hash and split into
    32-word passages without truncation. The passages are deduplicated and at most
    ``passages_per_language`` are sampled for training, again by hash, to balance the languages.
    """
    labelled = documents.select(
        column(language_column).cast("string").alias("language"),
        column(text_column).cast("string").alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(HAS_LETTER))
    uniform = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # Use the smallest hash as a lower bound on the sampling rate, so every language gets a text.
    rate = F.greatest(
        documents_per_language / F.approx_count_distinct(uniform), F.min(uniform)
    )
    rates = dict(labelled.groupBy("language").agg(rate).take(MAX_LANGUAGES + 1))
    if len(rates) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    if not rates:
        return LanguageModel()
    rate_by_language = F.map_from_arrays(
        F.lit(list(rates)), F.lit(list(rates.values()))
    )
    language_window = Window.partitionBy("language").orderBy(
        F.xxhash64("passage"), "passage"
    )
    sample = (
        labelled.filter(uniform <= rate_by_language[F.col("language")])
        .select("language", F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)))
        .toDF("language", "passage")
        .filter(F.col("passage").rlike(HAS_LETTER))
        .distinct()
        .withColumn("place", F.row_number().over(language_window))
        .filter(F.col("place") <= passages_per_language)
        .toArrow()
        .sort_by([("language", "ascending"), ("place", "ascending")])
    )
    languages = tuple(sorted(rates))
    labels = pc.index_in(sample["language"], pa.array(languages)).to_numpy()
    passages = sample["passage"].combine_chunks()
    return LanguageModel(languages, WordCrf.fit(passages, labels, len(languages)))


def _predict_languages(rows: pa.RecordBatch, model: Broadcast) -> Columns:
    languages = model.value.languages
    crf = model.value.crf
    words = LetterWords(rows["text"] if crf else pa.nulls(rows.num_rows, pa.string()))
    probabilities = crf.probabilities(words) if crf else np.zeros((0, 1))
    row_indices = arrays.lengths_to_row_indices(words.counts)
    totals = np.column_stack(
        [np.bincount(row_indices, p, rows.num_rows) for p in probabilities.T]
    )
    names = pa.array([*languages, UNDETERMINED])
    labels = probabilities.argmax(axis=1)
    run_starts, run_lengths = arrays.find_runs(row_indices, labels)
    return {
        "language": names.take(
            np.where(words.counts > 0, totals.argmax(axis=1), len(languages))
        ),
        "score": np.minimum(totals.max(axis=1) / np.maximum(words.counts, 1), 1),
        "spans": arrays.build_struct_lists(
            row_indices[run_starts],
            rows.num_rows,
            start=words.positions[run_starts],
            length=words.positions[run_starts + run_lengths - 1]
            - words.positions[run_starts]
            + 1,
            language=names.take(labels[run_starts]),
        ),
    }


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    output: str = "identified",
) -> DataFrame:
    """Predict each document's language from its text alone.

    Adds or replaces the struct column ``output``. It holds the ``language``, a ``score`` from 0 to
    1 (that language's expected fraction of the words containing letters) and the single-language
    ``spans``, measured in words with zero-based offsets.

    Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the
    model is untrained. Texts are never truncated. Ties go to the language that sorts first. Rows
    are labelled independently, so duplicates have no effect. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    predict = partial(_predict_languages, model=spark.sparkContext.broadcast(model))
    spans_type = "array<struct<start: long, length: long, language: string>>"
    schema = f"language string, score double, spans {spans_type}"
    text = F.make_valid_utf8(column(text_column).cast("string"))
    return documents.withColumn(output, per_row(spark, predict, schema, text=text))
