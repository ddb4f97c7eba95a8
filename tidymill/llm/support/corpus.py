"""Map input columns to fixed internal names and restore the original names on output."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``variant`` is a hash of the text, so offsets computed for one text are never applied to a
# different text with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
DOCUMENT_KEY_FIELDS = "doc_id long, variant int"


class PositionalColumns:
    """Exposes a DataFrame as ``rows``, with positional column names to avoid name collisions."""

    def __init__(self, df: DataFrame) -> None:
        self._names = df.columns
        self.rows = df.toDF(*(f"_{index}" for index in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"column {name!r} is absent; found {self._names}")
        return F.col(f"_{self._names.index(name)}")

    def restore(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns and names, replacing or appending those in ``values``."""
        existing = [
            values.get(name, F.col(f"_{index}"))
            for index, name in enumerate(self._names)
        ]
        added = {
            name: value for name, value in values.items() if name not in self._names
        }
        return df.select(*existing, *added.values()).toDF(*self._names, *added)


class Corpus:
    """Documents with an integer id column and a text column. Other columns may have any name.

    ``texts`` contains ``doc_id``, ``variant`` and ``text`` for the rows with a non-null id.
    """

    def __init__(self, documents: DataFrame, id_column: str, text_column: str) -> None:
        self.spark = documents.sparkSession
        self._caller = PositionalColumns(documents)
        self._text_column = text_column
        text = self._caller[text_column].cast("string")
        self._rows = self._caller.rows.withColumns(
            {
                "doc_id": self._caller[id_column].cast("long"),
                "variant": F.hash(text),
                "text": text,
            }
        )
        self.texts = self._rows.filter(F.col("doc_id").isNotNull()).select(
            *DOCUMENT_KEY, "text"
        )

    def annotate(
        self, annotations: DataFrame, output: str, result: Column
    ) -> DataFrame:
        """Return the input rows with ``result`` as column ``output``, replacing it if it exists.

        ``result`` may reference ``text`` and the columns of ``annotations``, which must have at
        most one row per document key.
        """
        # Restore the input text column from ``text`` to avoid shuffling a second copy in the join.
        values = {self._text_column: F.col("text"), output: result}
        # Use a sort-merge join: annotations grow with the corpus and compress so well that their
        # file size understates their in-memory size.
        joined = self._rows.join(annotations.hint("merge"), DOCUMENT_KEY, "left")
        return self._caller.restore(joined, values)
