"""Chunk clinical notes into passages, index their embeddings, and retrieve them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import words
from martwright.functions.vectors import is_nonzero_vector
from martwright.operators.cell_index import CellIndex
from martwright.operators.joins import find_new_rows
from martwright.operators.matrices import EMBEDDING
from martwright.operators.ranking import first_per_key
from martwright.plans.search.encoders import HASHING_ENCODER, TextEncoder
from martwright.plans.search.sentences import encode_texts
from martwright.sources.folding import append_with_compaction
from martwright.sources.scratch import materialize
from martwright.sources.sizes import repartition_small_input
from martwright.sources.stored import StoredTable

PASSAGE_WORDS = 250
OVERLAP_WORDS = 50

CITATION_COLUMNS = ("admission_id", "word_offset")


def get_finalised_notes(admissions: DataFrame) -> DataFrame:
    """Return the non-null notes that have been finalised."""
    is_finalised = F.col("note_finalised_at").isNotNull() & F.col("note").isNotNull()
    return admissions.filter(is_finalised).select(
        "admission_id", "note_finalised_at", "note"
    )


def chunk_text(
    df: DataFrame,
    text_col: str,
    size: int = PASSAGE_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Replace ``text_col`` with overlapping passages covering all its words, one per row.

    Chunking stops at the first passage that reaches the end of the text. Only that passage may
    have fewer than ``size`` words.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"an overlap of {overlap} words does not fit passages of {size}"
        )
    num_words = F.size("_words")
    offsets = F.sequence(
        F.lit(0), F.greatest(num_words - overlap - 1, F.lit(0)), F.lit(size - overlap)
    )

    def build_passage(offset: Column, chunk_no: Column) -> Column:
        return F.struct(
            chunk_no.alias("chunk_no"),
            offset.alias("word_offset"),
            F.least(num_words - offset, F.lit(size)).alias("word_count"),
            F.array_join(F.slice("_words", offset + 1, F.lit(size)), " ").alias(
                "passage"
            ),
        )

    with_words = df.withColumn("_words", words(F.col(text_col)))
    passages = with_words.select(
        *df.drop(text_col).columns, F.inline(F.transform(offsets, build_passage))
    )
    return passages.filter(F.col("word_count") > 0)


def encode_passages(notes: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Chunk the notes into passages and add an ``embedding`` column."""
    return encoder.embed(chunk_text(notes, "note"), "passage")


class PassageIndex:
    """An incremental vector index of note passages, stored in ``folder``.

    With ``directed_only``, passages and questions that encode to a zero vector are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: TextEncoder = HASHING_ENCODER,
        *,
        directed_only: bool = False,
    ):
        self.encoder = encoder
        self.directed_only = directed_only
        self.cells = CellIndex(spark, folder, "citation")
        self._admissions = StoredTable(spark, f"{folder}/admissions")
        stored_encoder_name = self.cells.vectors.notes.get("encoder", encoder.name)
        if stored_encoder_name != encoder.name:
            raise ValueError(
                f"{folder} was encoded by {stored_encoder_name}, not by {encoder.name}"
            )

    def _usable(self, vectors: DataFrame) -> DataFrame:
        return (
            vectors.filter(is_nonzero_vector(F.col(EMBEDDING)))
            if self.directed_only
            else vectors
        )

    def add(self, notes: DataFrame) -> "PassageIndex":
        """Encode and index notes from ``get_finalised_notes``, skipping indexed admissions.

        A sorted manifest tracks the indexed admissions. It is written before the index and tagged
        with the target index version, so entries from an interrupted load can be rolled back.
        """
        manifest = self._admissions
        version = self.cells.vectors.version
        if manifest.notes.get("version", 0) > version:
            manifest.write(
                manifest.read().filter(F.col("version") <= version), version=version
            )
        deduplicated = first_per_key(notes, ["admission_id"], notes.columns)
        indexed_ids = manifest.read(if_missing="admission_id bigint")
        new_notes = materialize(
            find_new_rows(deduplicated, indexed_ids, "admission_id")
        )
        if version and new_notes.isEmpty():
            return self
        new_ids = new_notes.select("admission_id", F.lit(version + 1).alias("version"))
        new_ids = new_ids.sortWithinPartitions("admission_id")
        append_with_compaction(
            manifest,
            new_ids,
            lambda df: df.orderBy("admission_id"),
            version=version + 1,
        )
        encoded = self._usable(
            encode_passages(
                repartition_small_input(new_notes, "admission_id"), self.encoder
            )
        )
        keyed = encoded.withColumn("citation", F.struct(*CITATION_COLUMNS)).drop(
            *CITATION_COLUMNS
        )
        self.cells.add(keyed, encoder=self.encoder.name)
        return self

    def passages(self) -> DataFrame:
        """Return all indexed passages."""
        return self.cells.vectors.read().select("citation.*", "*").drop("citation")

    def _asked(self, questions: DataFrame) -> DataFrame:
        return self._usable(encode_texts(questions, self.encoder))

    def retrieve(self, questions: DataFrame, k: int) -> DataFrame:
        """Return each question's ``k`` nearest passages, cited by admission and word offset."""
        matches = self.cells.search(self._asked(questions), "question_id", k)
        return matches.select("question_id", "rank", "citation.*", "passage", "cosine")

    def recall_of(
        self, retrieved: DataFrame, questions: DataFrame, k: int
    ) -> DataFrame:
        """Compute the per-question recall@k of ``retrieved`` against an exact search."""
        return self.cells.recall_of(retrieved, self._asked(questions), "question_id", k)
