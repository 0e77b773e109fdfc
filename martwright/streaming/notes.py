"""Index clinical notes as they are finalised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.search.encoders import HASHING_ENCODER, TextEncoder
from martwright.plans.search.passages import PassageIndex, get_finalised_notes
from martwright.streaming.job import StreamJob


class NoteIndex(StreamJob):
    """Adds each admission's finalised note exactly once to the ``PassageIndex`` in ``passages``.

    An admission may first arrive as a draft, and may be redelivered after it is indexed. Batch loads
    can extend the same index while the stream is not running.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        encoder: TextEncoder = HASHING_ENCODER,
    ):
        super().__init__(spark, base_path)
        self.index = PassageIndex(spark, f"{base_path}/passages", encoder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_finalised_notes(stream)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.index.add(batch_df)

    def result(self) -> DataFrame:
        """Return the passage count and stored word count, including overlaps, of each indexed note."""
        notes = self.index.passages().groupBy("admission_id", "note_finalised_at")
        return notes.agg(
            F.count("*").alias("passages"), F.sum("word_count").alias("stored_words")
        )
