"""Prepare training text from a shell or a scheduler. All inputs are Parquet files or folders.

The filtering and mixing commands preserve all document columns, so the ``--output`` of one
command can be used as the input of the next.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.commands import CommandLineApp
from martwright.llm.chat import format_conversations
from martwright.llm.corpus import exclude_ids
from martwright.llm.decontamination import find_benchmark_matches
from martwright.llm.exact_duplicates import TextIndex, find_duplicate_groups
from martwright.llm.jaccard_join import find_similar_groups
from martwright.llm.language_model import LanguageModel, tokenize_documents
from martwright.llm.mixing import Weights, apply_mix, plan_mix
from martwright.llm.quality import QualityModel, document_statistics
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.token_files import TokenFiles
from martwright.llm.toxicity import ToxicityModel
from martwright.sources.readers import read_parquet
from martwright.sources.scratch import materialize

_CLI = CommandLineApp("python -m martwright.llm", __doc__)
command, main = _CLI.command, _CLI.main

_WHOLE, _REAL = {"type": int}, {"type": float}
_WEIGHTS_ARG = {
    "type": json.loads,
    "help": 'sources and their weights, such as {"web": 1, "code": 3}',
}


@command()
def drop_copies(spark: SparkSession, documents: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    docs = read_parquet(spark, documents)
    return exclude_ids(docs, find_duplicate_groups(docs).filter(~F.col("kept")))


@command()
def index_texts(spark: SparkSession, documents: str, index: str) -> DataFrame:
    """Build a text index in a new folder and return each document's duplicate group."""
    return TextIndex.build(read_parquet(spark, documents), index).groups()


@command()
def drop_indexed(spark: SparkSession, documents: str, index: str) -> DataFrame:
    """Drop documents from a new batch whose text is already in the index."""
    docs = read_parquet(spark, documents)
    return exclude_ids(
        docs, TextIndex(spark, index).look_up(docs).filter(F.col("keep_id").isNotNull())
    )


@command(shingle_words=_WHOLE, threshold=_REAL)
def drop_near_copies(
    spark: SparkSession, documents: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates by Jaccard similarity, keeping the smallest id in each group."""
    docs = read_parquet(spark, documents)
    groups = find_similar_groups(docs, shingle_words, threshold)
    return exclude_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


@command(shingle_words=_WHOLE, threshold=_REAL)
def drop_leaks(
    spark: SparkSession,
    documents: str,
    items: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    docs = read_parquet(spark, documents)
    benchmark = read_parquet(spark, items)
    return exclude_ids(
        docs, find_benchmark_matches(docs, benchmark, shingle_words, threshold)
    )


@command(window=_WHOLE)
def cut_repeats(spark: SparkSession, documents: str, window: int = 50) -> DataFrame:
    """Remove passages found in an earlier document and return the texts and removed spans."""
    return remove_repeated_passages(read_parquet(spark, documents), window)


@command()
def score_toxicity(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Score each document's toxicity from its nearest labeled neighbors (label column: toxic)."""
    docs = read_parquet(spark, documents)
    return ToxicityModel.fit(docs, read_parquet(spark, labels)).score(docs)


@command()
def score_quality(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Score each document with a model fitted on text statistics (label column: quality)."""
    statistics = materialize(document_statistics(read_parquet(spark, documents)))
    return QualityModel.fit(statistics, read_parquet(spark, labels)).score(statistics)


@command(train_on={"help": "a corpus to learn from in place of the documents"})
def score_language(
    spark: SparkSession, documents: str, train_on: str | None = None
) -> DataFrame:
    """Compute each document's log-probability under a language model."""
    blocks = tokenize_documents(
        read_parquet(spark, documents), trains=F.lit(not train_on)
    )
    train_blocks = (
        tokenize_documents(read_parquet(spark, train_on)) if train_on else blocks
    )
    return LanguageModel.fit(train_blocks).score(blocks)


@command(weights=_WEIGHTS_ARG, scale=_REAL, most_copies=_WHOLE, seed=_WHOLE)
def mix(
    spark: SparkSession,
    documents: str,
    weights: Weights,
    scale: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents so each source has its target share of words."""
    docs = read_parquet(spark, documents)
    return apply_mix(
        docs, plan_mix(docs, weights, scale=scale, most_copies=most_copies, seed=seed)
    )


@command(parts={"help": "the column of typed parts, if the turns are not plain text"})
def format_chats(
    spark: SparkSession, conversations: str, parts: str | None = None
) -> DataFrame:
    """Render conversations as training text with loss spans and attachments."""
    return format_conversations(read_parquet(spark, conversations), parts)


@command(end_id=_WHOLE)
def write_tokens(
    spark: SparkSession, documents: str, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Write the documents as token files in a new folder and return the manifest."""
    docs = read_parquet(spark, documents)
    return TokenFiles.write(docs, folder, tokenizer_file, end_id).manifest()
