"""Text operators over a folder of Parquet tables, each exposed as a ``(spark, folder)`` query."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import held_out
from martwright.llm.decontamination import find_benchmark_matches, flag_contaminated
from martwright.llm.exact_duplicates import find_duplicate_groups
from martwright.llm.jaccard_join import find_similar_groups
from martwright.llm.language_model import LanguageModel, tokenize_documents
from martwright.llm.mixing import plan_mix
from martwright.llm.quality import QualityModel, document_statistics
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.token_files import TokenFiles
from martwright.llm.toxicity import ToxicityModel
from martwright.sources.readers import read_parquet, get_table_path
from martwright.sources.scratch import materialize, new_scratch_path

TOXIC_FROM, GOOD_FROM = 0.5, 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MOST_COPIES = 2
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return read_parquet(spark, get_table_path(folder, table_name))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 80% training split of the labels. The rest is held out to test the classifiers."""
    return read_corpus_table(spark, folder, "labels").filter(~held_out(5))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(5), "score", predicted, *scores.columns[2:])


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip ``docs`` through token files and return each one's offset, length and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    files = TokenFiles.write(
        docs, new_scratch_path(docs.sparkSession, "tokens"), tokenizer_path, END_ID
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similar_groups(
        read_corpus_table(spark, folder), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    docs = read_corpus_table(spark, folder)
    model = ToxicityModel.fit(docs, training_labels(spark, folder))
    return _to_predictions(model.score(docs), TOXIC_FROM)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, folder), window=13)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return find_duplicate_groups(read_corpus_table(spark, folder))


def token_file_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the corpus's token file digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return token_digests(read_corpus_table(spark, folder), tokenizer_dir)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be high-quality prose."""
    statistics = materialize(document_statistics(read_corpus_table(spark, folder)))
    model = QualityModel.fit(statistics, training_labels(spark, folder))
    return _to_predictions(model.score(statistics), GOOD_FROM)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    docs = read_corpus_table(spark, folder)
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, folder, "benchmark")
    )
    return flag_contaminated(docs, matches)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under a model trained on 90% of the corpus."""
    blocks = tokenize_documents(read_corpus_table(spark, folder), trains=~held_out(10))
    return LanguageModel.fit(blocks).score(blocks)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a source-weighted mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, folder)
    return plan_mix(docs, SOURCE_WEIGHTS, scale=MIX_SCALE, most_copies=MOST_COPIES)
