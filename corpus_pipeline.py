"""Pipeline that turns raw documents into token files for training.

Filters out toxic documents, near-duplicates and benchmark-contaminated documents, in that order,
then mixes the rest by source and tokenizes it. Each stage takes the session, the previous stage's
output, and the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.corpus import exclude_ids
from martwright.llm.decontamination import find_benchmark_matches
from martwright.llm.jaccard_join import find_similar_groups
from martwright.llm.mixing import apply_mix, plan_mix
from martwright.llm.toxicity import ToxicityModel
from martwright.sources.scratch import discarding_steps, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled examples and drop the documents it flags."""
    training_docs = queries.read_corpus_table(spark, sf_dir)
    model = ToxicityModel.fit(training_docs, queries.training_labels(spark, sf_dir))
    return exclude_ids(
        docs, model.score(docs).filter(F.col("score") >= queries.TOXIC_FROM)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    groups = find_similar_groups(docs, shingle_words=5, threshold=0.8)
    return exclude_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    benchmark_items = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark_items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    plan = plan_mix(
        docs,
        queries.SOURCE_WEIGHTS,
        scale=queries.MIX_SCALE,
        most_copies=queries.MOST_COPIES,
    )
    return apply_mix(docs, plan)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position and checksum."""
    return queries.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    with discarding_steps():
        for _, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), lasting=stage is STAGES[-1][1]
            )
    return docs
