"""Jobs that encode, index and cluster sentences and persist the results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import has_token, tokens
from martwright.operators.cell_index import CellIndex
from martwright.operators.clustering import assign_clusters, fit_clusters
from martwright.operators.matrices import EMBEDDING, as_column
from martwright.operators.nearest import AVOID, nearest_neighbours
from martwright.plans.search import similarity
from martwright.plans.search.encoders import TextEncoder
from martwright.plans.search.keywords import extract_keywords
from martwright.session import run_concurrently
from martwright.sources.literals import create_df
from martwright.sources.outputs import write_all, write_once
from martwright.sources.scratch import checkpoint, materialize
from martwright.sources.sizes import repartition_small_input

_KEY = "sentence_id"


def _repartition_and_checkpoint(sentences: DataFrame) -> DataFrame:
    return checkpoint(repartition_small_input(sentences.select(_KEY, EMBEDDING), _KEY))


def encode_texts(df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Keep rows whose ``text`` contains a letter or digit and recompute their ``embedding``."""
    return encoder.embed(df.drop(EMBEDDING).filter(has_token(F.col("text"))), "text")


def search_from_text(
    sentences: DataFrame,
    questions: DataFrame,
    encoder: TextEncoder,
    folder: str,
    k: int,
) -> DataFrame:
    """Encode both inputs with the same model and return each question's top ``k`` sentences.

    Writes ``sentence_vectors``, ``within_topics`` and ``across_topics`` to a new ``folder``.
    """
    encoded = encode_texts(sentences, encoder).withColumn(
        "encoder", F.lit(encoder.name)
    )
    vectors = write_once(encoded, f"{folder}/sentence_vectors")

    def summarise_topics() -> None:
        centroids = materialize(similarity.compute_topic_centroids(vectors))
        within_topic = similarity.within_topics(centroids)
        cross_topic = similarity.across_topics(centroids)
        write_all({"within_topics": within_topic, "across_topics": cross_topic}, folder)

    matches, _ = run_concurrently(
        sentences.sparkSession,
        lambda: similarity.find_top_k_sentences(
            vectors, encode_texts(questions, encoder), k
        ),
        summarise_topics,
    )
    return matches


def search_paraphrases(
    questions: DataFrame, sentences: DataFrame, encoder: TextEncoder, k: int
) -> DataFrame:
    """Return each question's ``k`` nearest sentences that contain none of its keywords.

    Questions without keywords are skipped.
    """
    corpus = encode_texts(sentences.select(_KEY, "text"), encoder)
    corpus = corpus.withColumn(AVOID, tokens(F.col("text")))
    with_keywords = questions.withColumn(AVOID, extract_keywords(F.col("text"))).filter(
        F.size(AVOID) > 0
    )
    matches = nearest_neighbours(
        corpus, [_KEY], encode_texts(with_keywords, encoder), "question_id", k
    )
    return matches.select("question_id", "rank", _KEY, "cosine", "text")


def build_index(sentences: DataFrame, folder: str, k: int) -> CellIndex:
    """Build a sentence vector index in ``folder``, tuned for top-``k`` search."""
    return CellIndex(sentences.sparkSession, folder, _KEY, k).build(
        _repartition_and_checkpoint(sentences)
    )


def cluster_sentences(sentences: DataFrame, folder: str, k: int) -> DataFrame:
    """Assign each sentence to a cluster; write ``clusters`` and ``convergence`` to ``folder``."""
    spark = sentences.sparkSession
    vectors = _repartition_and_checkpoint(sentences)
    model = fit_clusters(vectors, _KEY, k)
    clusters = pa.table(
        {
            "cluster_id": np.arange(len(model.sizes), dtype=np.int32),
            "sentences": model.sizes,
            "centre": as_column(model.centres),
        }
    )
    convergence_rows = [(model.iterations, model.converged)]
    reports = {
        "clusters": spark.createDataFrame(clusters).filter(F.col("sentences") > 0),
        "convergence": create_df(
            spark, convergence_rows, "iterations int, converged boolean"
        ),
    }
    write_all(reports, folder)
    return assign_clusters(vectors, _KEY, model)
