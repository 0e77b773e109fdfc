"""Search jobs that read the sentence, question and admission tables from an input folder.

Jobs that use stored embeddings skip rows whose embedding is not a vector of 384 finite numbers.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.vectors import is_nonzero_vector, is_vector
from martwright.operators.matrices import EMBEDDING
from martwright.operators.neighbour_graph import neighbour_graph
from martwright.plans.search import (
    answers,
    keywords,
    passages,
    sentences,
    similarity,
    word_vectors,
)
from martwright.plans.search.encoders import HASHING_ENCODER, TextEncoder
from martwright.plans.search.passages import PassageIndex
from martwright.sources.outputs import write_once
from martwright.sources.readers import read_table
from martwright.sources.scratch import new_scratch_path
from martwright.sources.sizes import repartition_small_input

# Start timestamps of the second and third incremental loads of notes.
LOAD_STARTS = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 7, 1, tzinfo=UTC))


def _read_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_sentences").filter(
        is_vector(F.col(EMBEDDING))
    )


def _read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_questions").filter(
        is_vector(F.col(EMBEDDING))
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_nonzero_vector(F.col(EMBEDDING)))


def _read_notes(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(
        passages.get_finalised_notes(read_table(spark, folder, "admissions")),
        "admission_id",
    )


def cosine_similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full cosine similarity matrix of the saved questions, for use in a heatmap."""
    return similarity.compute_similarity_matrix(
        _read_questions(spark, folder), "question_id"
    )


def similar_sentence_pairs(
    spark: SparkSession, folder: str, minimum: float = 0.8
) -> DataFrame:
    """Return all sentence pairs with a cosine similarity of at least ``minimum``."""
    return similarity.paraphrases(_read_sentences(spark, folder), minimum)


def within_topic_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean pairwise cosine similarity of the sentences within each topic."""
    return similarity.within_topics(
        similarity.compute_topic_centroids(_read_sentences(spark, folder))
    )


def cross_topic_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean cosine similarity between the sentences of each pair of topics."""
    return similarity.across_topics(
        similarity.compute_topic_centroids(_read_sentences(spark, folder))
    )


def semantic_top_k(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Return each question's top ``k`` sentences by exact cosine similarity."""
    return similarity.find_top_k_sentences(
        _read_sentences(spark, folder), _read_questions(spark, folder), k
    )


def similarity_ranking(
    spark: SparkSession, folder: str, question_id: int | None = None
) -> DataFrame:
    """Rank the corpus by similarity to one question, by default the one with the lowest ID."""
    corpus = _read_sentences(spark, folder)
    questions = _read_questions(spark, folder)
    if question_id is not None:
        questions = questions.filter(F.col("question_id") == question_id)
    if question := questions.orderBy("question_id").first():
        return similarity.rank_by_similarity(corpus, question[EMBEDDING])
    return similarity.rank_by_similarity(corpus.limit(0), [])


def semantic_search_from_text(
    spark: SparkSession, folder: str, encoder: TextEncoder = HASHING_ENCODER, k: int = 2
) -> DataFrame:
    """Re-encode sentences and questions, summarise the topics and find the top ``k`` matches."""
    corpus = repartition_small_input(
        read_table(spark, folder, "topic_sentences").drop(EMBEDDING), "sentence_id"
    )
    questions = read_table(spark, folder, "search_questions")
    return sentences.search_from_text(
        corpus, questions, encoder, new_scratch_path(spark, "search"), k
    )


def ann_search(
    spark: SparkSession, folder: str, k: int = 10, *, report_recall: bool = True
) -> DataFrame:
    """Index the sentences, run an ANN search for each question and optionally report recall."""
    index_path = new_scratch_path(spark, "index")
    questions = _filter_nonzero_vectors(_read_questions(spark, folder))
    index = sentences.build_index(
        _filter_nonzero_vectors(_read_sentences(spark, folder)), index_path, k
    )
    matches = index.search(questions, "question_id", k)
    if report_recall:
        write_once(
            index.recall_of(matches, questions, "question_id", k),
            f"{index_path}/recall",
        )
    return matches.select("question_id", "rank", "sentence_id", "cosine")


def ann_neighbour_graph(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Build an approximate k-nearest-neighbour graph of the sentences, excluding self-matches."""
    return neighbour_graph(
        _filter_nonzero_vectors(_read_sentences(spark, folder)), "sentence_id", k
    )


def cluster_sentence_vectors(
    spark: SparkSession, folder: str, k: int = 16
) -> DataFrame:
    """Cluster the sentences using only their embeddings."""
    return sentences.cluster_sentences(
        _filter_nonzero_vectors(_read_sentences(spark, folder)),
        new_scratch_path(spark, "clusters"),
        k,
    )


def chunk_notes(
    spark: SparkSession,
    folder: str,
    size: int = passages.PASSAGE_WORDS,
    overlap: int = passages.OVERLAP_WORDS,
) -> DataFrame:
    """Chunk the finalised notes into overlapping passages."""
    return passages.chunk_text(
        _read_notes(spark, folder).drop("note_finalised_at"), "note", size, overlap
    )


def embed_passages(
    spark: SparkSession, folder: str, encoder: TextEncoder = HASHING_ENCODER
) -> DataFrame:
    """Encode every passage of the finalised notes and write it with the encoder name."""
    encoded = passages.encode_passages(_read_notes(spark, folder), encoder)
    with_encoder_name = encoded.withColumn("encoder", F.lit(encoder.name))
    written = write_once(with_encoder_name, new_scratch_path(spark, "passages"))
    return written.select(*passages.CITATION_COLUMNS, "word_count", EMBEDDING)


def retrieve_passages(
    spark: SparkSession, folder: str, encoder: TextEncoder = HASHING_ENCODER, k: int = 5
) -> DataFrame:
    """Index the notes' passages, then retrieve the ``k`` nearest for each question."""
    index = PassageIndex(spark, new_scratch_path(spark, "passages"), encoder).add(
        _read_notes(spark, folder)
    )
    matches = index.retrieve(read_table(spark, folder, "search_questions"), k)
    return matches.withColumnRenamed("cosine", "score")


def grow_passage_index(
    spark: SparkSession,
    folder: str,
    encoder: TextEncoder | None = None,
    load_starts: Sequence[datetime] = LOAD_STARTS,
    k: int = 5,
    *,
    report_recall: bool = True,
) -> DataFrame:
    """Build a passage index incrementally, running retrieval after each load.

    If no ``encoder`` is given, one is distilled from the stored sentence embeddings.
    """
    index_path = new_scratch_path(spark, "passages")
    questions = read_table(spark, folder, "search_questions")
    encoder = encoder or word_vectors.distil(
        _read_sentences(spark, folder), f"{index_path}/encoder"
    )
    index = PassageIndex(spark, index_path, encoder, directed_only=True)
    results = []
    load_started_flags = (
        (F.col("note_finalised_at") >= start).cast("int") for start in load_starts
    )
    note_load_no = sum(load_started_flags, F.lit(1))
    for load_no in range(1, len(load_starts) + 2):
        matches = index.add(
            _read_notes(spark, folder).filter(note_load_no == load_no)
        ).retrieve(questions, k)
        if report_recall:
            write_once(
                index.recall_of(matches, questions, k),
                f"{index_path}/recall/load_no={load_no}",
            )
        index_size = F.lit(index.cells.size).cast("bigint").alias("indexed_passages")
        results.append(matches.select(F.lit(load_no).alias("load_no"), "*", index_size))
    return reduce(DataFrame.union, results)


def learn_paraphrase_encoder(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Train an encoder on the sentences and notes, then find paraphrases of each question."""
    corpus = repartition_small_input(
        read_table(spark, folder, "topic_sentences").drop(EMBEDDING), "sentence_id"
    )
    texts = corpus.select("text").union(_read_notes(spark, folder).select("note"))
    encoder = word_vectors.train_word_vectors(texts, new_scratch_path(spark, "encoder"))
    questions = read_table(spark, folder, "search_questions")
    return sentences.search_paraphrases(questions, corpus, encoder, k)


def answer_questions_with_citations(
    spark: SparkSession,
    folder: str,
    encoder: TextEncoder = HASHING_ENCODER,
    model: answers.LanguageModel | None = None,
    k: int = 20,
) -> DataFrame:
    """Identify the admissions that answer each question, citing its ``k`` retrieved passages."""
    questions = read_table(spark, folder, "search_questions")
    return answers.generate_answers(
        retrieve_passages(spark, folder, encoder, k), questions, model
    )


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each question, find the finalised notes that contain all its keywords."""
    questions = read_table(spark, folder, "search_questions")
    return keywords.find_keyword_matches(
        _read_notes(spark, folder), "admission_id", "note", questions
    )


def keyword_search_misses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Count how many of each question's ``k`` nearest sentences a keyword search would miss."""
    return keywords.count_keyword_misses(
        _read_sentences(spark, folder), _read_questions(spark, folder), k
    )
