"""Keyword search, used as the baseline for evaluating semantic search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import tokens
from martwright.operators.joins import skew_join
from martwright.operators.matrices import EMBEDDING
from martwright.operators.nearest import nearest_neighbours
from martwright.operators.ranking import first_per_key
from martwright.sources.scratch import materialize

# Words ignored when extracting keywords from a question.
STOP_WORDS = ("a", "about", "and", "are", "for", "had", "the", "what", "who")


def extract_keywords(question: Column) -> Column:
    """Return the distinct tokens of a question, excluding stop words."""
    return F.array_except(tokens(question), F.array(*map(F.lit, STOP_WORDS)))


def find_keyword_matches(
    texts: DataFrame, key_col: str, text_col: str, questions: DataFrame
) -> DataFrame:
    """Find texts containing all of a question's keywords; ``hits`` counts every occurrence.

    Each question is joined to texts on its rarest keyword, which avoids fan-out on common words.
    """
    question_keywords = questions.select(
        "question_id", extract_keywords(F.col("text")).alias("wanted")
    )
    query_terms = materialize(
        question_keywords.withColumn("token", F.explode("wanted"))
    )
    tokenized = texts.select(key_col, tokens(F.col(text_col)).alias("all"))
    postings = tokenized.select(
        key_col, F.explode(F.array_distinct("all")).alias("token")
    )
    postings = materialize(
        skew_join(postings, query_terms.select("token").distinct(), ["token"], "semi")
    )
    doc_frequencies = skew_join(
        query_terms, postings.groupBy("token").count(), ["token"], "left"
    )
    rarest_terms = first_per_key(
        doc_frequencies, ["question_id"], [F.asc_nulls_first("count"), "token"]
    )
    candidates = skew_join(postings, materialize(rarest_terms), ["token"]).join(
        tokenized, key_col
    )
    hit_count = F.size(
        F.filter("all", lambda token: F.array_contains("wanted", token))
    ).cast("bigint")
    full_matches = candidates.filter(F.size(F.array_except("wanted", "all")) == 0)
    return full_matches.select("question_id", key_col, hit_count.alias("hits"))


def count_keyword_misses(
    sentences: DataFrame, questions: DataFrame, k: int
) -> DataFrame:
    """Per question, count keyword matches and the top-``k`` neighbours keyword search misses."""
    vectors = sentences.select("sentence_id", EMBEDDING)
    neighbours = nearest_neighbours(
        vectors, ["sentence_id"], questions, "question_id", k
    )
    keyword_matches = find_keyword_matches(sentences, "sentence_id", "text", questions)
    joined = neighbours.join(keyword_matches, ["question_id", "sentence_id"], "full")
    return (
        joined.unionByName(questions.select("question_id"), allowMissingColumns=True)
        .groupBy("question_id")
        .agg(
            F.count("rank").alias("neighbours"),
            F.count("hits").alias("keyword_hits"),
            F.count_if(F.col("rank").isNotNull() & F.col("hits").isNull()).alias(
                "missed"
            ),
        )
    )
