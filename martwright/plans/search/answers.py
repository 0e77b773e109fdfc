"""Answer questions from retrieved passages, citing every statement."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import split_sentences, tokens
from martwright.operators.ranking import first_per_key
from martwright.plans.search.keywords import extract_keywords
from martwright.plans.search.passages import CITATION_COLUMNS

# Model factory, called once per task. Returns a function that maps prompts to answers.
LanguageModel = Callable[[], Callable[[Sequence[str]], Sequence[str]]]

NO_ANSWER = "The retrieved notes do not mention this."
PARTIAL_ANSWER = "No retrieved note covers the whole question. The closest lacks: %s. "

_PROMPT_TEMPLATE = (
    "Answer the question from the numbered quotes alone, and cite each claim by its number.\n"
    "Quotes: %s\nQuestion: %s\nAnswer:"
)


def _extract_evidence(retrieved: DataFrame, question_keywords: DataFrame) -> DataFrame:
    """For each question, admission and keyword, select the matching sentence with most keywords."""
    sentences = (
        retrieved.withColumnRenamed("rank", "passage_rank")
        .join(question_keywords, "question_id")
        .select(
            "*", F.posexplode(split_sentences(F.col("passage"))).alias("place", "quote")
        )
        .withColumn("matched", F.array_intersect("keywords", tokens(F.col("quote"))))
        .withColumn("keyword", F.explode_outer("matched"))
        .drop("passage")
        # Each question has only a few passages, so all downstream steps can reuse this shuffle.
        .repartition("question_id")
    )
    order_by = [F.size("matched").desc(), "passage_rank", "place"]
    return first_per_key(
        sentences, ["question_id", "admission_id", "keyword"], order_by
    )


def _select_best_admissions(evidence: DataFrame) -> DataFrame:
    """Select admissions whose notes match all keywords, falling back to the closest match."""
    quote_struct = F.struct("passage_rank", "place", *CITATION_COLUMNS, "quote")
    admissions = evidence.groupBy(
        "question_id", "question", "keywords", "admission_id"
    ).agg(
        F.array_except("keywords", F.collect_set("keyword")).alias("missing_keywords"),
        F.sort_array(
            F.collect_set(F.when(F.col("keyword").isNotNull(), quote_struct))
        ).alias("quotes"),
        F.min("passage_rank").alias("nearest"),
    )
    missing_count = F.size("missing_keywords")
    admission_rank = F.row_number().over(
        Window.partitionBy("question_id").orderBy(missing_count, "nearest")
    )
    ranked = admissions.withColumn("standing", admission_rank)
    return ranked.filter((missing_count == 0) | (F.col("standing") == 1))


def _generate_text(prompt: Column, model: LanguageModel) -> Column:
    @F.arrow_udf("string")
    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        complete_prompts = model()
        for batch in batches:
            prompts = batch.dictionary_encode()
            answers = pa.array(
                complete_prompts(prompts.dictionary.to_pylist()), pa.string()
            )
            yield answers.take(prompts.indices)

    return generate.asNondeterministic()(prompt)


def generate_answers(
    retrieved: DataFrame, questions: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Answer each question that has retrieved passages, with ``citations`` for the [n] markers.

    Admissions are evaluated independently, so different patients' notes never combine into one
    match. ``match`` is ``full`` if every cited admission contains all of the question's keywords.
    For ``partial``, the answer lists the keywords missing from the closest admission; for ``none``,
    it is ``NO_ANSWER``. Answers quote sentences verbatim or, if ``model`` is given, are generated
    from those quotes.
    """
    question_keywords = questions.select(
        "question_id",
        F.col("text").alias("question"),
        extract_keywords(F.col("text")).alias("keywords"),
    )
    quotes = F.flatten(
        F.sort_array(F.collect_list(F.struct("standing", "quotes")))["quotes"]
    )

    def build_citation(quote: Column, index: Column) -> Column:
        source_fields = (
            quote[name].alias(name) for name in (*CITATION_COLUMNS, "quote")
        )
        return F.struct((index + 1).alias("number"), *source_fields)

    question_citations = (
        _select_best_admissions(_extract_evidence(retrieved, question_keywords))
        .groupBy("question_id", "question", "keywords", "missing_keywords")
        .agg(F.transform(quotes, build_citation).alias("citations"))
    )
    statements = F.transform(
        "citations",
        lambda c: F.format_string(
            'Admission %d: "%s" [%d]', c.admission_id, c.quote, c.number
        ),
    )
    answer = F.when(F.size("citations") > 0, F.array_join(statements, " "))
    if model:
        prompt = F.when(
            answer.isNotNull(), F.format_string(_PROMPT_TEMPLATE, answer, "question")
        )
        answer = _generate_text(prompt, model)
    missing_count = F.size("missing_keywords")
    keyword_count = F.size("keywords")
    caveat = F.format_string(PARTIAL_ANSWER, F.array_join("missing_keywords", ", "))
    answer = F.concat(F.when(missing_count > 0, caveat).otherwise(""), answer)
    match_type = (
        F.when(F.size("citations") == 0, "none")
        .when(missing_count > 0, "partial")
        .otherwise("full")
    )
    return question_citations.select(
        "question_id",
        "question",
        F.coalesce(answer, F.lit(NO_ANSWER)).alias("answer"),
        "citations",
        ((keyword_count - missing_count) / F.greatest(keyword_count, F.lit(1))).alias(
            "keyword_coverage"
        ),
        match_type.alias("match"),
        "missing_keywords",
    )
