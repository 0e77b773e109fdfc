"""Brute-force DuckDB SQL that computes the expected results of the exact search queries."""


def _usable(table: str) -> str:
    return f"""(SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {table}
        WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384)"""


def _cosine(left: str, right: str) -> str:
    a, b = f"{left}.embedding", f"{right}.embedding"
    norm_product = f"sqrt(list_dot_product({a}, {a}) * list_dot_product({b}, {b}))"
    return f"coalesce(list_dot_product({a}, {b}) / nullif({norm_product}, 0), 0)"


def _tokens(text_col: str) -> str:
    return rf"list_transform(regexp_extract_all({text_col}, '[\pL\p{{Nd}}]+'), lambda t: lower(t))"


_KEYWORDS = f"""list_filter(list_distinct({_tokens("q.text")}), lambda t:
    t NOT IN ('a', 'about', 'and', 'are', 'for', 'had', 'the', 'what', 'who'))"""

_VECTORS = f"""
WITH sentences AS MATERIALIZED {_usable("topic_sentences")},
questions AS MATERIALIZED {_usable("search_questions")},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, sentence_id) AS rank
    FROM (SELECT question_id, sentence_id, round({_cosine("q", "s")}, 6) AS cosine, s.topic, s.text
          FROM questions q, sentences s))
"""

QUESTION_COSINES = f"""{_VECTORS}
SELECT a.question_id AS id_a, b.question_id AS id_b, a.topic AS topic_a, b.topic AS topic_b,
       round({_cosine("a", "b")}, 6) AS cosine
FROM questions a, questions b"""

SIMILAR_PAIRS = f"""{_VECTORS}
SELECT a.sentence_id AS id_a, b.sentence_id AS id_b, round({_cosine("a", "b")}, 6) AS cosine,
       coalesce(a.topic = b.topic, false) AS same_topic
FROM sentences a JOIN sentences b ON a.sentence_id < b.sentence_id WHERE cosine >= 0.8"""

SIMILARITY_WITHIN_TOPICS = f"""{_VECTORS}
SELECT topic, count(DISTINCT a.sentence_id) AS sentence_count,
       round(avg({_cosine("a", "b")}) FILTER (a.sentence_id <> b.sentence_id), 6) AS mean_cosine
FROM sentences a JOIN sentences b USING (topic) GROUP BY topic"""

SIMILARITY_ACROSS_TOPICS = f"""{_VECTORS}
SELECT a.topic AS topic_a, b.topic AS topic_b, count(DISTINCT a.sentence_id) AS count_a,
       count(DISTINCT b.sentence_id) AS count_b, round(avg({_cosine("a", "b")}), 6) AS mean_cosine
FROM sentences a JOIN sentences b ON a.topic < b.topic GROUP BY 1, 2"""

BEST_SENTENCES = f"""{_VECTORS}
SELECT question_id, rank::INT AS rank, sentence_id, cosine, topic, text FROM ranked WHERE rank <= 2
"""

CORPUS_RANKING = f"""{_VECTORS}
SELECT sentence_id, topic, cosine, rank FROM ranked
WHERE question_id = (SELECT min(question_id) FROM questions)"""

KEYWORD_MISSES = f"""{_VECTORS}
SELECT question_id, count(*) FILTER (rank <= 10) AS neighbours,
       count(*) FILTER (hit) AS keyword_hits,
       count(*) FILTER (rank <= 10 AND hit IS NOT TRUE) AS missed
FROM (SELECT question_id, rank, len(wanted) > 0 AND list_has_all({_tokens("text")}, wanted) AS hit
      FROM (SELECT question_id, {_KEYWORDS} AS wanted FROM questions q)
      LEFT JOIN ranked USING (question_id))
GROUP BY question_id"""

KEYWORD_MATCHES = f"""
SELECT question_id, admission_id, len(list_filter(held, lambda t: list_contains(wanted, t))) AS hits
FROM (SELECT question_id, {_KEYWORDS} AS wanted FROM search_questions q),
     (SELECT admission_id, {_tokens("note")} AS held FROM admissions
      WHERE note_finalised_at IS NOT NULL)
WHERE len(wanted) > 0 AND list_has_all(held, wanted)"""

NOTE_PASSAGES = r"""
SELECT admission_id, (start // 200)::INT AS chunk_no, start::INT AS word_offset,
       len(words[start + 1:start + 250])::INT AS word_count,
       array_to_string(words[start + 1:start + 250], ' ') AS passage
FROM (SELECT admission_id, words, unnest(range(0, len(words), 200)) AS start
      FROM (SELECT admission_id, regexp_extract_all(note, '[^ \t\r\n]+') AS words
            FROM admissions WHERE note_finalised_at IS NOT NULL))
WHERE start = 0 OR start - 200 + 250 < len(words)"""
