"""Brute-force DuckDB SQL that computes the text queries' expected results from the same tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NORMALIZED_WORDS = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D[:punct:]]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
    reached(doc_id, found) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = found)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(found) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

WORDS_AFTER_PASSAGE_DEDUP = f"""
    WITH
    worded AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
            unnest(list_transform(
                range(1, len(words) - 11), lambda i: array_to_string(words[i:i + 12], ' ')
            )) AS run
        FROM worded),
    judged AS (
        SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
        FROM placed),
    covered AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS goes
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
    WINDOW same AS (PARTITION BY lowered)"""

# Assumes that every benchmark item has at least five words.
BENCHMARK_CONTAMINATION = f"""
    WITH
    worded AS (
        SELECT doc_id, NULL AS item_id, {_NORMALIZED_WORDS} AS words FROM documents
        UNION ALL SELECT NULL, item_id, {_NORMALIZED_WORDS} FROM benchmark),
    shingles AS (
        SELECT DISTINCT doc_id, item_id, unnest(list_transform(
            range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' ')
        )) AS shingle
        FROM worded),
    items AS (
        SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
        FROM shingles WHERE item_id IS NOT NULL),
    found AS (
        SELECT doc_id, items.item_id, count(*) / size AS part
        FROM shingles JOIN items USING (shingle)
        GROUP BY doc_id, items.item_id, size HAVING part >= 0.8)
    SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
        first(item_id ORDER BY part DESC, item_id) AS item_id,
        coalesce(max(part), 0) AS containment
    FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

# Covers only the language model score columns that do not depend on the neural network.
WORD_COUNT_SCORES = f"""
    WITH
    tokens AS (
        SELECT doc_id, held_out,
            unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
        sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""
