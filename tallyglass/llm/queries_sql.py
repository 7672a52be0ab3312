"""Reference DuckDB SQL for the exactly reproducible parts of the corpus queries, used to check results in tests."""

import string

_WORD = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD})"
_LOWER_WORDS = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), "
    f"{_WORD})"
)

BASE_RULE_COUNTS = f"""
WITH split AS (
    SELECT doc_id, text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD}))
               AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                   unnest(list_zip(words[:-3], words[2:], words[3:], true)) AS phrase
            FROM split WHERE len(words) >= 3
        ) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    )
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n_places FROM repeated GROUP BY ALL) USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT doc_id, concat_ws(' ', unnest(words[:-4]), unnest(words[2:-3]), unnest(words[3:-2]), unnest(words[4:]))
               AS shingle
    FROM split WHERE len(words) >= 4
    UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 3
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

# Bitwise CRC-32 of the id's decimal string. 3988292384 is the reversed CRC-32 polynomial.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    flatten(list_transform(
        string_split(doc_id::VARCHAR, ''),
        lambda digit: list_transform(range(8), lambda place: (ascii(digit) >> place) & 1)
    )),
    lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)),
    4294967295
))"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' end')) AS token
    FROM (SELECT *, {_ID_CHECKSUM} % 7 = 2 AS held_out FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

_VALID_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda entry: isfinite(entry))) = len(embedding)"""

GRID_DEVIATIONS = f"""
WITH entries AS (
    SELECT vec_id, unnest(range(len(vector))) AS dimension, floor(1024 * unnest(vector))::BIGINT + 100000 AS x
    FROM ({_VALID_VECTORS})
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM entries JOIN (SELECT dimension, count(*) AS n, sum(x) AS total FROM entries GROUP BY ALL) USING (dimension)
GROUP BY ALL"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE directed AS (FROM ({_VALID_VECTORS}) WHERE list_dot_product(vector, vector) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM directed a JOIN directed b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id"""
