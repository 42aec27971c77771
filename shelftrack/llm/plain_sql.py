"""Independent DuckDB SQL reference implementations of selected corpus jobs.

The queries read the ``documents``, ``benchmark`` and ``embeddings`` views. They use full-string and
all-pairs comparisons where the operators use hashes, bounds or automata, so they are only suitable
for small tables.
"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated) GROUP BY doc_id
), lines AS (
    SELECT *, lower(trim(regexp_replace(
               regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'
           ), ' ')) AS form
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged AS (
    SELECT doc_id, line, count(DISTINCT doc_id) OVER (PARTITION BY source, form) AS holders,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS of_host,
           holders > 1000 OR (holders > 5 AND 200 * holders > of_host) AS goes
    FROM lines
), by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, count(*) FILTER (goes) AS gone,
           sum(length(line)) FILTER (goes) AS lost
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(doubled, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           coalesce(gone, 0) AS n_removed_lines, coalesce(lost, 0)::BIGINT AS removed_chars,
           coalesce(2 * lost > length(body) OR length(body) - lost < 200, false) AS depleted
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, removed_chars, depleted
FROM measured
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS number, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark)
), words AS MATERIALIZED (
    SELECT doc_id, item_id, number, least(len(words), 13) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), equal_words AS (
    -- The words of one shared passage have the same shift, and the same gap to their rank.
    SELECT doc.doc_id, doc.place, item.item_id, item.number, item.width,
           doc.place - item.place AS shift,
           doc.place - row_number() OVER (
               PARTITION BY doc.doc_id, item.number, shift ORDER BY doc.place) AS gap
    FROM words AS doc JOIN words AS item USING (word)
    WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
), passages AS MATERIALIZED (
    SELECT doc_id, item_id, width, min(place) AS opens, max(place) AS closes
    FROM equal_words GROUP BY doc_id, item_id, number, width, shift, gap
), hits AS (
    FROM passages WHERE closes - opens + 1 >= width
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(opens, closes + 1)) AS place FROM hits)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(least(hits.closes, other.closes) - other.opens + 1) AS longest
    FROM hits JOIN passages AS other USING (doc_id)
    WHERE other.opens <= hits.opens AND other.closes >= hits.opens + hits.width - 1
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(longest, 0) AS longest_hit
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE item_id IS NULL
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles AS a JOIN shingles AS b USING (shingle)
          WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(partners, 0) AS n_links
FROM (SELECT doc_id, min(found) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, count(*) AS partners FROM links GROUP BY one) USING (doc_id)
"""

NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a, usable AS b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS found FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = found
)
SELECT vec_id, coalesce(partners, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(found) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT one AS vec_id, count(*) AS partners FROM links GROUP BY one) USING (vec_id)
"""

_CODEBOOK_STEP_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT DISTINCT ON (vec_id, part) vec_id, part, entry, sum((x - y) * (x - y)) AS error
    FROM components JOIN book_{0} USING (part, place)
    GROUP BY vec_id, part, entry ORDER BY error, entry
), book_{1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, y)::BIGINT AS y
    FROM book_{0} LEFT JOIN (
        SELECT part, entry, place, sum(x) AS total, count(*) AS n
        FROM components JOIN assigned_{0} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""

VECTOR_CODES_SQL = f"""
WITH components AS MATERIALIZED (
    SELECT vec_id, place // (size // 4) AS part, place, floor(1024 * value::DOUBLE)::BIGINT AS x
    FROM (
        SELECT vec_id, len(embedding) AS size, generate_subscripts(embedding, 1) - 1 AS place,
               unnest(embedding) AS value
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    )
), book_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y
    FROM components QUALIFY entry < 256
), {",".join(_CODEBOOK_STEP_SQL.format(step, step + 1) for step in range(5))}, codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(error)::BIGINT AS error
    FROM assigned_4 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM book_4)
           AS codebooks_sha256
FROM codes JOIN embeddings USING (vec_id)
"""
