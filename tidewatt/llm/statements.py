"""Unoptimized DuckDB reference queries that define the output of some corpus jobs, over views of the input tables."""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), steps AS (
    SELECT part, filter_order, step, filter_order[step] AS letter, failed, quality, toxic,
        coalesce(list_min([strpos(filter_order, own) FOR own IN regexp_extract_all(failed, '.')]), 6) AS removed_at
    FROM verdicts LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS numbers (step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INTEGER AS step,
    count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""

HARD_NEGATIVE_TRIPLES = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS codes
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.codes, other.codes)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON len(anchor.codes) = len(other.codes)
    WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
), positives AS (
    SELECT * FROM pairs WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
    (row_number() OVER within_window)::INTEGER AS rank,
    pairs.vec_id AS negative_id, positives.score AS positive_score, pairs.score AS negative_score
FROM positives JOIN pairs USING (anchor_id)
WHERE NOT pairs.is_alike AND 100 * pairs.score BETWEEN 80 * positives.score AND 100 * positives.score
WINDOW within_window AS (PARTITION BY anchor_id, positives.vec_id ORDER BY pairs.score DESC, pairs.vec_id)
QUALIFY rank <= 5
"""
