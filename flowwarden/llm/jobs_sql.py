"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < newest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN newest END AS refers_to
FROM payloads
"""

BASE_PHRASE_PLACES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(phrase, label) AS (VALUES
    (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'), (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT doc_id, label,
           unnest([start FOR start IN range(len(words)) IF words[start + 1:start + len(phrase)] = phrase]) AS place
    FROM texts, phrases)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

MAXIMAL_CONVERSATIONS = """
WITH logs AS (
    SELECT conv_id, list('<|im_start|>' || coalesce(role, 'unknown') || chr(10) || coalesce(text, '')
                         || '<|im_end|>' || chr(10) ORDER BY turn NULLS FIRST) AS turns
    FROM (SELECT DISTINCT * FROM conversations)
    GROUP BY conv_id),
prefixes AS (SELECT unnest([turns[1:count] FOR count IN range(1, len(turns))]) AS turns FROM logs)
SELECT min(conv_id) AS conv_id, len(turns)::INT AS n_turns, count(*) AS n_copies, array_to_string(turns, '') AS text
FROM logs ANTI JOIN prefixes USING (turns)
GROUP BY turns
"""
