WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT doc_id, start, array_to_string(words[start:start + 19], ' ') AS passage
    FROM texts, unnest(range(1, len(words) - 18)) AS starts(start)
), later AS (
    SELECT doc_id, start FROM passages
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM later, unnest(range(start, start + 20)) AS covered(place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, place: NOT coalesce(list_contains(places, place), false)),
        ' '
    ), '')) AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
