"""Independent DuckDB reference queries for the corpus query columns that SQL can express."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PAGE_REVISITS = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
        if(page_id = response, 'response', 'revisit') AS record_type,
        nullif(response, page_id) AS refers_to
    FROM payloads
"""

EXACT_NEIGHBOURS = """
    WITH vectors AS (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x <> 0 FOR x IN embedding])
    )
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, v.vec_id) <= 20
"""

UNIGRAM_SCORES = rf"""
    WITH tokens AS (
        SELECT doc_id, held_out,
            unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), '')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT CAST(sum(n) AS BIGINT) AS total, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, total AS train_tokens,
        sum(log10((coalesce(n, 0) + 1) / (total + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""

LICENSE_PHRASES = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ),
    labelled AS (
        SELECT doc_id, len(words) AS n_words, [
            CASE WHEN words[i : i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN words[i : i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN words[i : i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
            FOR i IN range(1, len(words) + 1)
        ] AS labels
        FROM texts
    ),
    placed AS (
        SELECT *, [i - 1 FOR i IN range(1, n_words + 1) IF labels[i] IS NOT NULL] AS starts
        FROM labelled
    )
    SELECT doc_id, n_words, len(starts) AS n_base, list_min(starts) AS first_word,
        list_max(starts) AS last_word,
        coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
    FROM placed
"""
