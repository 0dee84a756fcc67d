"""DuckDB SQL equivalents of the vocabulary and TF-IDF queries."""

from conceptspace.plans.text_sql import analysis_ctes


def weighting_ctes(table_name: str, prefix: str = "") -> str:
    """Build the text analysis CTEs, followed by ``counts``, ``statistics`` and ``vocabulary``."""
    return f"""{analysis_ctes(table_name, prefix)},
{prefix}counts AS (
    SELECT record_id, term, count(*) AS tf FROM {prefix}terms GROUP BY record_id, term
    QUALIFY sum(count(*)) OVER (PARTITION BY record_id) >= 2
),
{prefix}statistics AS (
    SELECT term, CAST(sum(tf) AS BIGINT) AS term_count, count(*) AS doc_freq,
           ln((SELECT count(DISTINCT record_id) + 1 FROM {prefix}counts) / (count(*) + 1)) AS idf,
           CAST(row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS INT) AS term_idx
    FROM {prefix}counts GROUP BY term
),
{prefix}vocabulary AS (SELECT * FROM {prefix}statistics WHERE term_idx < 50000)"""


def _rank_sql(partition_by: str, tie_breaker: str) -> str:
    order_by = f"round(weight, 9) DESC, {tie_breaker}"
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS rank"


MERGED_CTES = """
latest AS (
    SELECT * FROM question_changes
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT record_id, id, title, text, forum, change_id AS last_change_id
    FROM latest WHERE op <> 'delete'
    UNION ALL
    SELECT record_id, id, title, text, forum, NULL FROM questions ANTI JOIN latest USING (record_id)
)"""

MATRIX_CTES = f"""{weighting_ctes("questions")},
kept AS (SELECT record_id, id FROM questions SEMI JOIN counts USING (record_id)),
owners AS (SELECT id, max(record_id) AS record_id FROM kept GROUP BY id),
entries AS (
    SELECT record_id, term_idx, term, tf, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term)
),
unit_entries AS (
    SELECT record_id, term_idx, term,
           tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY record_id)) AS unit
    FROM entries WHERE tfidf > 0
),
typed AS (SELECT DISTINCT * FROM (SELECT query_id, unnest(terms) AS term FROM keyword_queries))"""

VOCABULARY = f"WITH {MATRIX_CTES} SELECT term_idx, term, term_count FROM vocabulary"

INVERSE_DOCUMENT_FREQUENCIES = (
    f"WITH {MATRIX_CTES} SELECT term_idx, term, doc_freq, idf FROM vocabulary"
)

TFIDF_ENTRIES = f"WITH {MATRIX_CTES} SELECT * FROM entries"

SPARSE_ROWS = f"""
WITH {MATRIX_CTES}
SELECT record_id, id, (SELECT CAST(count(*) AS INT) FROM vocabulary) AS n_terms,
       coalesce(list(term_idx ORDER BY term_idx) FILTER (tfidf > 0), []) AS indices,
       coalesce(list(tfidf ORDER BY term_idx) FILTER (tfidf > 0), []) AS weights
FROM kept LEFT JOIN entries USING (record_id)
GROUP BY record_id, id
"""

TASK_STATUS = f"""
WITH {MATRIX_CTES}
SELECT task_id, id,
       CASE WHEN record_id IS NOT NULL THEN 'known'
            WHEN id IS NULL THEN 'null_id'
            WHEN id IN (SELECT id FROM questions) THEN 'too_short'
            ELSE 'unknown' END AS status,
       record_id
FROM related_tasks LEFT JOIN owners USING (id)
"""

TERM_DEMAND = f"""
WITH {MATRIX_CTES},
asked AS (
    SELECT term, true AS is_request FROM term_requests UNION ALL SELECT term, false FROM typed
)
SELECT term, term_idx, count(*) FILTER (is_request) AS requests,
       count(*) FILTER (NOT is_request) AS queries
FROM asked LEFT JOIN vocabulary USING (term)
WHERE term IS NOT NULL
GROUP BY ALL
"""

QUERY_WEIGHTS = f"""
WITH {MATRIX_CTES}
SELECT query_id, term_idx, term, idf AS weight FROM typed JOIN vocabulary USING (term)
"""

KEYWORDS = f"""
WITH {MATRIX_CTES}
SELECT record_id, {_rank_sql("record_id", "term_idx")}, term, weight
FROM (SELECT *, tfidf AS weight FROM entries WHERE tfidf > 0)
QUALIFY rank <= 10
"""

CHANGED_TEXTS_CTE = """
changed AS (
    SELECT DISTINCT change_id AS record_id, record_id AS changed_record, title, text, changed_at
    FROM question_changes WHERE op <> 'delete'
)"""

CHANGE_WEIGHTS = f"""
WITH {MATRIX_CTES}, {CHANGED_TEXTS_CTE}, {weighting_ctes("changed", "changed_")}
SELECT record_id AS change_id, changed_record AS record_id, term_idx, tf, tf * idf AS tfidf
FROM changed JOIN changed_counts USING (record_id) JOIN vocabulary USING (term)
"""

VOCABULARY_COVERAGE = f"""
WITH {MATRIX_CTES},
sizes(vocab_size) AS (VALUES (1000), (5000), (10000), (25000), (50000), (100000))
SELECT vocab_size, CAST(count(DISTINCT term) AS INT) AS terms,
       sum(tf) / (SELECT sum(tf) FROM counts) AS occurrence_share,
       count(term) AS entries,
       (SELECT count(*) FROM kept) - count(DISTINCT record_id) AS empty_documents
FROM sizes LEFT JOIN (counts JOIN statistics USING (term)) ON term_idx < vocab_size
GROUP BY vocab_size
"""

VOCABULARY_DRIFT = f"""
WITH {MATRIX_CTES}, {MERGED_CTES}, {weighting_ctes("merged", "merged_")}
SELECT term,
       CASE WHEN a.idf IS NULL THEN 'added' WHEN b.idf IS NULL THEN 'dropped' ELSE 'kept' END
           AS status,
       a.term_idx AS old_idx, b.term_idx AS new_idx, a.idf AS old_idf, b.idf AS new_idf
FROM vocabulary a FULL JOIN merged_vocabulary b USING (term)
"""

TFIDF_NEIGHBOURS = f"""
WITH {MATRIX_CTES},
cosines AS (
    SELECT id, b.record_id AS related_record_id, sum(a.unit * b.unit) AS weight
    FROM (SELECT * FROM owners SEMI JOIN related_tasks USING (id))
    JOIN unit_entries a USING (record_id) JOIN unit_entries b USING (term_idx)
    GROUP BY ALL
)
SELECT c.id, {_rank_sql("c.id", "related_record_id DESC")},
       related_record_id, k.id AS related_id, weight
FROM cosines c JOIN kept k ON record_id = related_record_id
QUALIFY rank <= 10
"""

LITERAL_SEARCH = f"""
WITH {MATRIX_CTES},
unit_queries AS (
    SELECT query_id, term_idx, idf / sqrt(sum(idf * idf) OVER (PARTITION BY query_id)) AS unit
    FROM typed JOIN vocabulary USING (term) WHERE idf > 0
),
cosines AS (
    SELECT query_id, record_id, CAST(count(*) AS INT) AS matched_terms,
           sum(q.unit * d.unit) AS weight
    FROM unit_queries q JOIN unit_entries d USING (term_idx)
    GROUP BY ALL
)
SELECT query_id, {_rank_sql("query_id", "record_id DESC")}, record_id, matched_terms, weight
FROM cosines
QUALIFY rank <= 10
"""

SHARED_TERMS = f"""
WITH {MATRIX_CTES},
shared AS (
    SELECT p.*, a.term_idx, a.term, a.unit * b.unit AS weight
    FROM (SELECT DISTINCT record_id, other_record_id FROM pair_judgments) p
    JOIN unit_entries a ON a.record_id = p.record_id
    JOIN unit_entries b ON b.record_id = p.other_record_id AND b.term_idx = a.term_idx
)
SELECT record_id, other_record_id, {_rank_sql("record_id, other_record_id", "term_idx")}, term, weight,
       sum(weight) OVER (PARTITION BY record_id, other_record_id) AS cosine
FROM shared
QUALIFY rank <= 10
"""
