"""DuckDB SQL equivalents of the corpus validation and update queries."""

from conceptspace.plans.weighting_sql import MATRIX_CTES, MERGED_CTES, weighting_ctes

CORPUS_VALIDATION_ISSUES = f"""
WITH {MATRIX_CTES}
SELECT record_id, 'null_id' AS problem, id FROM questions WHERE id IS NULL
UNION ALL
SELECT record_id, 'repeated_id', id FROM questions QUALIFY count(id) OVER (PARTITION BY id) > 1
UNION ALL
SELECT record_id, 'null_title', id FROM questions WHERE title IS NULL
UNION ALL
SELECT record_id, 'null_text', id FROM questions WHERE text IS NULL
UNION ALL
SELECT record_id, 'too_few_terms', id FROM questions ANTI JOIN kept USING (record_id)
"""

MERGED_CORPUS = f"WITH {MERGED_CTES} SELECT * FROM merged"

MERGED_TERM_STATISTICS = f"""
WITH {MERGED_CTES}, {weighting_ctes("merged")}
SELECT term, term_count, doc_freq, idf FROM statistics
"""
