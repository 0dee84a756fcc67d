"""DuckDB SQL equivalents of the streaming jobs' state after all input has been processed."""

from conceptspace.plans.text_sql import analysis_ctes
from conceptspace.plans.weighting_sql import CHANGED_TEXTS_CTE, MATRIX_CTES, MERGED_CTES

LATEST_STATES = f"""
WITH {MERGED_CTES}
SELECT record_id, change_id AS last_change_id, op = 'delete' AS deleted,
       merged.id, merged.title, merged.text, merged.forum
FROM latest LEFT JOIN merged USING (record_id)
"""

TERM_STATISTICS = (
    f"WITH {MATRIX_CTES} SELECT term, term_count, doc_freq, idf FROM statistics"
)

DAILY_MISSES = f"""
WITH {MATRIX_CTES}, {CHANGED_TEXTS_CTE}, {analysis_ctes("changed", "changed_")}
SELECT CAST(changed_at AS DATE) AS change_day, count(DISTINCT record_id) AS changes,
       count(term) AS n_terms, count(term) - count(term_idx) AS missed,
       missed / nullif(n_terms, 0) AS miss_share
FROM changed LEFT JOIN changed_terms USING (record_id) LEFT JOIN vocabulary USING (term)
GROUP BY change_day
"""
