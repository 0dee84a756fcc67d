"""DuckDB SQL equivalents of the text queries, over views named after the forum's tables."""


def _lower_sql(expr: str) -> str:
    """Build lowercasing SQL, handling two Unicode cases that DuckDB's per-letter mapping misses."""
    final_sigma = r"([\p{Lu}\p{Ll}\p{Lt}][.'']?)Σ([.'']?(?:[^\p{Lu}\p{Ll}\p{Lt}.'']|$))"
    dotted_i_sql = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_sql}, '{final_sigma}', '\1ς\2', 'g'))"


def analysis_ctes(table_name: str, prefix: str = "") -> str:
    """Build the ``tokens``, ``lemmas`` and ``terms`` CTEs over ``(record_id, title, text)``."""
    return rf"""
{prefix}tokens AS (
    SELECT record_id, field, CAST(generate_subscripts(words, 1) - 1 AS INT) AS pos,
           unnest(words) AS token
    FROM (
        SELECT record_id, field,
               regexp_extract_all(content, '[\pL\p{{Nd}}]+(?:[._''-][\pL\p{{Nd}}]+)*') AS words
        FROM (SELECT record_id, 'title' AS field, title AS content FROM {table_name}
              UNION ALL SELECT record_id, 'text', text FROM {table_name})
    )
),
{prefix}lemmas AS (
    SELECT *, CASE WHEN length(lemma) < 3 THEN 'too_short'
                   WHEN lemma IN (SELECT value FROM stop_words) THEN 'stopped'
                   WHEN regexp_matches(lemma, '[^\pL\p{{Nd}}]') THEN 'not_alphanumeric'
                   ELSE 'term' END AS outcome
    FROM (SELECT t.*, coalesce(d.lemma, token) AS lemma, form IS NOT NULL AS in_dictionary
          FROM {prefix}tokens t LEFT JOIN lemma_forms d ON form = {_lower_sql("token")})
),
{prefix}terms AS (
    SELECT record_id, field, pos, {_lower_sql("lemma")} AS term
    FROM {prefix}lemmas WHERE outcome = 'term'
)"""


ANALYSIS_CTES = analysis_ctes("questions")

DOCUMENT_FIELDS = "SELECT record_id, id, title, text FROM questions"

TOKENS = f"WITH {ANALYSIS_CTES} SELECT * FROM tokens"

TOKEN_LEMMAS = f"""
WITH {ANALYSIS_CTES}
SELECT token, lemma, in_dictionary, count(*) AS occurrences FROM lemmas GROUP BY ALL
"""

STOP_LIST_EFFECT = rf"""
WITH {ANALYSIS_CTES},
lines AS (
    SELECT value AS word, count(*) AS n_lines,
           regexp_full_match(value, '[\pL\p{{Nd}}]{{3,}}') AS usable
    FROM stop_words GROUP BY value
)
SELECT word, n_lines, usable, count(lemma) AS removed
FROM lines LEFT JOIN lemmas ON lemma = CASE WHEN usable THEN word END
GROUP BY ALL
"""

TERM_LISTS = f"""
WITH {ANALYSIS_CTES}
SELECT record_id, id,
       coalesce(list(term ORDER BY field = 'text', pos) FILTER (term IS NOT NULL), []) AS terms
FROM questions LEFT JOIN terms USING (record_id)
GROUP BY ALL
"""

DOCUMENT_TERM_LISTS = f"SELECT * FROM ({TERM_LISTS}) WHERE len(terms) >= 2"

FILTERED_TOKEN_COUNTS = f"""
WITH {ANALYSIS_CTES}
SELECT record_id,
       CAST(count(token) AS INT) AS n_tokens,
       CAST(count(*) FILTER (outcome = 'too_short') AS INT) AS too_short,
       CAST(count(*) FILTER (outcome = 'stopped') AS INT) AS stopped,
       CAST(count(*) FILTER (outcome = 'not_alphanumeric') AS INT) AS not_alphanumeric,
       CAST(count(*) FILTER (outcome = 'term') AS INT) AS n_terms,
       n_terms >= 2 AS kept
FROM questions LEFT JOIN lemmas USING (record_id)
GROUP BY record_id
"""
