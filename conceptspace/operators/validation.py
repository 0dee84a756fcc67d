"""Record-level data quality checks for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.operators.terms import Lexicon, count_filtered_tokens
from conceptspace.sources.scratch import materialize


def find_validation_issues(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one ``(record_id, problem, id)`` row per failed check.

    The checks cover null fields, duplicate IDs and records dropped for having too few terms.
    """
    id_counts = (
        corpus.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(count("*").alias("id_uses"))
    )
    duplicate_ids = SkewAwareLookup(
        materialize(id_counts.filter(col("id_uses") > 1)), "id"
    )
    flagged = corpus.select("record_id", "id", "title", "text").withColumns(
        {"null_title": col("title").isNull(), "null_text": col("text").isNull()}
    )
    checks = {
        "null_id": col("id").isNull(),
        "repeated_id": col("id_uses").isNotNull(),
        "null_title": col("null_title"),
        "null_text": col("null_text"),
        "too_few_terms": ~col("kept"),
    }
    issues = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    records = duplicate_ids.join(count_filtered_tokens(flagged, lexicon), "left")
    return records.select("record_id", explode(issues).alias("problem"), "id")
