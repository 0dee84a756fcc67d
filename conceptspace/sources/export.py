"""Read, validate and profile question exports in schemaless JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from conceptspace.functions.json_fields import (
    decode_string,
    get_field_value,
    json_type,
    deduplicate_fields,
    parse_json_fields,
)
from conceptspace.sources.scratch import materialize
from conceptspace.sources.tables import Table, require_columns

LINE_SCHEMA = "line_id bigint, line string"
STATUS_OK = "ok"
_FIELDS = ("id", "title", "text")


def read_lines(spark: SparkSession, source: Table) -> DataFrame:
    """Read ``(line_id, line)`` from a table with those columns, or from ``text`` format files.

    For text files, line ids are unique and increasing within each split, but not consecutive.
    """
    lines = source.read(spark)
    if source.format == "text":
        return lines.select(monotonically_increasing_id(), "value").toDF(
            "line_id", "line"
        )
    require_columns(lines, "the export", "line_id", "line")
    return lines.select("line_id", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, returning ``(line_id, line, status, id, title, text)``.

    The status is ``malformed`` unless the line is exactly one JSON object, ``bad_id`` unless its
    id is a non-empty string, ``bad_field`` if title or text is neither a string nor null, and
    ``ok`` otherwise. Fields are populated only for ``ok`` lines, where a missing title or text
    defaults to an empty string.
    """
    parsed = parse_json_fields(lines).withColumns(
        {name: get_field_value(col("fields"), name) for name in _FIELDS}
    )
    id_, title, text = (col(name) for name in _FIELDS)
    types_valid = json_type(title).isin("string", "null") & json_type(text).isin(
        "string", "null"
    )
    status = (
        when(col("fields").isNull(), "malformed")
        .when((json_type(id_) != "string") | (decode_string(id_) == ""), "bad_id")
        .when(~types_valid, "bad_field")
        .otherwise(STATUS_OK)
    )
    decoded_columns = [
        when(
            col("status") == STATUS_OK, coalesce(decode_string(col(name)), lit(""))
        ).alias(name)
        for name in _FIELDS
    ]
    return parsed.withColumn("status", status).select(
        "line_id", "line", "status", *decoded_columns
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Compute ``(field, json_type, n_lines, share)`` over the lines that are valid JSON objects."""
    # Append a null sentinel entry to every object, so the same pass also counts the objects.
    entries = array_append(deduplicate_fields(col("fields")), lit(None))
    counts = materialize(
        parse_json_fields(lines)
        .select(inline(entries))
        .groupBy(
            decode_string(col("key")).alias("field"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("n_lines"))
    )
    n_objects = counts.filter(col("field").isNull()).agg(F.sum("n_lines")).first()[0]
    field_counts = counts.filter(col("field").isNotNull())
    return field_counts.withColumn(
        "share", col("n_lines") / lit(n_objects).cast("double")
    )
