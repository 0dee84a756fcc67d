"""Remove boilerplate lines that appear on many sites. Runs entirely in the JVM.

Raw line frequency is a poor signal, since one large site repeats its own content. A line found on
many distinct sites is a cookie notice, a footer or a menu. Sites are counted with a HyperLogLog
sketch per line, which has a bounded size and is merged before the shuffle, so neither a very common
line nor a site that holds most documents causes task skew.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from conceptspace.llm.rows import ROW_KEY, join_list_findings, select_keyed_texts
from conceptspace.llm.spans import remove_ranges
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.scratch import materialize, short_lived_tables

MIN_SITES = 10
SKETCH_BITS = 12

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_MARGIN_STANDARD_ERRORS = 6
_TRIM_CHARACTERS = " \t\r\f\v"


def _split_lines() -> Column:
    return split("text", "\n")


def extract_line_occurrences(
    documents: DataFrame, site_col: str = "source"
) -> DataFrame:
    """Return ``(doc_id, text_hash, site, number, line_hash)`` for every non-blank line.

    ``site`` is a hash of ``site_col``, and ``line_hash`` is the MD5 of the trimmed line.
    """
    return (
        select_keyed_texts(
            documents, xxhash64(col(site_col).cast("string")).alias("site")
        )
        .select(*ROW_KEY, "site", posexplode(_split_lines()).alias("number", "line"))
        .withColumn("line", btrim("line", lit(_TRIM_CHARACTERS)))
        .filter(col("line") != "")
        .select(*ROW_KEY, "site", "number", unhex(md5("line")).alias("line_hash"))
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(line_hash, first_doc_id, sites, is_exact)`` for lines on at least ``min_sites`` sites.

    Lines whose estimate is within the error margin of the threshold are recounted exactly.
    """
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    site_count = col("sites")
    estimates = materialize(
        occurrences.groupBy("line_hash")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        )
        .filter(site_count >= min_sites - margin)
    )
    above_margin = estimates.filter(site_count >= min_sites + margin)
    recounted = (
        SkewAwareLookup(
            estimates.filter(site_count < min_sites + margin).drop("sites"), "line_hash"
        )
        .join(occurrences)
        .groupBy("line_hash", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    return above_margin.withColumn("is_exact", lit(False)).unionByName(
        recounted.withColumn("is_exact", lit(True))
    )


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from the ``text`` of ``documents``.

    Adds a ``removed_lines`` array with the zero-based numbers of the removed lines. Lines are split
    on line feeds and trimmed for comparison; blank lines are always kept. With ``keep_first``, a
    line is kept in the document with the smallest id that contains it, so that one copy of a widely
    duplicated article remains.

    Every row is returned, even if its text ends up empty, and texts are processed in full. Null and
    empty texts are unchanged. All rows with a null ``site_col`` count as one site. Duplicate rows do
    not increase the site count and get the same result, and a row with a null id never counts as
    the first. Empty input gives empty output. Other columns pass through, unless named
    ``removed_lines``.
    """
    with short_lived_tables(documents.sparkSession) as persist_result:
        occurrences = materialize(extract_line_occurrences(documents, site_col))
        boilerplate = materialize(
            find_boilerplate_lines(occurrences, min_sites, sketch_bits)
        )
        to_remove = SkewAwareLookup(
            boilerplate.select("line_hash", "first_doc_id"), "line_hash"
        ).join(occurrences)
        if keep_first:
            to_remove = to_remove.filter(
                col("doc_id").isNull() | (col("doc_id") != col("first_doc_id"))
            )
        findings = persist_result(
            to_remove.groupBy(*ROW_KEY).agg(
                sort_array(collect_set("number")).alias("removed_lines")
            )
        )
    removed_lines = col("removed_lines")
    remaining_lines = remove_ranges(
        _split_lines(), removed_lines, transform(removed_lines, lambda x: x + 1)
    )
    return join_list_findings(documents, findings, "removed_lines").withColumn(
        "text",
        when(size(removed_lines) > 0, array_join(remaining_lines, "\n")).otherwise(
            col("text")
        ),
    )
