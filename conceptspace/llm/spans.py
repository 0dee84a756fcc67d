"""Column expressions for locating and replacing text spans.

Positions are zero-based code point offsets, and span ends are exclusive. Spark resolves a string
offset by scanning from the start, so this module avoids indexing into strings, which would take
quadratic time on long texts with many matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARACTERS = 48
_PREFIX_SUM_BLOCK_SIZE = 128


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Sum an integer array."""
    return aggregate(values, lit(0), lambda acc, value: acc + value)


def _prefix_sums_from(start: Column, values: Column) -> Column:
    return aggregate(
        values,
        F.array(start),
        lambda sums, value: array_append(sums, element_at(sums, -1) + value),
    )


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_block(block: Column, offset: Column) -> Column:
        return F.slice(_prefix_sums_from(offset, block), 2, _PREFIX_SUM_BLOCK_SIZE)

    def scan_all_blocks(blocks: Column) -> Column:
        offsets = _prefix_sums_from(lit(0), transform(blocks, total))
        return flatten(zip_with(blocks, F.slice(offsets, 1, size(blocks)), scan_block))

    return bind_once(bind_once(values, split_into_blocks), scan_all_blocks)


def remove_ranges(items: Column, starts: Column, ends: Column) -> Column:
    """Remove the ranges given by ascending ``starts`` and ``ends``. Ranges may overlap."""

    def slice_between_ranges(array: Column) -> Column:
        return zip_with(
            array_prepend(ends, 0),
            array_append(starts, size(array)),
            lambda start, end: F.slice(array, start + 1, greatest(end - start, lit(0))),
        )

    return flatten(bind_once(items, slice_between_ranges))


def _split_on_matches(text: Column, pattern: str) -> Column:
    """Return the matches of ``pattern`` and, if there are any, the text segments around them."""
    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: struct(
            matches.alias("found"),
            when(size(matches) > 0, split(text, pattern)).alias("gaps"),
        ),
    )


def _extract_context(cut: Column, index: Column, before: bool) -> Column:
    """Return the context before or after match ``index``, spanning adjacent matches as needed."""
    matches = cut["found"]
    gaps = cut["gaps"]
    max_chars = lit(CONTEXT_CHARACTERS)

    def extend_context(text: Column, step: Column) -> Column:
        if before:
            extended = right(
                concat(gaps[index - step], matches[index - step], text), max_chars
            )
        else:
            extended = left(
                concat(text, matches[index + step], gaps[index + step + 1]), max_chars
            )
        return when(length(text) < max_chars, extended).otherwise(text)

    def fill_context(text: Column) -> Column:
        # Matches are non-empty, so at most max_chars neighbouring matches are needed.
        num_neighbours = least(
            index if before else size(matches) - 1 - index, max_chars
        )
        context = aggregate(sequence(lit(1), num_neighbours), text, extend_context)
        return when(
            (num_neighbours > 0) & (length(text) < max_chars), context
        ).otherwise(text)

    return bind_once(
        right(gaps[index], max_chars) if before else left(gaps[index + 1], max_chars),
        fill_context,
    )


def _locate_matches(cut: Column, rule: Column) -> Column:
    matches, gaps = cut["found"], cut["gaps"]
    end_deltas = transform(
        matches, lambda value, index: length(gaps[index]) + length(value)
    )

    def build_match(end: Column, index: Column) -> Column:
        context = concat_ws(
            " ", *(_extract_context(cut, index, before) for before in (True, False))
        )
        return struct(
            (end - length(matches[index])).alias("start"),
            rule.alias("rule"),
            end.alias("end"),
            matches[index].alias("value"),
            context.alias("context"),
        )

    return transform(prefix_sums(end_deltas), build_match)


def find_matches(text: Column, patterns: Sequence[str]) -> Column:
    """Find the leftmost non-overlapping matches of each pattern.

    The result is an array of ``(start, rule, end, value, context)``, ordered by ``rule`` (the
    pattern index) and then by ``start``. ``context`` contains up to ``CONTEXT_CHARACTERS`` on each
    side, including any other matches. Patterns must not match the empty string.
    """
    return flatten(
        transform(
            F.array(*(_split_on_matches(text, pattern) for pattern in patterns)),
            _locate_matches,
        )
    )


def select_by_rule(rule: Column, branches: Sequence[Column]) -> Column:
    """Return the branch at index ``rule`` without evaluating the others."""
    case_expr = when(rule == 0, branches[0])
    for index, branch in enumerate(branches[1:], start=1):
        case_expr = case_expr.when(rule == index, branch)
    return case_expr


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each span in ``text`` with ``placeholder``, merging overlapping spans."""

    def build_events(field: str, delta: int) -> Column:
        delta_col = lit(delta).alias("step")
        return transform(
            spans[field], lambda position: struct(position.alias("at"), delta_col)
        )

    def find_merged_boundaries(events: Column) -> Column:
        """Return the text bounds and the positions where span depth changes to or from zero."""
        depths = prefix_sums(events["step"])
        positions = zip_with(
            events,
            depths,
            lambda event, depth: when(depth.isin(0, event["step"]), event["at"]),
        )
        return concat(F.array(lit(0)), array_compact(positions), F.array(length(text)))

    def replace_spans(characters: Column, boundaries: Column) -> Column:
        def extract_segment(index: Column) -> Column:
            start = boundaries[index]
            end = boundaries[index + 1]
            return array_join(F.slice(characters, start + 1, end - start), "")

        start_indices = sequence(lit(0), size(boundaries) - 2, lit(2))
        return array_join(transform(start_indices, extract_segment), placeholder)

    merged_boundaries = bind_once(
        sort_array(concat(build_events("start", 1), build_events("end", -1))),
        find_merged_boundaries,
    )
    redacted = bind_once(
        split(text, ""),
        lambda characters: bind_once(
            merged_boundaries, lambda bounds: replace_spans(characters, bounds)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
