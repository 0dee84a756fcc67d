"""Fuzz tests comparing the export reader with Python's JSON parser on corrupted lines."""

import json
import random

import pyarrow as pa
import pytest

from conceptspace.sources.export import profile_field_types, parse_lines
from tests.queries.test_upkeep import expected_field_types
from tests.support.brute_force import parse_export_line
from tests.support.compare import assert_same_rows, collect_rows

JSON_FUZZ_TOKENS = [
    *'"\\{}[],: \t\n/0-.e+xé\x00',
    "",
    "null",
    "true",
    '"id"',
    '"a":1',
    "\\u00",
    "/**/",
]


def random_value(rng, depth=0):
    choices = [None, True, 0, -1.5e-7, "", "s", 'say "{[', "back\\", "é\n𠀒"]
    if depth < 2:
        choices.append([random_value(rng, depth + 1)] * rng.randrange(3))
        choices.append(random_object(rng, depth + 1))
    return rng.choice(choices)


def random_object(rng, depth=0):
    keys = rng.sample(["id", "title", "text", "Id", "seal", '"'], rng.randrange(5))
    return {key: random_value(rng, depth) for key in keys}


def fuzzed_json_line(rng):
    """Serialize a random JSON object and apply up to two random mutations."""
    line = json.dumps(random_object(rng), ensure_ascii=False)
    for _ in range(rng.randrange(3)):
        offset = rng.randrange(len(line) + 1)
        line = (
            line[:offset]
            + rng.choice(JSON_FUZZ_TOKENS)
            + line[offset + rng.randrange(2) :]
        )
    return line


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(11)
    return [fuzzed_json_line(rng) for _ in range(30_000)]


@pytest.fixture(scope="module")
def export(spark, lines):
    return spark.createDataFrame(
        pa.table({"line_id": range(len(lines)), "line": lines})
    )


def test_status_and_values(export, lines):
    actual = sorted(parse_lines(export).collect())
    assert [
        row for row, line in zip(actual, lines) if row[2:] != parse_export_line(line)
    ] == []


def test_field_types(export, lines):
    assert_same_rows(
        collect_rows(profile_field_types(export)), expected_field_types(lines)
    )
