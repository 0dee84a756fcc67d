from collections import Counter

from conceptspace.plans import upkeep
from tests.support.brute_force import parse_export_line, parse_object
from tests.support.compare import assert_same_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def expected_merged_records(truth):
    columns = ("record_id", "id", "title", "text", "forum", "change_id")
    return [[row.get(column) for column in columns] for row in truth.merged.questions]


def test_load_question_export(run, truth):
    lines = truth.table("question_export")
    expected = [(row["line_id"], *parse_export_line(row["line"])) for row in lines]
    assert_same_rows(run(upkeep.load_question_export), expected)


def expected_field_types(lines):
    objects = [fields for fields in map(parse_object, lines) if fields is not None]
    counts = Counter(
        (name, JSON_TYPES[type(value)])
        for fields in objects
        for name, value in fields.items()
    )
    return [
        (*field_and_type, count, count / len(objects))
        for field_and_type, count in counts.items()
    ]


def test_export_field_types(run, truth):
    lines = [row["line"] for row in truth.table("question_export")]
    assert_same_rows(run(upkeep.export_field_types), expected_field_types(lines))


def test_validate_corpus(run, truth):
    id_counts = Counter(row["id"] for row in truth.questions)
    expected = []
    for row in truth.questions:
        problems = [
            f"null_{name}" for name in ("id", "title", "text") if row[name] is None
        ]
        if row["id"] is not None and id_counts[row["id"]] > 1:
            problems.append("repeated_id")
        if row["record_id"] not in truth.row_of:
            problems.append("too_few_terms")
        expected += [(row["record_id"], problem, row["id"]) for problem in problems]
    assert_same_rows(run(upkeep.validate_corpus), expected)


def test_merge_question_changes(run, truth):
    assert_same_rows(run(upkeep.merge_question_changes), expected_merged_records(truth))


def test_update_term_statistics(run, truth):
    assert_same_rows(run(upkeep.update_term_statistics), truth.merged.statistics())
