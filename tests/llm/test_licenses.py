"""Test license scanning against a brute-force phrase search and on edited notices."""

import itertools
import random
import re

import pytest

from conceptspace.llm import licenses, queries
from conceptspace.llm.license_templates import LICENSE_NOTICES
from tests.llm import corpus
from tests.llm.test_near_duplicates import ASCII_LOWER
from tests.support.compare import assert_same_rows, collect_rows

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TEMPLATE_SCHEMA = "template string, label string, text string, min_similarity double"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def base_report(row: dict) -> tuple:
    words = split_words(row["text"])
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        row["doc_id"],
        len(words),
        len(matches),
        *start_bounds,
        labels,
        labels,
        float(bool(matches)),
    )


def test_phrase_offsets_match_brute_force_search(spark, folder_of):
    rng = random.Random(11)
    fragments = ["under the", "the MIT", "mit License", "Apache license", "version 2"]
    fragments += ["CC_BY", "nc", "ncé", "İ"]
    fragments += [
        "cc by nc",
        "under the mit",
        "the mit license",
        "license version 2.0",
        "x",
    ]
    texts = [
        rng.choice(" \n-").join(rng.choices(fragments, k=rng.randrange(60)))
        for _ in range(150)
    ]
    rows = corpus.make_documents(
        [*texts, "cc by nc " * 5000, "cc by nc", *corpus.edge_case_texts()]
    )
    result_df = queries.license_scan(spark, folder_of(documents=rows))
    assert_same_rows(collect_rows(result_df), map(base_report, rows))


def test_matches_edited_notices_but_not_reordered_ones(documents_of):
    mit = split_words(LICENSE_NOTICES["mit"])
    edited = [
        *mit[:10],
        "my",
        "own",
        "words",
        *mit[10:20],
        *mit[22:35],
        "other",
        *mit[36:],
    ]
    blocks = [mit[start : start + 5] for start in range(0, len(mit), 5)]
    cases = {
        f"intro {notice} outro": [(label, 1, 1 + len(split_words(notice)), 1.0)]
        for label, notice in LICENSE_NOTICES.items()
    } | {
        "\n * ".join(edited): [("mit", 0, len(edited), (len(mit) - 6) / len(mit))],
        " ".join(mit * 2): [
            ("mit", 0, len(mit), 1.0),
            ("mit", len(mit), 2 * len(mit), 1.0),
        ],
        " ".join(mit[:20]): [],
        " ".join(
            word
            for left, right in zip(blocks[::2], blocks[1::2])
            for word in right + left
        ): [],
    }
    for row in collect_rows(
        licenses.find_licenses(documents_of(corpus.make_documents(cases)))
    ):
        notices = [
            match for match in row["licenses"] if match["template"].endswith("notice")
        ]
        actual = [
            (match["label"], match["start"], match["end"], match["similarity"])
            for match in notices
        ]
        assert actual == cases[row["text"]]


def find_notices(documents_of, texts, templates_df=None) -> dict[str, list[tuple]]:
    result_df = licenses.find_licenses(
        documents_of(corpus.make_documents(texts)), templates_df
    )
    return {
        row["text"]: [
            (match["label"], match["start"], match["end"], match["similarity"])
            for match in row["licenses"]
            if match["template"].endswith("notice")
        ]
        for row in collect_rows(result_df)
    }


def test_allows_contiguous_edits_up_to_edit_limit(documents_of):
    cases = {}
    for label in ("mit", "bsd-2", "unlicense"):
        words = split_words(LICENSE_NOTICES[label])
        size, middle = len(words), len(words) // 2
        for n_inserted in range(1, 3 * size // 10 + 2):
            text = " ".join(words[:middle] + ["extra"] * n_inserted + words[middle:])
            similarity = (size - n_inserted) / size
            cases[text] = [(label, 0, size + n_inserted, similarity)] * (
                similarity >= 0.7
            )
        cases[" ".join(words[:8] + words[20:])] = [
            (label, 0, size - 12, (size - 12) / size)
        ]
    actual = find_notices(documents_of, cases)
    assert sum(actual[text] == expected for text, expected in cases.items()) == len(
        cases
    )


def test_adjacent_license_text_does_not_affect_match(documents_of):
    mit = split_words(LICENSE_NOTICES["mit"])
    edited = mit[:20] + ["other"] * 6 + mit[26:]
    repeated_suffix_text = " ".join(edited + ["extra"] * 8 + mit[-4:])
    cases = {repeated_suffix_text: [("mit", 0, len(mit), (len(mit) - 6) / len(mit))]}
    for left, right in itertools.product(LICENSE_NOTICES, repeat=2):
        text = f"{LICENSE_NOTICES[left]} {LICENSE_NOTICES[right]}"
        boundary = len(split_words(LICENSE_NOTICES[left]))
        cases[text] = [
            (left, 0, boundary, 1.0),
            (right, boundary, len(split_words(text)), 1.0),
        ]
    assert find_notices(documents_of, cases) == cases


def test_min_similarity_threshold_is_inclusive(spark, documents_of):
    words = [f"word{i}" for i in range(50)]
    templates_df = spark.createDataFrame(
        [("our notice", "ours", " ".join(words), 0.9)], TEMPLATE_SCHEMA
    )
    text = " ".join(words[:25] + ["extra"] * 5 + words[25:])
    assert find_notices(documents_of, [text], templates_df) == {
        text: [("ours", 0, 55, 0.9)]
    }


def test_handles_custom_templates_and_edge_case_rows(spark, documents_of):
    template_rows = [("house", "ours", "For our eyes only", 1.0)] * 2 + [
        ("blank", "none", None, 1.0)
    ]
    edge_case_rows = corpus.make_documents(corpus.edge_case_texts())
    rows = corpus.with_edge_case_ids(
        edge_case_rows, "- for OUR eyes, only", "for our eyes"
    )
    templates_df = spark.createDataFrame(template_rows, TEMPLATE_SCHEMA)
    results = collect_rows(
        licenses.find_licenses(documents_of(rows, "licenses", "template"), templates_df)
    )
    corpus.assert_rows_pass_through(results, rows)
    match = {
        "start": 0,
        "end": 4,
        "label": "ours",
        "template": "house",
        "similarity": 1.0,
    }
    assert all(
        row["licenses"] == [match] * ("OUR" in (row["text"] or "")) for row in results
    )


def test_rejects_template_with_too_few_words(spark, documents_of):
    templates_df = spark.createDataFrame(
        [("brief", "mit", "MIT license", 1.0)], TEMPLATE_SCHEMA
    )
    with pytest.raises(Exception, match="brief: fewer than 3 words"):
        licenses.find_licenses(documents_of([]), templates_df)


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(licenses.find_licenses(documents_of([]))) == []
