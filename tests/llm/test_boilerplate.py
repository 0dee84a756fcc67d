"""Test line deduplication against exact distinct-site counts."""

import random
from collections import defaultdict

import pytest

from conceptspace.llm import boilerplate
from conceptspace.operators import joins
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows


def expected_cleaned_rows(
    rows: list[dict], min_sites: int, keep_first: bool
) -> list[tuple]:
    def get_stripped_lines(row: dict) -> list[str]:
        return [line.strip(" \t\r\f\v") for line in (row["text"] or "").split("\n")]

    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in filter(None, get_stripped_lines(row)):
            sites_by_line[line].add(row["source"])
            doc_ids_by_line[line] |= {row["doc_id"]} - {None}
    results = []
    for row in rows:
        removed_lines = [
            line_idx
            for line_idx, line in enumerate(get_stripped_lines(row))
            if len(sites_by_line[line]) >= min_sites
            and not (keep_first and row["doc_id"] == min(doc_ids_by_line[line]))
        ]
        lines = dict(enumerate((row["text"] or "").split("\n")))
        cleaned_text = "\n".join(
            lines[line_idx] for line_idx in sorted(lines.keys() - removed_lines)
        )
        results.append(
            (
                row["doc_id"],
                cleaned_text if removed_lines else row["text"],
                removed_lines,
            )
        )
    return results


def make_sample_rows() -> list[dict]:
    rng = random.Random(12)
    lines = [
        "",
        " ",
        "Menu",
        " Menu\r",
        "menu",
        *(corpus.random_text(rng, 6) for _ in range(120)),
    ]
    sources = [None, *["busy"] * 6, *"abcdefgh"]
    rows = [
        corpus.make_document(
            doc_id, "\n".join(rng.choices(lines, k=6)), source=rng.choice(sources)
        )
        for doc_id in range(150)
    ]
    repetitive_texts = ["Menu\nown\n" * 20_000, *["one site only"] * 80]
    rows += corpus.make_documents(corpus.edge_case_texts() + repetitive_texts, 200)
    return corpus.with_edge_case_ids(rows, "Menu\nrepeated", "shared id\nMenu")


@pytest.mark.parametrize(
    ("keep_first", "broadcast_bytes"), [(False, joins.BROADCAST_BYTES), (True, 0)]
)
def test_removes_only_boilerplate_lines(
    documents_of, monkeypatch, keep_first, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_sample_rows()
    documents_df = documents_of(rows, "removed_lines")
    results = collect_rows(
        boilerplate.remove_boilerplate(documents_df, min_sites=5, keep_first=keep_first)
    )
    corpus.assert_rows_pass_through(results, rows, changed=["text"])
    actual = [(row["doc_id"], row["text"], row["removed_lines"]) for row in results]
    assert_same_rows(actual, expected_cleaned_rows(rows, 5, keep_first))


def test_site_counts_are_exact_near_threshold_with_low_precision_sketch(documents_of):
    site_counts = [1, 30, *range(190, 210), 900]
    texts = [
        "\n".join(f"line {n}" for n in site_counts if site < n) for site in range(900)
    ]
    rows = [
        corpus.make_document(site, text, source=f"site{site}")
        for site, text in enumerate(texts)
    ]
    occurrences_df = boilerplate.extract_line_occurrences(documents_of(rows))
    results = collect_rows(
        boilerplate.find_boilerplate_lines(occurrences_df, min_sites=200, sketch_bits=6)
    )
    assert sorted(row["sites"] for row in results if row["is_exact"]) == list(
        range(200, 210)
    )
    assert [row["sites"] for row in results if not row["is_exact"]] == [
        pytest.approx(900, rel=0.4)
    ]


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(boilerplate.remove_boilerplate(documents_of([]))) == []
