"""Helpers for building small test corpora with edge-case rows. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ta ko mi ra nu se lo pa ki".split(),
    "bb": "sch ür berg ein ßt ung acht zw öl".split(),
    "cc": "ра ко ни сто вы же лю да".split(),
}
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "start",
    "end",
    "count",
    "words",
    "line",
    "site",
    "row",
    "a.b",
    "label",
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def make_document(doc_id, text, lang="aa", source="site") -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def make_documents(texts, start_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    long_texts = [random_text(rng, 60_000), "x" * 300_000, "na " * 20_000]
    return [None, "", " \t\r\n\v\f", "one", "a b c\x00d 𠀒𠀓 🙂 é İ", *long_texts]


def with_edge_case_ids(rows: list[dict], text: str, other_text: str) -> list[dict]:
    """Return ``rows`` plus a duplicated row, two texts sharing an ID, and rows with null IDs."""
    edge_cases = zip(
        [9000, 9000, 9001, 9001, None, None], [text, text, text, other_text, text, None]
    )
    return rows + [
        make_document(doc_id, doc_text, None, None) for doc_id, doc_text in edge_cases
    ]


def assert_rows_pass_through(
    output_rows: list[dict], input_rows: list[dict], changed=()
) -> None:
    """Assert that each input row appears exactly once in the output.

    Document columns not listed in ``changed`` and all ``CONFLICTING_COLUMNS`` must be unmodified.
    """

    def serialize_row(row: dict) -> str:
        return repr(
            [row[name] for name in DOCUMENT_SCHEMA.names if name not in changed]
        )

    assert sorted(map(serialize_row, output_rows)) == sorted(
        map(serialize_row, input_rows)
    )
    assert all(
        row[name] == "mine" for row in output_rows for name in CONFLICTING_COLUMNS
    )
