"""A small, fully synthetic forum dataset that covers edge cases for the tests."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TOPICS = ("disk", "query", "mail", "print")
STOPWORD_LINES = [
    "the",
    "the",
    "and",
    "",
    " with",
    "Name",
    "of",
    "don't",
    "our\tours",
    "unused",
]
LEMMAS = {
    "the": "the",
    "went": "go",
    "queries": "query",
    "running": "run",
    "run": "ran",
    "names": "Name",
    "berlins": "Berlin",
    "emails": "e-mail",
    "thee": "the",
    "οδος": "δρόμος",
}
EDGE_CASE_TEXTS = [
    (None, None),
    ("", " \t\n"),
    ("the and", "of THE thee"),
    (None, "lonely"),
    ("twice", "twice"),
    ("zzzq1 zzzq2", "zzzq3"),
    ("Größe ÉTÉ niño", "ΟΔΟΣ ΛΟΓΟΣ İstanbul 𠀒𠀓𠀔 cafés 🙂 disk1 disk2"),
    (
        "asp.net a--b _x_ it's",
        "C# 404 x64 <b>mail1</b> AND with Name names berlins emails",
    ),
    ("Queries", "went running run our ours query2 " + "y" * 5000 + " " + "ab." * 4000),
    ("log", "print1 print2 fault " * 400),
    ("disk1 disk3", None),
]
# Synthetic JSON lines that are deliberately malformed or have invalid field types.
EDGE_CASE_JSON_LINES = [
    "",
    "   ",
    "null",
    "7",
    '"text"',
    "{}",
    '[{"id": "in-array"}]',
    '{"id": "cut", "title": "disk1 disk',
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"},{"seal": 1}]',
    '{"id": "a"}]',
    '{"id": "a",}',
    "{'id': 'single'}",
    '{"id": "nan", "views": NaN}',
    '{"id": "zero", "views": 01}',
    '{"id": "tab", "text": "raw\ttab"}',
    '{"id": "escape", "text": "\\x"}',
    '{"id": 12, "title": 5}',
    '{"id": "", "text": "disk1 disk2"}',
    '{"id": null}',
    '{"ID": "upper", "author": {"id": "inner", "title": "inner"}}',
    '{"id": "typed", "title": ["disk1"], "text": "disk2"}',
    '{"id": "flag", "text": false, "views": "12", "rating": -1.5e3, "big": 1e999}',
    '{"id": 1, "id": "last", "text": {}, "text": "mail1 mail2", "author": {"a": 1, "a": 2}}',
    '{"id": "first", "id": null}',
    ' {"i\\u0064": " padded ", "Title": 3, '
    '"text": "\\"disk1\\"\\n\\ud840\\udc12 disk2\\\\", "": 0}\r',
    '{"id": "{", "title": null, "text": "true"}',
]


def _random_text(rng: random.Random, topic: str, num_words: int) -> str:
    def random_word() -> str:
        stem = rng.choices([topic, "common", "the "], [6, 3, 1])[0]
        return f"{stem}{int(rng.expovariate(0.12))}"

    return " ".join(random_word() for _ in range(num_words))


def _random_timestamp(rng: random.Random, start: str, days: int) -> datetime.datetime:
    offset = datetime.timedelta(days=rng.randrange(days), hours=rng.randrange(2))
    return datetime.datetime.fromisoformat(start) + offset


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _generate_questions(rng: random.Random) -> list[dict]:
    topics = rng.choices(TOPICS, [5, 3, 2, 1], k=70)
    rows = [
        (
            topic,
            _random_text(rng, topic, 3),
            _random_text(rng, topic, rng.randrange(6, 40)),
        )
        for topic in topics
    ]
    rows += [rows[0]] * 40 + [rows[1]] * 2
    rows += [("odd", title, text) for title, text in EDGE_CASE_TEXTS] + [
        ("single", "disk1", "disk2")
    ]
    rng.shuffle(rows)
    return [
        {
            "record_id": 5_000_000_000 + 3 * index,
            "id": _maybe_null(
                rng, rng.choices([f"q{index}", "shared", ""], [20, 2, 1])[0]
            ),
            "title": title,
            "text": text,
            "forum": topic if topic not in TOPICS else _maybe_null(rng, topic),
            "answered": _maybe_null(rng, rng.random() < 0.5),
            "asked_at": _maybe_null(rng, _random_timestamp(rng, "2024-05-15", 70)),
        }
        for index, (topic, title, text) in enumerate(rows)
    ]


def _generate_changes(rng: random.Random, questions: list[dict]) -> list[dict]:
    record_ids = (
        [row["record_id"] for row in questions[:25]] + list(range(7, 20)) + [7] * 15
    )
    texts = [
        (_random_text(rng, topic, 3), _random_text(rng, topic, 20))
        for topic in [*TOPICS, "new"] * 8
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        (questions[3]["title"], questions[3]["text"]),
        ("never1", "never2"),
    ]
    changes = []
    for index, (title, text) in enumerate(texts + [("left", "behind")] * 12):
        op = (
            "delete"
            if title == "left"
            else rng.choice(["insert", "insert", "update", "DELETE"])
        )
        changes.append(
            {
                "change_id": 7_000_000_000 + index,
                "op": op,
                "record_id": rng.choice(record_ids),
                "id": _maybe_null(rng, f"q{rng.randrange(150)}"),
                "title": title,
                "text": text,
                "forum": _maybe_null(rng, rng.choice(TOPICS)),
                "changed_at": _random_timestamp(rng, "2025-01-01", 5),
            }
        )
    changes += rng.sample(changes, 8)
    rng.shuffle(changes)
    return changes


def _random_query_term(rng: random.Random) -> str | None:
    edge_case = rng.choice(
        [None, "", " disk1", "Disk1", "the", "missing", "disk1 disk2", "zzzq1"]
    )
    return rng.choices(
        [_random_text(rng, rng.choice(TOPICS), 1), "disk0", edge_case], [5, 3, 2]
    )[0]


def _generate_judgments(rng: random.Random, questions: list[dict]) -> list[dict]:
    unknown = {"record_id": 1, "forum": None}
    pairs = [(rng.choice(questions), rng.choice(questions)) for _ in range(240)]
    pairs += (
        [pair[::-1] for pair in pairs[:10]] + pairs[:10] + [(questions[0], unknown)]
    )
    pairs += [(row, row) for row in questions[::9]]
    return [
        {
            "judgment_id": index,
            "record_id": left["record_id"],
            "other_record_id": right["record_id"],
            "related": _maybe_null(
                rng, (left["forum"] == right["forum"]) != (rng.random() < 0.05)
            ),
            "judged_at": _maybe_null(rng, _random_timestamp(rng, "2025-01-10", 22)),
        }
        for index, (left, right) in enumerate(pairs)
    ]


def _generate_embeddings(rng: random.Random) -> pa.Table:
    vectors = [
        [rng.gauss(0, 3) for _ in range(rng.choice([3, 3, 3, 5]))] for _ in range(40)
    ]
    vectors += [[1.0, 2.0, 2.0]] * 12 + [[2.0, 4.0, 4.0]]
    vectors += [[1e30, 0.0, 0.0], [1e-30, 0.0, 0.0], [5.0]]
    vectors += [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf"), 1.0, 1.0],
    ]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table({"vec_id": range(len(vectors)), "embedding": embedding})


def _generate_tagged_sentences(rng: random.Random) -> list[dict]:
    """Generate POS-tagged sentences where "saw" is a noun after "the" and a verb after "we"."""

    def random_sentence() -> list[tuple]:
        stem = "".join(rng.choices("bklmpt", k=7)) + "ar"
        verb = rng.choice([("saw", "VERB", "see"), (f"{stem}ed", "VERB", stem)])
        noun = rng.choice([("saw", "NOUN", "saw"), (f"{stem}s", "NOUN", stem)])
        number = (str(rng.random()), "NUM", None)
        words = [("We", "PRON", "we"), verb, ("the", "DET", "the"), noun, number]
        with_nulls = [(None, "X", "x"), *words], [*words, ("went", None, None)]
        return rng.choice([words, words[2:], *with_nulls])

    fields = ("token", "tag", "lemma")
    sentences = [
        [dict(zip(fields, word)) for word in random_sentence()] for _ in range(150)
    ] + [None, []] * 4
    return [
        {
            "sentence_id": index,
            "words": words,
            "annotated_at": _maybe_null(rng, _random_timestamp(rng, "2025-01-10", 22)),
        }
        for index, words in enumerate(sentences)
    ]


def generate_forum_tables() -> dict[str, pa.Table]:
    """Generate all forum tables. A third of the questions are duplicates of a single question."""
    rng = random.Random(7)
    questions = _generate_questions(rng)
    ids = (
        [row["id"] for row in questions]
        + [questions[4]["id"]] * 60
        + ["Q1", " q1", "missing"]
    )
    tasks = [
        {
            "task_id": index,
            "id": id_,
            "requested_at": _maybe_null(rng, _random_timestamp(rng, "2025-01-17", 6)),
        }
        for index, id_ in enumerate(ids + ids[:40])
    ]
    query_terms = [
        [_random_query_term(rng) for _ in range(rng.randrange(5))] for _ in range(50)
    ] + [None]
    queries = [
        {"query_id": index, "terms": terms} for index, terms in enumerate(query_terms)
    ]
    lines = [
        json.dumps({key: row[key] for key in ("id", "title", "text")})
        for row in questions
    ]
    lines = lines[:30] + EDGE_CASE_JSON_LINES + lines[:2]
    return {
        "questions": pa.Table.from_pylist(questions),
        "stop_words": pa.table({"value": STOPWORD_LINES}),
        "lemma_forms": pa.table({"form": list(LEMMAS), "lemma": list(LEMMAS.values())}),
        "related_tasks": pa.Table.from_pylist(tasks),
        "question_changes": pa.Table.from_pylist(_generate_changes(rng, questions)),
        "question_export": pa.table({"line_id": range(len(lines)), "line": lines}),
        "keyword_queries": pa.Table.from_pylist(queries + queries[:5]),
        "term_requests": pa.table(
            {
                "request_id": range(60),
                "term": [_random_query_term(rng) for _ in range(60)],
            }
        ),
        "pair_judgments": pa.Table.from_pylist(_generate_judgments(rng, questions)),
        "documents": pa.table(
            {"doc_id": range(60), "text": [row["text"] for row in questions[:60]]}
        ),
        "embeddings": _generate_embeddings(rng),
        "tagged_sentences": pa.Table.from_pylist(_generate_tagged_sentences(rng)),
    }


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``<folder>/<name>.parquet``."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_synthetic_forum(folder: Path) -> str:
    """Write the synthetic forum tables and return the folder path."""
    return write_tables(folder, generate_forum_tables())
