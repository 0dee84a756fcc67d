"""Test secret scanning against Python regular expressions and brute-force pairwise matching."""

import hashlib
import random
import re

from conceptspace.llm import credentials, queries
from conceptspace.llm.credentials import ENDPOINT, IDENTIFIER, SECRET, CredentialRule
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows

# All keys, passwords and hosts in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0Key/" * 3 + "madeUp0"
FAKE_PRIVATE_KEY = (
    f"-----BEGIN PRIVATE KEY-----\n{'madeup' * 9}\nxx==\n-----END PRIVATE KEY-----"
)
FRAGMENTS = [
    *"password TOKEN Api_Key apikey secret = : \" ' x abc12 AKIA 0F é 🙂 ſecret \n ,".split(
        " "
    ),
    *[" "] * 4,
    "token=",
    "0123456789ab",
    FAKE_ACCESS_KEY,
]
BASE_RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def base_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_base_spans_match_reference_regexes(spark, folder_of):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([5, 60, 3000]))) for _ in range(100)
    ]
    texts += ["token=token = abcdefgh", "pwd=1 " + "a" * 30 + "pikey=abcdef", None, ""]
    results = collect_rows(
        queries.secret_scan(spark, folder_of(documents=corpus.make_documents(texts)))
    )
    expected = []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind in BASE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows([list(row.values())[:5] for row in results], expected)
    for row in results:
        actual_spans = [
            span for span in row["spans"].split(",") if span.split(":")[0] in BASE_RULES
        ]
        assert actual_spans == base_spans(texts[row["doc_id"]])


def test_low_confidence_matches_require_nearby_partner(documents_of):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=anna host=db.example": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * credentials.MAX_PAIR_DISTANCE}{FAKE_SECRET_KEY}": [
            "access",
            "opaque",
        ],
        f"{FAKE_ACCESS_KEY} {' ' * credentials.MAX_PAIR_DISTANCE}{FAKE_SECRET_KEY}": [
            "access"
        ],
        "Server=db.example;Uid=anna;Pwd=m4de!up": ["host", "account", "passphrase"],
        "postgres://anna:madeup@db.example:5432/shop": ["url", "url_login"],
        "see https://docs.example/page": [],
        "ghp_" + "madeup" * 6: ["service_token"],
        "eyJmadeupmadeup.eyJmadeupmadeup." + "madeup" * 3: ["web_token"],
        FAKE_PRIVATE_KEY: ["private_key"],
    }
    results = collect_rows(
        credentials.find_credentials(documents_of(corpus.make_documents(cases)))
    )
    assert {
        row["text"]: [match["kind"] for match in row["credentials"]] for row in results
    } == cases
    assert all("madeup" not in row["redacted_text"] for row in results)


def test_interval_join_matches_brute_force_pairing(documents_of):
    roles = {"i": IDENTIFIER, "s": SECRET, "e": ENDPOINT}
    rules = [
        CredentialRule(letter, role, f"{letter}+") for letter, role in roles.items()
    ]
    rng = random.Random(10)
    fragments = [*roles, "s" * 30, ".", "...", "." * 9, "." * 9, "\n\n"]
    rows = corpus.make_documents(
        "".join(rng.choices(fragments, k=200)) for _ in range(30)
    )
    for row in collect_rows(
        credentials.find_credentials(documents_of(rows), rules, reach=10)
    ):
        text, expected = row["text"], []
        spans = [
            (m.start(), m.end(), roles[m[0][0]]) for m in re.finditer("i+|s+|e+", text)
        ]
        for start, end, role in spans:
            gaps = [
                (text[min(end, high) : max(start, low)], other_role)
                for low, high, other_role in spans
            ]
            nearby_roles = {
                other_role
                for gap, other_role in gaps
                if len(gap) <= 10 and "\n" not in gap
            }
            expected.append((start, end, sorted(nearby_roles - {role})))
        actual = [
            (match["start"], match["end"], match["partners"])
            for match in row["credentials"]
        ]
        assert actual == expected


def test_handles_edge_case_rows_and_many_matches_per_scope(documents_of):
    expected_counts = {
        "user=anna pwd=madeup " * 10_000: 20_000,
        "f" * 300_000: 1,
        FAKE_ACCESS_KEY: 1,
    }
    rows = corpus.with_edge_case_ids(
        corpus.make_documents([*corpus.edge_case_texts(), *expected_counts]),
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
    )
    documents_df = documents_of(rows, "credentials", "redacted_text")
    results = collect_rows(credentials.find_credentials(documents_df))
    corpus.assert_rows_pass_through(results, rows)
    for row in results:
        assert len(row["credentials"]) == expected_counts.get(row["text"], 0)
        assert (row["redacted_text"] == row["text"]) == (
            row["text"] not in expected_counts
        )


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(credentials.find_credentials(documents_of([]))) == []
