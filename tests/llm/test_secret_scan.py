"""All credentials in this file are fake test data."""

import random
import re

from tabwright.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    multiset,
    make_random_text,
    plan_uses_python,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, source string, text string"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_KEY = "0123456789abcdef" * 2
OPAQUE_KEY = "Zx9Qm2Lp7Kt4Wn8Vr3Hs6Jd5"
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def base_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_regex_scan(table):
    fragments = [
        "Token",
        "paſſword",
        "API_KEY",
        "secret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
        "x" * 6,
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY,
        HEX_KEY[:23],
        "f" * 24,
        "AKIA" + "Z" * 16,
        "token=token =",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 100_000) + " passwd=at.the.end",
        "a" * 200_000,
        f"é {HEX_KEY} " * 5000,
    ]
    rows = [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    rows += [(None, None, ACCESS_KEY), (None, None, ACCESS_KEY), (1, "site", HEX_KEY)]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows))
    scanned = scan_secrets(docs)
    assert scanned.columns == docs.columns and not plan_uses_python(scanned)
    actual = [
        (
            doc_id,
            tuple(
                (secret.kind, secret.start, secret.end)
                for secret in secrets
                if secret.kind != "opaque"
            ),
        )
        for doc_id, secrets in scanned.select("doc_id", "secrets").collect()
    ]
    assert multiset(actual) == multiset(
        (doc_id, base_spans(text)) for doc_id, _, text in rows
    )


def test_source_counts_distinguish_examples_from_live_secrets(table):
    example_key = OPAQUE_KEY[::-1]
    rows = [
        (doc_id, f"site{doc_id % 3}", f"{ACCESS_KEY} {example_key}")
        for doc_id in range(6)
    ]
    rows += [
        (doc_id, "one", f"token={OPAQUE_KEY}")
        for doc_id in (10, 10, 11, 12, 13, 14, 15)
    ]
    rows += [
        (20, "one", HEX_KEY),
        (21, None, HEX_KEY),
        (22, "one", "password=changeme"),
    ]
    rows += [(23, "one", f"({OPAQUE_KEY})")]
    rows += [(24, "one", "see /docs/Version2/GettingStarted_WithTheLibrary")]
    secrets = dict(
        scan_secrets(table(DOCS_SCHEMA, rows)).select("doc_id", "secrets").collect()
    )
    assert secrets[0] == [(0, 20, "access", "example", 6, 3)]
    assert secrets[10] == [(6, 30, "assign", "live", 7, 1)]
    assert secrets[20] == [(0, 32, "hex", "shared", 2, 2)]
    assert secrets[22] == [(9, 17, "assign", "placeholder", 1, 1)]
    assert secrets[23] == [(1, 25, "opaque", "live", 7, 1)]
    assert secrets[24] == []


def test_redaction_replaces_only_secrets(table):
    expected = {
        f'😀 token = "{HEX_KEY}" é {ACCESS_KEY}\nend': '😀 token = "[SECRET]" é [SECRET]\nend',
        f"secret=x.{HEX_KEY}.{ACCESS_KEY}.y, password: changeme": "secret=[SECRET], password: [EXAMPLE]",
        f"{HEX_KEY} " * 3000: "[SECRET] " * 3000,
        "a_long_name_with_the_number_2_in_it": "a_long_name_with_the_number_2_in_it",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_clashing_columns(
        table(DOCS_SCHEMA, [(None, "site", text) for text in expected] * 2)
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns and not plan_uses_python(redacted)
    assert multiset(redacted.select("text", "row")) == multiset(
        [(text, "clash") for text in expected.values()] * 2
    )


def test_empty_input_returns_no_secrets(table):
    assert scan_secrets(table(DOCS_SCHEMA, [])).collect() == []
