"""Secrets by form against the plain patterns, and by name.  All secrets are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest

from tests.conftest import data_dir
from tickframe.llm.queries import document_secrets
from tickframe.llm.secret_scan import find_secrets, literals, with_secrets

PLAIN = [("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
         ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]


def plainly(text: str) -> list[str]:
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(PLAIN)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [span for *_, span in sorted(found)]


def by_form(text: str) -> list[str]:
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in find_secrets(text) if s["kind"] != "named"]


def test_forms_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", "password", "Key", "toKen", ":", "=", " ", "  ", '"', "'", "AKIA", "AKIAAKIA", "0123456789ab",
             "ABCDEFGH12", "deadbeef", "é", "\n", "x.y-z/", "=="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert by_form(text) == plainly(text)


@pytest.mark.parametrize(("text", "secret"), [
    ('db_pass = "tr0ub4dor&3x"', "tr0ub4dor&3x"),
    ("export DB_PWD=hunter2Hunter2", "hunter2Hunter2"),
    ('{"clientCredential": "Zx9-Lm2!Qp"}', "Zx9-Lm2!Qp"),
    ("privateKey: str = 'mK3v9PqL7'", "mK3v9PqL7"),
    ("<passphrase>Blue7Whale!Sky</passphrase>", "Blue7Whale!Sky"),
    ('K = "q8ZrT5w1Xy"\nother = K\nlogin(pwd=other)', "q8ZrT5w1Xy"),
    ("SALT=p4Qz81mmRt\npassphrase=${SALT}", "p4Qz81mmRt"),
    ('signing_key => "aB3$dE6&hJ"', "aB3$dE6&hJ"),
])
def test_literals_with_sensitive_names(text, secret):
    assert [text[s["start"]:s["end"]] for s in find_secrets(text) if s["kind"] == "named"] == [secret]


@pytest.mark.parametrize("text", [
    "The password: required for all.", 'pwd = "changeme-please1"', "passphrase = os.environ", "key: value", 'token_count = "1234567890a"', "pwd = pwd2 == 3",
    'color = "a8ZrT5w1Xy"', "Note: see https://example.com/a?b=c1D2e3F4", "pwd=${FROM_ELSEWHERE}"])
def test_plain_text_and_placeholders_are_left_alone(text):
    assert find_secrets(text) == []


def test_constants_reach_every_name():
    text = "a = 'v1'; b = a; a = 'v2'; c = a; d = b"
    assert [(name, text[i:j]) for name, i, j in literals(text)] == [("a", "v1"), ("b", "v1"), ("a", "v2"), ("c", "v2"), ("d", "v1")]


def test_long_texts_take_time_by_their_length():
    start = time.monotonic()
    for text in ("a" * 10**6, "a=" * 300_000, "token" + " " * 10**6, 'k="' * 200_000, "a.b-" * 200_000, "pwd='\\" * 100_000, "<a>" * 200_000):
        find_secrets(text)
    assert time.monotonic() - start < 60


def test_documents_of_a_store(spark, odd_documents):
    assert with_secrets(odd_documents.limit(0)).count() == 0
    assert all(r["secrets"] == [] and r["length"] == 7 for r in with_secrets(odd_documents).collect())
    root = os.path.join(data_dir(), "odd")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_secrets(spark, root).collect():
        spans = plainly(texts[row["doc_id"]])
        assert tuple(row)[1:5] == (*(sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")), hashlib.sha256(",".join(spans).encode()).hexdigest())
        assert [s for s in row["spans"].split(",") if s and not s.startswith("named")] == spans
