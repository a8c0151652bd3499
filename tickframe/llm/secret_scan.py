"""Passwords, keys and tokens left in texts.

Some secrets show by their own form.  Others show by what they are assigned to, so
source code and settings are read as pairs of a name and a literal, however they are
written: ``name = "..."``, ``name: str = "..."``, ``"name": "..."``, ``name: ...``,
``name => '...'`` or ``<name>...</name>``.  A constant that is passed on
(``K = "..."`` and later ``password = K`` or ``password=${K}``) counts for every
name it reaches.  A literal's score is how sensitive such a name is, times how far the
literal is from being a plain word or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches

#: Forms of secrets: kind, pattern, the group that is measured and its least length.
FORMS = [
    ("assign", re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
#: The kind of literals that only their names give away.
NAMED = "named"

NAME = r"[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+"
PAIR = re.compile(rf"""(?x) (?<![\w$.-]) (?P<name>{NAME}) ["'`\]]{{0,2}}+
    (?: [ \t]*+ : [ \t]*+ [A-Za-z_][\w.\[\]|]*+ (?=[ \t]*+=) )?+       # a type between name and value
    [ \t]*+ (?: => | := | [:=](?!=) ) [ \t]*+
    (?: (?P<quote>["'`]) (?P<quoted> (?: \\. | (?!(?P=quote)) [^\\\n] )*+ ) (?P=quote) | (?P<bare> [^\s"'`,;()<>]++ ) )""")
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.-]*+)>(?P<bare>[^<>\s]++)</(?P=name)>")
REFERENCE = re.compile(rf"\$?\{{?({NAME})\}}?")

#: How sensitive words in a name are, and words that say the value is something else.
SENSITIVE = {"password": 1, "passwd": 1, "pwd": 1, "passphrase": 1, "passcode": 1, "secret": 1, "credential": 1, "credentials": 1, "apikey": 1,
             "token": .9, "auth": .6, "bearer": .9, "key": .5, "private": .4, "access": .3, "api": .3, "signing": .4, "encryption": .4, "pass": .7}
HARMLESS = {"id", "name", "url", "uri", "path", "file", "field", "type", "count", "length", "size", "public", "hint", "label", "limit", "expires", "policy"}
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Literals that stand for a value filled in elsewhere.
PLACEHOLDER = re.compile(r"(?i)^[<{$%]|x{4}|\*{3}|change.?me|example|placeholder|your[_-]|dummy|redacted|^(?:none|null|true|false|undefined)$")
#: Bits from which a literal counts in full, and the least score of a secret.
BITS, LEAST = 36.0, 0.5


def sensitivity(name: str) -> float:
    """From 0 to 1, by the words in a name."""
    words = {word.lower() for word in WORD.findall(name)}
    return 0.0 if words & HARMLESS else min(1.0, sum(SENSITIVE.get(word, 0) for word in words))


def strength(literal: str) -> float:
    """From 0 to 1: how much a literal looks made up at random."""
    if len(literal) < 6 or PLACEHOLDER.search(literal):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
    return min(1.0, bits / BITS) * (1.0 if kinds > 1 else 0.4)


def literals(text: str) -> Iterator[tuple[str, int, int]]:
    """``(name, start, end)`` for each name and the place of the literal it gets,
    directly or through constants assigned before."""
    known: dict[str, tuple[int, int]] = {}
    pairs = [*PAIR.finditer(text), *(ELEMENT.finditer(text) if "</" in text else ())]
    for pair in sorted(pairs, key=re.Match.start):
        quoted = pair.re is PAIR and pair["quoted"] is not None
        place = pair.span("quoted" if quoted else "bare")
        passed = REFERENCE.fullmatch(pair["quoted"] if quoted else pair["bare"])
        if passed and (not quoted or "$" in pair["quoted"]):
            if (place := known.get(passed[1].removeprefix("$"), place if "." not in passed[1] else None)) is None:
                continue  # an attribute set elsewhere
        known[pair["name"].removeprefix("$")] = place
        yield pair["name"], *place


def find_secrets(text: str, least: float = LEAST) -> list[dict]:
    """All secrets of a text by start and kind: those of each of ``FORMS``, and
    other literals that score ``least`` or more, each with its best name."""
    found = [(m.start(), order, m.end(), None, None) for order, (_, pattern, group, size) in enumerate(FORMS)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= size]
    named: dict[tuple[int, int], tuple[float, str]] = {}
    for name, start, end in literals(text) if "=" in text or ":" in text or "</" in text else ():
        if (weight := sensitivity(name)) and (score := weight * strength(text[start:end])) >= least:
            named[start, end] = max(named.get((start, end), (0.0, "")), (score, name))
    for (start, end), (score, name) in named.items():
        if not any(a <= start and end <= b for a, _, b, _, _ in found):
            found.append((start, len(FORMS), end, name, score))
    kinds = [kind for kind, *_ in FORMS] + [NAMED]
    return [{"kind": kinds[order], "start": start, "end": end, "name": name, "score": score}
            for start, order, end, name, score in sorted(found, key=lambda secret: secret[:3])]


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", least: float = LEAST) -> DataFrame:
    """``docs`` with the array ``into`` of each text's secrets: ``kind``, ``start``
    and ``end`` in characters and, for literals known by their names, ``name`` and
    ``score``.

    Null and empty texts have none; repeated rows are treated alike.  A column named
    ``into`` is replaced, and other columns stay as they are.
    """
    short_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(value or "", least) for value in texts], dtype=object)

    return docs.withColumn(into, scan(text))
