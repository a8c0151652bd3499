"""Order-independent document fingerprints that can be updated in place.

A text is taken as a multiset of paragraphs.  Every paragraph is hashed to a
wide vector of +1 and -1, and the fingerprint is the sum of these vectors, each
lane modulo 2^16.  The order of paragraphs therefore doesn't matter, and a
paragraph is inserted into or deleted from a fingerprint by adding or
subtracting its vector, without the rest of the text.

The lanes of two paragraphs are independent, so the mean square of a
fingerprint's lanes estimates how many paragraphs it holds, and that of a
difference how many paragraphs two texts don't share.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lanes of a fingerprint: one for each bit of a 32-byte digest.
LANES = 256

#: A paragraph ends with its line; a long line is divided further after each
#: full stop, so that an edit changes only its own sentence.
PARAGRAPHS = re.compile(rb"[^\n.]*(?:[\n.]\s*|$)")


def paragraphs(text: bytes) -> list[bytes]:
    """The parts whose concatenation is the text, in order."""
    return [part for part in PARAGRAPHS.findall(text) if part]


def multiset_sum(parts: list[bytes]) -> np.ndarray:
    """The sum of the parts' vectors, as 16-bit lanes that wrap around."""
    total = np.zeros(LANES, np.int64)
    for start in range(0, len(parts), 4096):
        digests = b"".join(blake2b(part, digest_size=LANES // 8).digest() for part in parts[start:start + 4096])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, LANES // 8), axis=1)
        total += 2 * bits.sum(axis=0, dtype=np.int64) - len(bits)
    return total.astype(np.int16)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a string or binary column as lowercase hex digits.

    A null or empty text has no paragraphs and a fingerprint of zeros.
    """

    @F.pandas_udf("string")
    def digits(texts: pd.Series) -> pd.Series:
        return pd.Series([multiset_sum(paragraphs(t or b"")).astype("<i2").tobytes().hex() for t in texts], dtype=object)

    return digits(text.cast("binary"))


def changed(prints: Column, inserted: Column | None = None, deleted: Column | None = None) -> Column:
    """Fingerprints after the paragraphs of one fingerprint are inserted and
    those of another are deleted; a null fingerprint counts as zeros."""

    @F.pandas_udf("string")
    def digits(old: pd.Series, more: pd.Series, less: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes().hex() for row in _lanes(old) + _lanes(more) - _lanes(less)], dtype=object)

    nothing = F.lit(None).cast("string")
    return digits(prints, nothing if inserted is None else inserted, nothing if deleted is None else deleted)


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints share, from 0 to 1, estimated.

    It is the number of paragraphs that aren't shared, against the number in
    both texts together, taken from 1.  Equal fingerprints give exactly 1, also
    those of two empty texts; an empty text is unlike any other.
    """

    @F.pandas_udf("double")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = _lanes(a), _lanes(b)
        apart, both = (np.square(x, dtype=np.float64) for x in (a - b, np.hstack([a, b])))
        return pd.Series(np.clip(1 - apart.sum(axis=1) / np.maximum(both.sum(axis=1), 1), 0, 1))

    return shared(left, right)


def _lanes(prints: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes.fromhex(p) if p else bytes(2 * LANES) for p in prints), "<i2").reshape(-1, LANES)
