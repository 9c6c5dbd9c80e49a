"""Masks for personal data that keep equal values equal, so that masked tables still join and count like the real ones.

A mask depends on the value, the name of its column and a secret, on nothing else. The secret is handed to tasks inside the function, not as
a literal of the query, so it shows neither in plans nor in event logs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8


def _keyed(secret: str, column: str) -> Callable[[bytes, int], bytes]:
    key = hashlib.sha256(f"{len(column)}:{column}:{secret}".encode()).digest()
    return lambda data, size: hashlib.blake2b(data, digest_size=size, key=key).digest()


def _each_value_once(values: pd.Series, mask: Callable) -> pd.Series:
    codes, distinct = pd.factorize(values)
    masks = [mask(v) for v in distinct] + [None]  # code -1, the last place, stands for NULL
    return pd.Series([masks[c] for c in codes], dtype=object)


def mask_text(value: Column, column: str, secret: str) -> Column:
    """32 hexadecimal digits per text; different texts get different ones (by a 128-bit digest), NULL stays NULL."""
    digest = _keyed(secret, column)

    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return _each_value_once(values, lambda v: digest(v.encode("utf-8", "surrogatepass"), 16).hex())
    return masked(value)


def permuted(number: int, digest: Callable[[bytes, int], bytes]) -> int:
    """A one-to-one map of the numbers below 2**63: a Feistel network over its upper 31 and lower 32 bits."""
    high, low = number >> 32, number & 0xFFFFFFFF
    for turn in range(0, ROUNDS, 2):
        high ^= int.from_bytes(digest(bytes([turn]) + low.to_bytes(4, "little"), 4), "little") & 0x7FFFFFFF
        low ^= int.from_bytes(digest(bytes([turn + 1]) + high.to_bytes(4, "little"), 4), "little")
    return high << 32 | low


def mask_id(value: Column, column: str, secret: str) -> Column:
    """A bigint per bigint, one-to-one; NULL stays NULL. Ids from 0 up get negative masks and negative ids get others, so no mask is a real id
    as long as the column's ids have one sign."""
    digest = _keyed(secret, column)

    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return _each_value_once(values, lambda v: str(-1 - permuted(int(v), digest) if int(v) >= 0 else permuted(-1 - int(v), digest)))
    # As text on both ways: pandas would turn a column with NULLs into floats, which cannot hold every bigint.
    return masked(value.cast("string")).cast("bigint")
