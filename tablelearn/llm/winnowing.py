"""Document fingerprints by winnowing.

A rolling hash runs over all character k-grams, and every window of consecutive hashes gives
its smallest one (the rightmost if there are several).  Two texts that share a passage of at
least ``gram + window - 1`` characters always share a fingerprint hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

GRAM = 16
WINDOW = 32
LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit polynomial hash of every ``gram`` consecutive codes, by doubling the length."""
    total, length = None, 0
    block, size, factor = codes.astype(np.uint32), 1, 0x9E3779B1
    with np.errstate(over="ignore"):
        while True:
            if gram & size:
                if total is None:
                    total, length = block, size
                else:
                    count = len(codes) - length - size + 1
                    total = total[:count] * np.uint32(pow(0x9E3779B1, size, 1 << 32)) + block[length : length + count]
                    length += size
            size *= 2
            if size > gram:
                break
            block = block[: -size // 2] * np.uint32(factor) + block[size // 2 :]
            factor = factor * factor % (1 << 32)
        total = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        return total ^ (total >> np.uint32(13))


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their positions (code points from 0), in order of position.

    A text shorter than ``gram`` is one gram, one with fewer grams than ``window`` one window;
    null and empty texts have none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    # smaller hash first, then the larger position
    keys = (hashes.astype(np.uint64) << np.uint64(32)) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    width, reach = min(window, len(keys)), 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    if reach < width:
        keys = np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :])
    chosen = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), (LOW - (chosen & LOW)).astype(np.int64)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``hashes`` and ``positions`` of the text's fingerprint, two arrays of equal length."""

    @F.pandas_udf("hashes array<long>, positions array<long>")
    def prints(texts: pd.Series) -> pd.DataFrame:
        found = [winnow(value, gram, window) for value in texts]
        return pd.DataFrame({"hashes": [h.astype(np.int64) for h, _ in found], "positions": [p for _, p in found]})

    return prints(text)


def as_string(hashes: Column) -> Column:
    """Fingerprint hashes as one string of 8 hexadecimal digits each, in text order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)
