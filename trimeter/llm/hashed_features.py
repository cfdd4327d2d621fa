"""Convert texts to sparse vectors by feature hashing of words and word shapes.

Each word contributes two features: its lower-case form and its shape, such as ``Aa`` or ``a***``. A word that repeats
either of the two preceding words gets the special shape "echo". A bucket's value is the square root of its count
divided by the word count, which normalizes for text length while still giving weight to rare words.
"""

import re
import zlib

import numpy as np
import pyarrow as pa

from trimeter.llm.batches import to_binary
from trimeter.llm.ordinal_regression import SparseRows
from trimeter.llm.words import WordCache

_SHAPE_HASH_SALT = zlib.crc32(b"shape echo")
_SHAPE_RUN_PATTERN = re.compile(r"(?<=a)a+|(?<=AA)A+|(?<=0)0+")


class _CharClassMap(dict):
    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        self[code_point] = (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        return self[code_point]


class FeatureHasher:
    def __init__(self, n_buckets: int):
        self._n_buckets = n_buckets
        self._kinds = _CharClassMap()
        self._memo = WordCache(self._hash_words, np.uint32)

    def features(self, texts: pa.Array) -> SparseRows:
        """Return one sparse feature row per text. An empty text produces an empty row."""
        hashes, offsets = self._memo.expand(texts)
        words = hashes[0::2]
        shapes = hashes[1::2].copy()
        n_words = np.diff(offsets) // 2
        row_ids = np.repeat(np.arange(len(texts)), n_words)
        for lag in (1, 2):
            shapes[lag:][
                (words[lag:] == words[:-lag]) & (row_ids[lag:] == row_ids[:-lag])
            ] = _SHAPE_HASH_SALT
        flat_indices = np.concatenate(
            [
                row_ids * self._n_buckets + hashed % self._n_buckets
                for hashed in (words, shapes)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, self._n_buckets)
        values = np.sqrt(counts / n_words[rows]).astype(np.float32)
        return SparseRows(
            columns.astype(np.int32),
            values,
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )

    def _hash_words(self, words: list[str]) -> pa.Array:
        hashes = []
        for word in map(str.lstrip, words):
            shape = (
                "a"
                if word.isalpha() and word.islower()
                else _SHAPE_RUN_PATTERN.sub("", word.translate(self._kinds))
            )
            hashes += zlib.crc32(word.lower().encode()), zlib.crc32(
                f"shape {shape}".encode()
            )
        return to_binary(np.array(hashes, np.uint32), np.arange(0, len(hashes) + 1, 2))
