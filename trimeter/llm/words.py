"""Word splitting and per-worker caching, so that each distinct word in a corpus is processed once per worker."""

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from trimeter.llm.batches import from_binary, sizes_to_offsets, to_binary

# A worker's cache is cleared once its words and their values exceed this size.
MAX_CACHE_BYTES = 56 << 20

_SPACES, _PUNCTUATION = b" \t\n\v\f\r", b".,;:!?"
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_WORD_END_FLAGS = bytes(
    (0 if byte in _SPACES else _AT_SPACE)
    | (_AT_PUNCTUATION if bytes([byte]).isalpha() else 0)
    for byte in range(256)
)
_WORD_START_FLAGS = bytes(
    _AT_SPACE if byte in _SPACES else _AT_PUNCTUATION * (byte in _PUNCTUATION)
    for byte in range(256)
)

# Maps the UTF-8 lead bytes of all non-ASCII whitespace to the byte length of the characters they start.
_MULTIBYTE_SPACE_LENGTHS = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}


class CodedWords(NamedTuple):
    """Dictionary-encoded words of concatenated texts, where ``codes`` are indices into the ``distinct`` words.

    Word ``i`` spans bytes ``starts[i]`` to ``ends[i]`` (exclusive), and text ``j`` starts at word ``offsets[j]``.
    """

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, text_offsets: np.ndarray, separators: bytes = _SPACES
    ) -> "CodedWords":
        """Split texts on ``separators`` and encode the words. ``data`` and ``text_offsets`` come from ``from_binary``."""
        in_word = ~byte_membership_mask(data, separators)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[:-1] & in_word[1:]
        continues[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        encoded = to_binary(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat binary array, and each text's offset into it.

    A word starts where whitespace follows non-whitespace or punctuation follows a letter, so it includes its leading
    whitespace. The supported tokenizers never emit a token that crosses such a boundary, in a text or any prefix of it.
    """
    data, offsets = from_binary(texts, np.uint8)
    raw = data.tobytes()
    end_flags, start_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_WORD_END_FLAGS, _WORD_START_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    for lead_byte, length in _MULTIBYTE_SPACE_LENGTHS.items():
        is_boundary[np.flatnonzero(data == lead_byte) + length] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Maps each word of a text to the numeric values returned by ``compute``, caching the results.

    ``compute`` takes a list of words and returns one binary value per word, containing packed numbers of ``dtype``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        dtype: DTypeLike,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._forget()

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all texts as a flat array, and each text's offset into it."""
        words, word_offsets = split_into_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        values, offsets = from_binary(
            self._values.take(cache_indices).take(encoded.indices), self._dtype
        )
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        return values, offsets[word_offsets]

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, first adding words that are missing or were evicted by a hash collision."""
        slots = np.fromiter(
            map(zlib.crc32, _as_list(distinct_words)), np.int64, len(distinct_words)
        ) % len(self._slots)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), distinct_words)
        )
        if len(misses):
            new_words = distinct_words.take(misses)
            self._values = pa.concat_arrays(
                [self._values, self._compute(_as_list(new_words.cast(pa.string())))]
            )
            self._slots[slots[misses]] = cache_indices[misses] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        # Unused slots point to the empty word, a sentinel that never occurs in a text.
        self._words = self._values = pa.array([b""])
        self._slots = np.zeros(self._max_bytes // 8 + 1, np.int32)


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
