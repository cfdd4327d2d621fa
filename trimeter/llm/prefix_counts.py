"""Compute the exact token count of every prefix of a text in a single dynamic programming pass.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix. So among the tokens that end at a
given byte, exactly one can follow the last token of the prefix before it, and the count is that prefix's count plus one.
Once the counts are stored, truncation and token budget queries no longer need a tokenizer. Counts are not monotonic:
appending a character can merge several tokens into one.
"""

from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    greatest,
    least,
    lit,
    octet_length,
    reverse,
    size,
    transform,
    when,
)

from trimeter.llm.batches import (
    map_slices,
    sizes_to_offsets,
    per_worker,
    to_binary,
    to_lists,
)
from trimeter.llm.corpus import select_texts
from trimeter.llm.vocabulary import Vocabulary, read_tokenizer
from trimeter.llm.words import WordCache

# Size of the per-worker LRU cache that records whether one token can follow another.
MAX_CACHED_PAIRS = 1 << 18

# Per-character change in the token count, which can be negative.
_DELTA_DTYPE = np.dtype("<i2")


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``counts`` for every row, including duplicates. Other columns are ignored.

    ``counts[i]`` is the number of tokens the ``tokenizers`` library produces for just the first ``i`` code points.
    Special tokens in the text count as one token each, and none are added. A null or empty text yields ``[0]``. The
    tokenizer must be byte-level BPE with no normalizer or end-of-word suffix.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["n_bytes"],
            per_worker(PrefixCounter, tokenizer_json).count(batch["text"]),
        ]

    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    return map_slices(
        texts, count_batch, "doc_id long, n_bytes long, counts array<int>"
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return counts[greatest(least(lit(n_chars), size(counts) - 1), lit(0))].cast("long")


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null for a negative budget."""
    pos_from_end = array_position(
        transform(reverse(counts), lambda count: count <= budget), True
    )
    full_length_if_fits = when(total_tokens(counts) <= budget, size(counts) - 1)
    return full_length_if_fits.when(lit(budget) >= 0, size(counts) - pos_from_end)


class PrefixCounter:
    """Computes prefix token counts for one tokenizer, caching the results per word."""

    def __init__(self, definition: str):
        self._vocabulary = vocabulary = Vocabulary(definition)
        if vocabulary.normalizes or vocabulary.word_end:
            raise ValueError(
                "prefix counts need a tokenizer that neither normalizes nor marks word ends"
            )
        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        token_contents = {byte: chr(byte) for byte in range(256)}
        for token, (left, right) in vocabulary.parts.items():
            if (
                left in token_contents
                and right in token_contents
                and self._stay_apart(left, right, until=token)
            ):
                token_contents[token] = token_contents[left] + token_contents[right]
        self._endings = ahocorasick.Automaton()
        for token, content in token_contents.items():
            self._endings.add_word(content, (token, len(content)))
        self._endings.make_automaton()
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(
            lambda left, right: self._stay_apart(left, right, vocabulary.never)
        )
        self._memo = WordCache(self._steps_in_words, _DELTA_DTYPE)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of all prefixes of each text, starting with the empty prefix."""
        deltas, offsets = self._memo.expand(texts)
        counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return to_lists(
            counts - np.repeat(counts[offsets[:-1]], np.diff(offsets)), offsets
        )

    def _steps_in_words(self, words: list[str]) -> pa.Array:
        counts = np.fromiter(
            chain.from_iterable(map(self._count_word, words)), np.int32
        )
        offsets = sizes_to_offsets(list(map(len, words)))
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_binary(deltas.astype(_DELTA_DTYPE), offsets)

    def _count_word(self, word: str) -> list[int]:
        """Return the token count after each character. An incomplete special token is treated as ordinary text."""
        if "<" not in word:
            return self._count_ordinary(word, 0)
        counts = [0]
        for ordinary, special in self._vocabulary.split_at_specials(word):
            counts += self._count_ordinary(ordinary + special[:-1], counts[-1])
            if special:
                counts.append(counts[-len(special)] + 1)
        return counts[1:]

    def _count_ordinary(self, text: str, base_count: int) -> list[int]:
        counts = []
        prev_piece = ""
        prev_base_count = base_count
        for piece in self._vocabulary.pieces(text):
            piece_counts = self._count_piece(piece, base_count)
            end_count = piece_counts[-1]
            # A prefix that ends just inside a piece may be pre-tokenized differently: whitespace merges with the
            # preceding whitespace, and an incomplete contraction is split.
            if prev_piece.isspace() or piece[0] == "'":
                for pos in range(min(len(piece), 2)):
                    resplit_pieces = self._vocabulary.pieces(
                        prev_piece + piece[: pos + 1]
                    )
                    piece_counts[pos] = prev_base_count + sum(
                        self._count_piece(part, 0)[-1] for part in resplit_pieces
                    )
            counts += piece_counts
            prev_piece = piece
            prev_base_count = base_count
            base_count = end_count
        return counts

    def _count_piece(self, piece: str, base_count: int) -> list[int]:
        """Run the dynamic program over the bytes of one piece and return the token count after each character."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        last_tokens = []
        counts = [base_count]
        next_pos = 0
        may_follow = self._may_follow
        for pos, (token, length) in self._endings.iter(data):
            if pos == next_pos and (
                length > pos or may_follow(last_tokens[-length], token)
            ):
                last_tokens.append(token)
                counts.append(counts[-length] + 1)
                next_pos += 1
        return (
            counts[1:]
            if data is piece
            else [counts[end] for end in accumulate(map(len, map(str.encode, piece)))]
        )

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge before ``until`` crosses the two tokens' boundary by undoing their merges, latest first."""
        merges = self._vocabulary.joins
        parts = self._vocabulary.parts
        while merges[left].get(right, until) >= until:
            if left not in parts and right not in parts:
                return True
            if left > right:
                until, left = left, parts[left][1]
            else:
                # If the same merge applies at two positions, the leftmost wins, which is the one across the boundary.
                until, right = right + 1, parts[right][0]
        return False
