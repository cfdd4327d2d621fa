"""Streaming BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Future input can change only the last few tokens, and the merge list bounds how many (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore buffers a fixed-size window and emits each token as soon
as it is stable, regardless of text or word length. Token ids are packed into binary values as little-endian unsigned
32-bit integers.
"""

import codecs
import re
import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trimeter.llm.batches import from_binary, map_slices, per_worker
from trimeter.llm.corpus import select_texts
from trimeter.llm.vocabulary import (
    BYTE_TO_UNICODE,
    TOKEN_ID_DTYPE,
    Vocabulary,
    read_tokenizer,
)

# Number of characters or ids per chunk fed to the encoder or decoder.
CHUNK_SIZE = 1 << 14

# Limits for the per-worker cache of token ids by piece (pre-token). The cache is cleared when full.
MAX_CACHED_PIECES = 700_000
MAX_CACHED_PIECE_BYTES = 48

# Maximum number of characters that the pre-tokenizer patterns look ahead past the end of a piece.
PATTERN_LOOKAHEAD = 2

# Matches the last character that NFC cannot compose with an earlier one: anything but marks, Hangul vowels and finals.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11ff]")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id`` and ``ids`` without a shuffle.

    Null or empty text yields no ids. Special tokens in the text are encoded as such, and none are added. Other columns
    are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            list(
                map(per_worker(Codec, tokenizer_json).encode, batch["text"].to_pylist())
            ),
        ]

    return map_slices(select_texts(docs), encode_batch, "doc_id long, ids binary")


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, as_text: bool = False
) -> DataFrame:
    """Decode ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, keeping special tokens; see ``StreamingDecoder``.

    Null ``ids`` decode to an empty string. Out-of-vocabulary ids are skipped, as in ``tokenizers``.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> list:
        codec = per_worker(Codec, tokenizer_json)
        return [
            batch["doc_id"],
            [codec.decode(ids or b"", as_text) for ids in batch["ids"].to_pylist()],
        ]

    return map_slices(
        encoded.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        decode_batch,
        "doc_id long, text string",
    )


def round_trip_documents(
    docs: DataFrame, tokenizer_path: str, as_text: bool = False
) -> DataFrame:
    """Encode and decode documents in a single pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        codec = per_worker(Codec, tokenizer_json)
        encoded = list(map(codec.encode, batch["text"].to_pylist()))
        return [
            batch["doc_id"],
            encoded,
            [codec.decode(ids, as_text) for ids in encoded],
        ]

    return map_slices(
        select_texts(docs), round_trip_batch, "doc_id long, ids binary, decoded string"
    )


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    The tokenizations of a window and of any longer text agree up to a boundary, initially the end of the window. If a
    merge's right token can occur just past the boundary, the boundary moves back by the length of its left token; the
    left or merged token then follows the boundary. Merges apply in order, so one pass finds the longest such chain.
    """
    lookahead = [0] * len(vocabulary.lengths)
    for token, (left, right) in vocabulary.parts.items():
        lookahead[token] = lookahead[left] = max(
            lookahead[left], lookahead[right] + vocabulary.lengths[left]
        )
    return max(lookahead)


class Codec:
    """State shared by all streams of one tokenizer: lookup tables, lookahead and an id cache for short pieces."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = vocabulary = Vocabulary(tokenizer_json)
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"the tokenizer's decoder must be ByteLevel or none, got {vocabulary.decoder}"
            )
        self.lookahead = compute_required_lookahead(vocabulary)
        self.window = 2 * self.lookahead + max(vocabulary.lengths)
        self.piece_ids = _PieceCache(self)
        self._packed = [struct.pack("<I", token_id) for token_id in vocabulary.ids]

        id_to_token = dict(zip(vocabulary.ids, vocabulary.spellings))
        to_bytes = str.maketrans(dict(zip(BYTE_TO_UNICODE, range(256))))
        word_end = re.compile(
            re.escape(vocabulary.word_end) + "$" if vocabulary.word_end else "(?!)"
        )
        id_to_bytes = {
            key: word_end.sub(" ", text).translate(to_bytes).encode("latin-1")
            for key, text in id_to_token.items()
        }
        for special, token_id in vocabulary.special_ids.items():
            id_to_token[token_id], id_to_bytes[token_id] = special, special.encode()
        # Reserve one extra entry as a sentinel for all out-of-range ids.
        all_ids = range(max(id_to_token) + 2)
        self.token_bytes = pa.array([id_to_bytes.get(key, b"") for key in all_ids])
        self.token_names = pa.array(
            [f" {id_to_token[key]}" if key in id_to_token else "" for key in all_ids]
        )

    def encode(self, text: str) -> bytes:
        encoder = StreamingEncoder(self)
        last_start = max(len(text) - 1, 0) // CHUNK_SIZE * CHUNK_SIZE
        emitted = [
            encoder.feed(text[start : start + CHUNK_SIZE])
            for start in range(0, last_start, CHUNK_SIZE)
        ]
        return b"".join([*emitted, encoder.feed(text[last_start:], final=True)])

    def decode(self, ids: bytes, as_text: bool = False) -> str:
        decoder = StreamingDecoder(self, as_text)
        id_array = np.frombuffer(ids, TOKEN_ID_DTYPE)
        starts = range(0, len(id_array), CHUNK_SIZE)
        return "".join(
            decoder.feed(
                id_array[start : start + CHUNK_SIZE], final=start == starts[-1]
            )
            for start in starts
        )

    def stable_ids(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the stable ids of a piece that continues past ``data``, and the bytes still pending."""
        ids, start, end = [], 0, 0
        while end < len(data) and len(data) - start > self.lookahead:
            end = min(start + self.window, len(data))
            for token in self._merge(list(data[start:end])):
                if start + self.vocabulary.lengths[token] + self.lookahead > end:
                    break
                ids.append(self._packed[token])
                start += self.vocabulary.lengths[token]
        return b"".join(ids), data[start:]

    def closing_ids(self, data: bytes) -> bytes:
        """Encode ``data`` as the final bytes of a piece."""
        stable, pending = self.stable_ids(data[:-1])
        tokens = self._merge([*pending, data[-1] + self.vocabulary.n_single - 256])
        return stable + b"".join(map(self._packed.__getitem__, tokens))

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until no merge applies."""
        merges = self.vocabulary.joins
        no_merge = self.vocabulary.never
        candidates = [
            merges[left].get(right, no_merge) for left, right in pairwise(tokens)
        ]
        while candidates and (token := min(candidates)) != no_merge:
            pos = candidates.index(token)
            tokens[pos] = token
            del tokens[pos + 1], candidates[pos]
            if pos:
                candidates[pos - 1] = merges[tokens[pos - 1]].get(token, no_merge)
            if pos < len(candidates):
                candidates[pos] = merges[token].get(tokens[pos + 1], no_merge)
        return tokens


class _PieceCache(dict):
    def __init__(self, codec: Codec):
        self._codec = codec

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = self._codec.closing_ids(data)
        if len(data) <= MAX_CACHED_PIECE_BYTES:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class StreamingEncoder:
    """Incrementally encode text into token ids. The output does not depend on how the input is chunked.

    Between calls it buffers a possible special-token prefix, the last few normalized characters, and the pending bytes
    of the unfinished piece. Only a run of combining marks is buffered in full, since NFC may reorder it.
    """

    def __init__(self, codec: Codec):
        self._codec = codec
        self._vocabulary = codec.vocabulary
        self._raw = self._normalized = ""
        self._open = b""

    @property
    def held(self) -> int:
        """The number of characters and bytes buffered but not yet emitted."""
        return len(self._raw) + len(self._normalized) + len(self._open)

    def feed(self, text: str, final: bool = False) -> bytes:
        """Consume ``text`` and return the newly stable ids. With ``final``, flush and reset for a new text."""
        *segments, (tail, _) = self._vocabulary.split_at_specials(self._raw + text)
        ids = []
        for segment, special in segments:
            ids += [
                self._advance(segment, final=True),
                struct.pack("<I", self._vocabulary.special_ids[special]),
            ]
        split_pos = len(tail) if final else self._last_safe_cut(tail)
        self._raw = tail[split_pos:]
        return b"".join([*ids, self._advance(tail[:split_pos], final)])

    def _last_safe_cut(self, text: str) -> int:
        """Return the last offset that does not split a special token or a combining character sequence."""
        split_pos = text.rfind("<")
        if split_pos < 0 or not any(
            special.startswith(text[split_pos:])
            for special in self._vocabulary.special_ids
        ):
            split_pos = len(text)
        if not self._vocabulary.normalizes:
            return split_pos
        starter = _LAST_STARTER.search(text, 0, split_pos + 1)
        return starter.start() if starter else 0

    def _advance(self, raw: str, final: bool) -> bytes:
        text = self._normalized + self._vocabulary.normalize(raw)
        pieces = self._vocabulary.pieces(text)
        pending_start = pending_end = len(text)
        while pieces and not final:
            start = text.rfind(pieces[-1], 0, pending_start)
            if start + len(pieces[-1]) + PATTERN_LOOKAHEAD <= len(text):
                break
            pending_start = start
            pending_end = start + len(pieces.pop())

        ids = b""
        if self._open and pieces:
            ids, self._open = (
                self._codec.closing_ids(self._open + pieces.pop(0).encode()),
                b"",
            )
        ids += b"".join(map(self._codec.piece_ids.__getitem__, pieces))

        # The pre-tokenizer needs only the tail of the unfinished piece to find its end, so the rest can be merged now.
        tail_start = max(pending_start, pending_end - PATTERN_LOOKAHEAD - 1)
        stable, self._open = self._codec.stable_ids(
            self._open + text[pending_start:tail_start].encode()
        )
        self._normalized = text[tail_start:]
        return ids + stable


class StreamingDecoder:
    """Incrementally decode token ids into text, buffering up to three bytes of an incomplete UTF-8 character.

    Invalid bytes become U+FFFD. If the tokenizer file defines no decoder, the output is the space-separated token
    strings, as in ``tokenizers``; ``as_text`` returns the decoded text instead, with a space at each word end.
    """

    def __init__(self, codec: Codec, as_text: bool = False):
        self._lists_names = not (as_text or codec.vocabulary.decoder)
        self._table = codec.token_names if self._lists_names else codec.token_bytes
        self._pending, self._at_start = b"", True

    def feed(self, ids: Sequence[int] | np.ndarray, final: bool = False) -> str:
        """Consume ``ids`` and return the completed characters. With ``final``, flush and reset for a new text."""
        clamped_ids = np.minimum(np.asarray(ids, TOKEN_ID_DTYPE), len(self._table) - 1)
        data = (
            self._pending
            + from_binary(self._table.take(clamped_ids), np.uint8)[0].tobytes()
        )
        if self._lists_names and self._at_start:
            data = data[1:]
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._pending, self._at_start = data[consumed:], final or (
            self._at_start and not data
        )
        return text
