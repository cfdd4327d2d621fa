"""Encode text with the ``tokenizers`` library, for the operators that store or pack token ids."""

import json
from array import array

import numpy as np
import pyarrow as pa

from trimeter.llm.batches import from_binary, to_binary
from trimeter.llm.vocabulary import (
    BYTE_TO_UNICODE,
    TOKEN_ID_DTYPE,
    PreTokenizer,
    load_library_tokenizer,
    detect_piece_pattern,
)
from trimeter.llm.words import WordCache


class LibraryEncoder:
    """An encoder for any tokenizer file. The tokenizer's own special tokens are not added.

    In the standard BPE layouts, tokens never cross word boundaries. For those, each distinct word is pre-tokenized,
    encoded once by the library's model and cached. This gives the same ids as encoding every text, about 10x faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_library_tokenizer(tokenizer_json)
        self._tokenize_piece = self._tokenizer.model.tokenize
        spec = json.loads(tokenizer_json)
        self._splitter = (
            PreTokenizer(spec, self._tokenizer.normalizer)
            if detect_piece_pattern(spec)
            else None
        )
        self._memo = WordCache(self._encode_each, TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._splitter:
            ids, offsets = self._memo.expand(texts)
        else:
            ids, offsets = from_binary(
                self._encode_each(texts.to_pylist()), TOKEN_ID_DTYPE
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(self, strings: list[str]) -> pa.Array:
        ids = array("I")
        offsets = [0]
        pre_tokenizer = self._splitter
        for string in strings:
            if pre_tokenizer is None or "<" in string:
                ids.extend(self._tokenizer.encode(string, add_special_tokens=False).ids)
            else:
                for piece in pre_tokenizer.pieces(pre_tokenizer.normalize(string)):
                    for token in self._tokenize_piece(
                        piece.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                    ):
                        ids.append(token.id)
            offsets.append(len(ids))
        return to_binary(np.asarray(ids, TOKEN_ID_DTYPE), np.array(offsets))


def validate_token_id(end_id: int) -> None:
    if not 0 <= end_id <= np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError(f"end_id must be an unsigned 32-bit integer, got {end_id!r}")
