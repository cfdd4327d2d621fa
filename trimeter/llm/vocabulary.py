"""Load ``tokenizers`` JSON files on workers and build lookup tables for a BPE vocabulary."""

import json
import os
import re
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

# Operators exchange token ids as binary values containing packed arrays of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The two standard BPE pre-tokenization patterns, with placeholders for the letter, number and whitespace classes.
_BYTE_PIECE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WORD_PIECE_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# The normalizer and pre-tokenizer configs that identify each pattern in a tokenizer file.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PIECE_PATTERN.format(**_CHAR_CLASSES)},
    "behavior": "Removed",
    "invert": True,
}
_SUPPORTED_LAYOUTS = {
    _BYTE_PIECE_PATTERN: [None, _BYTE_LEVEL_CONFIG | {"use_regex": True}],
    _WORD_PIECE_PATTERN: [
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_PRE_TOKENIZER,
                _BYTE_LEVEL_CONFIG | {"use_regex": False},
            ],
        },
    ],
}

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]

# Below the first combining mark (U+0300), NFC is a no-op and all Unicode versions agree on classes and case mappings.
_LATIN_CHARS = "".join(map(chr, range(0x300)))
_NON_LATIN_RE = re.compile("[^\0-\u02ff]")


def read_tokenizer(path: str) -> str:
    """Read a local tokenizer file. Its contents are shipped to the executors, so they do not need their own copy."""
    return Path(path).read_text(encoding="utf-8")


def load_library_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a ``Tokenizer`` with truncation and padding disabled, single-threaded by default to match the calling task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def detect_piece_pattern(spec: dict) -> str | None:
    """Return a parsed tokenizer file's pre-tokenization pattern, or None unless it is plain byte-level BPE in a supported layout."""
    model = spec["model"]
    unsupported_flags = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_flags += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            token["normalized"] and spec["normalizer"],
        ]
        unsupported_flags.append(not re.fullmatch(r"<[\w|/]+>", token["content"]))
    if model["type"] != "BPE" or any(unsupported_flags):
        return None
    steps = [spec["normalizer"], spec["pre_tokenizer"]]
    return next(
        (pattern for pattern, layout in _SUPPORTED_LAYOUTS.items() if layout == steps),
        None,
    )


class PreTokenizer:
    """Normalization and pre-tokenization for the two supported BPE layouts. All special tokens start with "<"."""

    def __init__(self, spec: dict, normalizer: normalizers.Normalizer | None):
        pattern = detect_piece_pattern(spec)
        if pattern is None:
            raise ValueError(
                "the tokenizer must be plain BPE over bytes, split by the usual byte or word pattern"
            )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.normalizes = normalizer is not None
        self._normalizer = normalizer
        self._specials = re.compile(
            "(" + ("|".join(map(re.escape, self.special_ids)) or "(?!)") + ")"
        )
        self._any_pieces = pre_tokenizers.Split(
            Regex(pattern.format(**_CHAR_CLASSES)), "removed", invert=True
        )
        self._latin_pieces = re.compile(
            pattern.format(
                **{
                    name: _latin_chars_in_class(char_class)
                    for name, char_class in _CHAR_CLASSES.items()
                }
            )
        )

    def split_at_specials(self, text: str) -> list[tuple[str, str]]:
        """Split text into (plain text, following special token) pairs. The last pair's special token is empty."""
        parts = self._specials.split(text)
        return list(zip(parts[::2], [*parts[1::2], ""]))

    def normalize(self, text: str) -> str:
        """Apply the tokenizer's normalization, except that whitespace that ``pieces`` drops may not be collapsed."""
        if not self.normalizes:
            return text
        return text.lower() if _is_latin(text) else self._normalizer.normalize_str(text)

    def pieces(self, text: str) -> list[str]:
        """Split normalized text into pieces that BPE merges independently. Non-Latin text uses the library's Unicode tables."""
        if _is_latin(text):
            return self._latin_pieces.findall(text)
        return [piece for piece, _ in self._any_pieces.pre_tokenize_str(text)]


class Vocabulary(PreTokenizer):
    """Lookup tables for a byte-level BPE vocabulary.

    Tokens are indexed by rank: the 256 bytes, the 256 end-of-word bytes if the vocabulary has an end-of-word suffix,
    then one token per merge. Of two candidate merges, the one that produces the lower rank is therefore applied first.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        super().__init__(
            spec,
            spec["normalizer"] and load_library_tokenizer(tokenizer_json).normalizer,
        )
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        self.spellings = BYTE_TO_UNICODE + [
            byte + self.word_end for byte in BYTE_TO_UNICODE if self.word_end
        ]
        self.n_single = len(self.spellings)
        self.lengths = [1] * self.n_single
        self.parts: dict[int, tuple[int, int]] = {}
        self._read_merges(spec["model"]["merges"])
        self.never = len(self.spellings)
        self.joins: list[dict[int, int]] = [{} for _ in self.spellings]
        for rank, (left, right) in self.parts.items():
            self.joins[left][right] = rank
        self.ids = [spec["model"]["vocab"][token] for token in self.spellings]
        self.decoder = spec["decoder"] and spec["decoder"]["type"]

    def _read_merges(self, merges: list) -> None:
        ranks = {token: rank for rank, token in enumerate(self.spellings)}
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token from two earlier ones"
                )
            ranks[left + right] = rank = len(self.spellings)
            self.parts[rank] = ranks[left], ranks[right]
            self.spellings.append(left + right)
            self.lengths.append(self.lengths[ranks[left]] + self.lengths[ranks[right]])


def _is_latin(text: str) -> bool:
    return text.isascii() or not _NON_LATIN_RE.search(text)


def _latin_chars_in_class(char_class: str) -> str:
    """Return the Latin characters that match ``char_class`` in the library's regex engine, escaped for use in ``[...]``."""
    return re.escape(
        normalizers.Replace(Regex(f"[^{char_class}]"), "").normalize_str(_LATIN_CHARS)
    )
