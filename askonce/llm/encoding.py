"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary; the rest map sequentially from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul characters that are classified the same
# way in every Unicode version.
TIKTOKEN_SAFE_CHARACTERS = (
    "\x00-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u045f\u2000-\u205f\u20ac"
    "\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3"
)
_UNSAFE_CHARACTER = re.compile(f"[^{TIKTOKEN_SAFE_CHARACTERS}]")

# Long texts are encoded in chunks, split where a word is followed by a space.
_CHUNK_CHARS = 1 << 14
_WORD_END = re.compile(r"(?<=\S) ")


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    A plain byte-level BPE is also loaded into ``tiktoken``, which merges four times as fast. This
    fast path only handles text on which both libraries are guaranteed to agree; everything else
    falls back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _to_tiktoken(config["model"]) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        if self._fast is None or any(token in text for token in self._added):
            return self._encode_generally(text)
        chunks, start = [], 0
        while boundary := _WORD_END.search(text, start + _CHUNK_CHARS):
            chunks.append(self._encode_part(text[start : boundary.start()]))
            start = boundary.start()
        return np.concatenate([*chunks, self._encode_part(text[start:])])

    def _encode_part(self, text: str) -> np.ndarray:
        if (
            len(text) > 2 * _CHUNK_CHARS
            or not text.isascii()
            and _UNSAFE_CHARACTER.search(text)
        ):
            return self._encode_generally(text)
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _get_merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    ids = [model["vocab"][token] for token in _get_merged_tokens(model)]
    has_all_bytes = _build_byte_decoder().keys() <= model["vocab"].keys()
    return (
        pre_tokenizer.get("use_regex", True)
        and has_all_bytes
        and ids == sorted(set(ids))
    )


def _build_byte_decoder() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


def _to_tiktoken(model: dict) -> tiktoken.Encoding:
    byte_decoder = _build_byte_decoder()
    table = str.maketrans(byte_decoder)
    ranks = {
        token.translate(table).encode("latin-1"): model["vocab"][token]
        for token in [*byte_decoder, *_get_merged_tokens(model)]
    }
    return tiktoken.Encoding(
        "bpe", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
