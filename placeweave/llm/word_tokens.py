"""Batch tokenization within a single task, using a Hugging Face ``tokenizers`` definition file.

The library takes several microseconds per word. One common tokenizer type, byte-level BPE with an end-of-word suffix
over lowercased text, encodes each word independently. For that type, each distinct word in a batch is encoded once, and
simple words (letters followed by punctuation) use vectorized BPE merges in NumPy. Both paths produce the same token ids.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placeweave.llm.pair_agenda import MergeQueue
from placeweave.llm.token_ids import (
    build_binary_array,
    encode_word_lists,
    pack_ids,
    decode_utf8,
    get_offsets_and_data,
)

# Settings that identify a tokenizer as eligible for the per-word fast path.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"

# Excludes the apostrophe, which starts contractions, and "<", which starts special tokens.
_PUNCTUATION = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'
# Latin, Greek and Cyrillic letters lie below this code point, and never combine with each other.
_PLAIN_SCRIPTS_END = 0x530


class BatchTokenizer:
    def __init__(self, tokenizer_json: str):
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(self._library.to_str())
        self._by_words = _has_word_ends(config)
        if self._by_words:
            self._prepare_plain_words(
                config["model"]["vocab"], config["model"]["merges"]
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text, without adding special tokens."""
        if self._by_words:
            return encode_word_lists(pc.ascii_split_whitespace(texts), self._of_words)
        return self._by_library(texts)

    def _prepare_plain_words(
        self, vocab: dict[str, int], merges: list[list[str]]
    ) -> None:
        self._agenda = MergeQueue(
            np.array(
                [
                    (vocab[a], vocab[b], vocab[a + b], rank)
                    for rank, (a, b) in enumerate(merges)
                ]
            )
        )
        # Byte-level vocabularies map non-printable bytes to code points starting at 256.
        non_printable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]
        self._inner, self._last = (
            np.int32([vocab[char + suffix] for char in byte_chars])
            for suffix in ("", _END_OF_WORD_SUFFIX)
        )
        letters = [
            letter for letter in map(chr, range(_PLAIN_SCRIPTS_END)) if letter.isalpha()
        ]
        case_pairs = zip(letters, pc.utf8_lower(letters).to_pylist())
        simple_letters = "".join(
            letter
            for letter, lower in case_pairs
            if self._library.normalizer.normalize_str(letter) == lower
        )
        self._plain_word = f"^[{simple_letters}]*[{re.escape(_PUNCTUATION)}]*$"

    def _of_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.invert(pc.match_substring_regex(words, self._plain_word))
        simple_words = pc.if_else(needs_fallback, "", words)
        offsets, data = get_offsets_and_data(simple_words)
        letter_ends = (
            offsets[:-1]
            + pc.binary_length(pc.ascii_rtrim(simple_words, _PUNCTUATION)).to_numpy()
        )
        pieces = build_binary_array(
            np.append(np.column_stack([offsets[:-1], letter_ends]), offsets[-1]), data
        )
        piece_pairs = pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * 2, pc.utf8_lower(pieces.cast(pa.string()))
        )
        token_ids = encode_word_lists(piece_pairs, self._merged)
        return pc.replace_with_mask(
            token_ids, needs_fallback, self._by_library(words.filter(needs_fallback))
        )

    def _merged(self, pieces: pa.Array) -> pa.Array:
        offsets, data = get_offsets_and_data(pieces)
        symbols = self._inner[data]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._last[data[last_indices]]
        return self._agenda.merge(symbols, offsets)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in decode_utf8(texts)
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())


def _has_word_ends(config: dict) -> bool:
    model = config["model"]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and all(
            re.fullmatch(r"<\S*", token["content"]) for token in config["added_tokens"]
        )
    )
