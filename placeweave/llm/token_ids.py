"""Shared tokenizer utilities for packing token ids and encoding each distinct word once per batch.

*Packed ids* are token ids stored as little-endian unsigned 32-bit integers in a single binary value, the format that
training data loaders read. Spark can shuffle and slice them without decoding individual ids.
"""

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from placeweave.functions.evaluation import apply_arrow_udf

_SLICE_BYTES = 4 << 20


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def unpack_ids(packed_ids: Column | str) -> Column:
    """Decode packed ids into an array of integers."""

    def unpack(values: pa.Array) -> pa.Array:
        id_arrays = [
            None if ids is None else np.frombuffer(ids, "<i4")
            for ids in values.to_pylist()
        ]
        return pa.array(id_arrays, pa.list_(pa.int32()))

    return apply_arrow_udf(unpack, "array<int>", packed_ids)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_text_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of a few megabytes, replacing nulls with empty strings. A text is never split."""
    for batch in batches:
        texts = batch.fill_null("")
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        ):
            yield texts[start:stop]


def encode_word_lists(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the packed ids for each word list. ``encode`` receives the distinct words and returns their packed ids."""
    indexed = words.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            words.offsets, encode(indexed.dictionary).take(indexed.indices)
        ),
        b"",
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8. Spark does not enforce valid UTF-8, so invalid bytes become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of ``values``. This is the inverse of ``build_binary_array``."""
    lengths = pc.binary_length(values).to_numpy()
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )
    return np.cumulative_sum(lengths, include_initial=True), np.frombuffer(
        joined[0].as_py(), np.uint8
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
