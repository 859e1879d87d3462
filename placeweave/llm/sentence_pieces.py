"""Encoding and decoding with BPE SentencePiece models (Kudo and Richardson, 2018).

Normalized text is split into single characters. Adjacent symbols that form a piece go into a priority queue, ordered
by the piece's score and then from left to right, and the best pair is merged until none is left. The model file is
read on the driver and shipped in the task closure.
"""

import re
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.llm.pair_agenda import MergeQueue
from placeweave.llm.records import unwrap_records
from placeweave.llm.token_ids import (
    build_binary_array,
    encode_word_lists,
    pack_ids,
    decode_utf8,
    get_offsets_and_data,
    split_text_batches,
)

_WORD_BOUNDARY_MARKER = "▁"
_WORDS_PER_CHECK = 64


def encode_texts(
    documents: DataFrame,
    model_file: str | Path,
    add_bos_eos: bool = True,
    decode: bool = False,
    check_whole_texts: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids``, the packed token ids of the whole text, and the token count ``n_tokens``.

    A null text is encoded like an empty one. Rows are encoded independently, so duplicate rows and null ids do not
    matter. With ``decode`` the same tasks also add ``decoded``, the text that ``decode_ids`` would return.

    In every Arrow batch, all distinct words are also encoded by the sentencepiece library, so every id is validated.
    A mismatch fails the job, as happens with non-BPE models such as unigram ones. ``check_whole_texts`` also validates
    the full texts of the batch against the library, which doubles the cost.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        encoder = AgendaEncoder(processor)
        bos, eos = (
            pack_ids([token_id] if add_bos_eos else [])
            for token_id in (processor.bos_id(), processor.eos_id())
        )
        for batch in split_text_batches(batches):
            encoded = encoder.encode(decode_utf8(batch), check_whole_texts)
            ids = pa.array([bos + text_ids + eos for text_ids in encoded], pa.binary())
            decoded = (
                _decode_batch(processor, ids)
                if decode
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    tokenized = apply_arrow_udf(
        encode, "ids binary, decoded string", text_column
    ).alias("coded")
    results = {
        "ids": F.col("coded.ids"),
        "n_tokens": F.expr("octet_length(coded.ids) DIV 4"),
    }
    if decode:
        results["decoded"] = F.col("coded.decoded")
    return unwrap_records(
        documents.select(F.struct("*").alias("record"), tokenized), results
    )


def decode_ids(packed_ids: Column | str, model_file: str | Path) -> Column:
    """Decode packed token ids with the sentencepiece library. BOS and EOS tokens are dropped, and null stays null."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        yield from (_decode_batch(processor, batch) for batch in batches)

    return apply_arrow_udf(decode, "string", packed_ids)


def _decode_batch(processor: SentencePieceProcessor, batch: pa.Array) -> pa.Array:
    texts = [
        None if ids is None else processor.decode(np.frombuffer(ids, "<i4"))
        for ids in batch.to_pylist()
    ]
    return pa.array(texts, pa.string())


class AgendaEncoder:
    """Per-task BPE encoder that validates its output against the sentencepiece library."""

    def __init__(self, processor: SentencePieceProcessor):
        self._library = processor
        all_ids = range(processor.vocab_size())
        regular_ids = [
            n
            for n in all_ids
            if not (
                processor.is_control(n)
                or processor.is_unknown(n)
                or processor.is_byte(n)
            )
        ]
        vocab = dict(zip(processor.id_to_piece(regular_ids), regular_ids))
        ranks = np.unique(
            np.negative(processor.get_score(regular_ids)), return_inverse=True
        )[1].tolist()
        merges = [
            (vocab[piece[:split]], vocab[piece[split:]], vocab[piece], rank)
            for piece, rank in zip(vocab, ranks)
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        self._agenda = MergeQueue(np.array(merges))
        characters = [piece for piece in vocab if len(piece) == 1]
        self._character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        self._character_ids[list(map(ord, characters))] = [
            vocab[character] for character in characters
        ]
        self._byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._has_bytes = self._byte_ids[0] != processor.unk_id()
        # Text can safely be split at any boundary that no merge in the vocabulary crosses.
        spans_words = re.compile(
            f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}"
        ).search
        self._cut_before_marks = _WORD_BOUNDARY_MARKER in vocab and not any(
            map(spans_words, vocab)
        )
        self._cut_around_newlines = self._has_bytes and not any(
            "\n" in piece for piece in vocab
        )

    def encode(self, texts: list[str], check_whole_texts: bool = False) -> list[bytes]:
        """Return the packed ids of each text. A word-level mismatch with the library triggers full-text validation."""

        def encode_words(words: pa.Array) -> pa.Array:
            nonlocal check_whole_texts
            ids = self._agenda.merge(*self._symbols(words))
            check_whole_texts = check_whole_texts or not self._library_agrees(
                words, ids
            )
            return ids

        normalized = [self._library.normalize(text).encode() for text in texts]
        encoded = encode_word_lists(self._words(normalized), encode_words).to_pylist()
        if check_whole_texts and encoded != [
            pack_ids(self._library.encode(text)) for text in texts
        ]:
            raise ValueError(
                "merging by score does not give the ids of the sentencepiece library for this model"
            )
        return encoded

    def _library_agrees(self, words: pa.Array, ids: pa.Array) -> bool:
        """Check ``ids`` against the library's encoding of the joined words, which may start with a boundary marker."""
        sep, sep_ids = (
            (b"\n", pack_ids([self._byte_ids[ord("\n")]]))
            if self._cut_around_newlines
            else (b"", b"")
        )
        offsets = [*range(0, len(words), _WORDS_PER_CHECK), len(words)]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words), sep
        ).to_pylist()
        joined_ids = pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids), sep_ids
        ).to_pylist()
        return all(
            pack_ids(self._library.encode((sep + text).decode())).endswith(actual)
            for text, actual in zip(texts, joined_ids)
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map characters to ids. Unknown ones use byte fallback if available, or else one unknown id per run."""
        starts, data = get_offsets_and_data(words)
        is_lead_byte = data >> 6 != 2
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        is_run_start = np.diff((char_ids < 0).astype(np.int8), prepend=0) > 0
        is_run_start[starts[:-1]] = True
        keep_mask = np.where(char_ids < 0, is_run_start | self._has_bytes, is_lead_byte)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)
        return (
            symbols[keep_mask],
            np.cumulative_sum(keep_mask, include_initial=True)[starts],
        )

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_starts] = True
        if self._cut_before_marks:
            first, second, third = _WORD_BOUNDARY_MARKER.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
        if self._cut_around_newlines:
            newlines = np.flatnonzero(data == ord("\n"))
            is_start[newlines] = is_start[newlines + 1] = True
        starts = np.flatnonzero(is_start)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts), build_binary_array(starts, data)
        )
