import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placeweave.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from placeweave.llm.packing_plan import extract_fixed_sets, plan_packing
from placeweave.llm.queries import (
    PACKING_TOKENIZER,
    packed_documents,
    read_corpus_table,
)
from placeweave.llm.token_ids import pack_ids, resolve_tokenizer_file
from placeweave.llm.word_tokens import BatchTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    random_text,
)

CAPACITY = 30
TOKENIZER_DEFINITION = resolve_tokenizer_file(PACKING_TOKENIZER).read_text("utf-8")
LIBRARY = Tokenizer.from_str(TOKENIZER_DEFINITION)
IN_BATCHES = BatchTokenizer(TOKENIZER_DEFINITION)


@cache
def fewest_sequences(lengths, residuals=()):
    if not lengths:
        return len(residuals)
    capacities = [*residuals, CAPACITY]
    next_states = (
        (*residuals[:n], capacity - lengths[0], *residuals[n + 1 :])
        for n, capacity in enumerate(capacities)
        if capacity >= lengths[0]
    )
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(state))) for state in next_states
    )


def count_best_fit_sequences(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        if best_fit is not None:
            residuals.remove(best_fit)
        residuals.append((best_fit or CAPACITY) - length)
    return len(residuals)


def reference_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), pack_ids(
                ids[start : start + max_tokens]
            )


def validate_and_count_sequences(placements, capacity):
    """Assert that ``(sequence, offset, length)`` placements have no gaps or overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] <= capacity - length
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=600)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=11))
def test_reduction_preserves_optimum_and_best_fit_packs_remainder(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    num_fixed = sum(count for _, count in extract_fixed_sets(counts))
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert num_fixed + fewest_sequences(tuple(remaining[::-1])) == fewest_sequences(
        tuple(sorted(lengths, reverse=True))
    )
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.first_offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(Counter(lengths), CAPACITY)
        for n in range(p.pieces)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert validate_and_count_sequences(
        placements, CAPACITY
    ) == num_fixed + count_best_fit_sequences(remaining)


def test_extracts_fixed_sets_of_up_to_three_pieces():
    counts = np.bincount([99, 70, 30, 70, 30, 45, 28, 26], minlength=101)
    assert list(extract_fixed_sets(counts)) == [
        ((99,), 1),
        ((70, 30), 2),
        ((45, 28, 26), 1),
    ]


def test_plan_size_does_not_grow_with_piece_count():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**11 // length) + 1 for length in range(1, 513)
    }
    plan = plan_packing(histogram, 512)
    assert sum(placement.pieces for placement in plan) == sum(histogram.values())
    assert len(plan) < 5 * 512


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x530))
        | st.text("aAné !.'<\n"),
        max_size=5,
    )
)
@example(
    [
        f"{letter} a{letter}{letter}. {letter}a!{letter}"
        for letter in map(chr, range(0x600))
    ]
)
@example(["a" * length + "!" * (length % 9) for length in range(80)])
def test_batch_tokenizer_matches_reference_tokenizer(texts):
    expected = [
        pack_ids(LIBRARY.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert IN_BATCHES.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 63),
        (None, "a " * 63),
        (20, "a " * 64),
        (21, random_text(1, 20_000)),
    ]
    docs = make_documents(spark, rows, **make_colliding_columns("ids", "piece"))
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_file(name), 64, 1).collect()
    assert Counter(map(tuple, pieces)) == Counter(
        reference_chunks(rows, resolve_tokenizer_file(name), 64)
    )


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    rows = [(n, random_text(n, n)) for n in range(40)] + [(7, "copy of it")] * 100
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), resolve_tokenizer_file(PACKING_TOKENIZER), 64, 1
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'mine' AS rank", "'replaced' AS offset"), 64
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed.where("rank = 'mine'")).collect()
        for piece in sequence.pieces
    ]
    expected = reference_chunks(rows, resolve_tokenizer_file(PACKING_TOKENIZER), 64)
    assert Counter(actual) == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_invalid_lengths_raise_value_error(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(1, 0, 9, NULL)) AS length"), 8)


def test_query_sequence_count_is_near_lower_bound(spark, data_dir):
    rows = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    expected = reference_chunks(rows, resolve_tokenizer_file(PACKING_TOKENIZER), 4096)
    result = packed_documents(spark, data_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in result], 4096
    )
    assert num_sequences <= sum(row.length for row in result) / 4096 + 2
