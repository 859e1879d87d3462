import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from placeweave.llm import pair_agenda
from placeweave.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    sentence_piece_digests,
)
from placeweave.llm.sentence_pieces import AgendaEncoder, decode_ids, encode_texts
from placeweave.llm.token_ids import unpack_ids, pack_ids, resolve_tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)

MODEL_FILE = resolve_tokenizer_file(PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_FILE))
ENCODER = AgendaEncoder(REFERENCE_PROCESSOR)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r.aeth="), min_size=1, max_size=4))
def test_agenda_encoder_matches_sentencepiece(texts):
    assert ENCODER.encode(texts) == [
        pack_ids(ids) for ids in REFERENCE_PROCESSOR.encode(texts)
    ]


def test_heap_fallback_for_long_words_matches_sentencepiece(monkeypatch):
    monkeypatch.setattr(pair_agenda, "LONGEST_ROW", 0)
    texts = [random_text(1, 300), *filter(None, EDGE_CASE_TEXTS)]
    assert ENCODER.encode(texts) == [
        pack_ids(ids) for ids in REFERENCE_PROCESSOR.encode(texts)
    ]


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (20, random_text(1, 50_000)),
        (21, "ab" * 50_000),
    ]
    extra_columns = make_colliding_columns()
    encoded = encode_texts(
        make_documents(spark, rows, ids="replaced", **extra_columns),
        MODEL_FILE,
        check_whole_texts=True,
    )
    result = encoded.withColumns(
        {"ids": unpack_ids("ids"), "decoded": decode_ids("ids", MODEL_FILE)}
    ).collect()
    assert len(result) == len(rows) and extra_columns_preserved(result, extra_columns)
    for row in result:
        ids = REFERENCE_PROCESSOR.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            (row.text or "").replace("▁", " "),
        )


def test_mismatch_with_sentencepiece_fails_the_job(spark, monkeypatch):
    class FaultyEncoder(AgendaEncoder):
        def _symbols(self, words):
            symbols, starts = super()._symbols(words)
            return symbols[::-1], starts

    monkeypatch.setattr("placeweave.llm.sentence_pieces.AgendaEncoder", FaultyEncoder)
    with pytest.raises(Exception, match="does not give the ids"):
        encode_texts(make_documents(spark, [(1, "text")]), MODEL_FILE).collect()


def test_query_digests(spark, data_dir):
    expected = []
    for row in read_corpus_table(spark, data_dir).collect():
        ids = REFERENCE_PROCESSOR.encode(row.text or "", add_bos=True, add_eos=True)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            REFERENCE_PROCESSOR.decode(ids).encode()
        )
        expected.append(
            (row.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(sentence_piece_digests(spark, data_dir).collect()) == sorted(expected)


def test_empty_table(spark):
    assert (
        encode_texts(make_documents(spark, []), MODEL_FILE)
        .select("n_tokens", decode_ids("ids", MODEL_FILE))
        .collect()
        == []
    )
