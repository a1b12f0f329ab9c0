"""Test encoding and decoding against the SentencePiece library and with round-trip checks."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fundtrail.llm import jobs
from fundtrail.llm.piece_lattice import PieceMatcher
from fundtrail.llm.piece_vocabulary import load_vocabulary
from fundtrail.llm.tokenizing import decode_tokens, encode_texts
from tests.building import make_df, with_settings
from tests.comparing import assert_rows_equal
from tests.llm.building import prose, make_documents, with_clashing_columns

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def matcher(vocabulary):
    return PieceMatcher(vocabulary)


def write_modified_model(output_dir, modify_model):
    model = ModelProto.FromString(MODEL_PATH.read_bytes())
    modify_model(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


def test_job_matches_sentencepiece_ids_and_round_trips(spark, sample_dir, library):
    rows = jobs.read_corpus_table(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, ids, len(ids), True)
        for row in rows
        for ids in [library.encode(row.text)]
    ]
    assert_rows_equal(jobs.document_tokens(spark, sample_dir), expected)


def test_encodes_single_and_concatenated_pieces(library, vocabulary, matcher):
    rng = random.Random(1)
    pieces = sorted(vocabulary.ids)
    continuation_pieces = [
        piece for piece in pieces if " " not in piece and piece.isascii()
    ]
    words = pieces + [
        "".join(rng.choices(continuation_pieces, k=rng.randint(2, 6)))
        for _ in range(30_000)
    ]
    assert matcher.encode([f" {word}" for word in words]).to_pylist() == library.encode(
        words, num_threads=1
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(" aeinst=-.\n\0é語😀", min_size=1, max_size=60), max_size=20))
def test_encoding_matches_sentencepiece_on_arbitrary_text(library, matcher, words):
    assert matcher.encode([f" {word}" for word in words]).to_pylist() == list(
        map(library.encode, words)
    )


def test_handles_edge_cases_in_small_arrow_batches(spark, library, vocabulary):
    texts = [
        None,
        "",
        " ",
        "a",
        "a",
        None,
        "  two  spaces \t\r\n",
        "<s> <0x41> </s>",
        "\U0010ffff\0\ufeff",
        "",
        "",
    ]
    texts += [" " * 1000 + "x", "a" * 200_001, prose(random.Random(2), 100_000)]
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        encoded_df = encode_texts(
            with_clashing_columns(make_documents(spark, enumerate(texts))).coalesce(1),
            vocabulary,
        )
        decoded_df = decode_tokens(encoded_df.drop("text"), vocabulary)
        result_rows = decoded_df.select(
            "doc_id", "text", "token_ids", "n_tokens", "round_trip", "row"
        ).collect()
    expected_ids = [None if text is None else library.encode(text) for text in texts]
    assert_rows_equal(
        result_rows,
        [
            (n, text, expected_ids[n], len(expected_ids[n] or []), True, "extra")
            for n, text in enumerate(texts)
        ],
    )


def test_whitespace_marker_encodes_as_space_and_flags_failed_round_trip(
    spark, library, vocabulary
):
    encoded_df = encode_texts(make_documents(spark, [(None, "a▁b")]), vocabulary)
    assert_rows_equal(
        encoded_df.select("token_ids", "round_trip"), [(library.encode("a▁b"), False)]
    )


def test_decodes_special_and_invalid_token_ids(spark, library, vocabulary):
    word_ids = library.encode("word")
    special_sequences = [
        [1, *word_ids, 2],
        [*word_ids, 0],
        [*word_ids, library.piece_to_id("<0xC3>")],
    ]
    rows = [(ids, library.decode(ids)) for ids in special_sequences] + [
        ([*word_ids, invalid_id], "word ⁇ ") for invalid_id in (None, -1, 32_000)
    ]
    decoded_rows = decode_tokens(
        make_df(spark, "token_ids array<long>, expected string", rows), vocabulary
    ).collect()
    assert [row.text for row in decoded_rows] == [row.expected for row in decoded_rows]


def test_unigram_model_selects_highest_scoring_path(tmp_path):
    rng = random.Random(3)

    def convert_to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces:
            piece.score = (
                -rng.randint(4096, 65536) / 4096 if piece.type == piece.NORMAL else 0
            )

    path = write_modified_model(tmp_path, convert_to_unigram)
    words = [*prose(rng, 2000).split(), "internationalization", "a😀𝔸b"]
    token_ids = PieceMatcher(load_vocabulary(path)).encode(
        [f" {word}" for word in words]
    )
    assert token_ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(
        words, num_threads=1
    )


def test_rejects_model_that_normalizes_input(tmp_path):
    path = write_modified_model(
        tmp_path,
        lambda model: setattr(model.normalizer_spec, "remove_extra_whitespaces", True),
    )
    with pytest.raises(ValueError, match="changes its input"):
        load_vocabulary(path)


def test_handles_empty_input(spark, vocabulary):
    assert decode_tokens(
        encode_texts(make_documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
