"""Test the pipeline end to end with injected bad records, and each stage on edge cases and empty input."""

import random

import pytest
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from fundtrail.llm.html_extraction import extract_main_text, fit_block_classifier
from fundtrail.llm.piece_vocabulary import load_vocabulary
from fundtrail.llm.tokenizing import decode_tokens
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import DOCUMENTS_SCHEMA, prose, with_clashing_columns

STAGES = dict(corpus_pipeline.STAGES)
SYLLABLES = {"en": "th ing er wh ed".split(), "fr": "eau é ou que ai".split()}
NOTICE = "Thing whed erth whing thed"


def make_documents_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in rows])
    )


def test_drops_bad_records_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, prose(rng, 200, SYLLABLES[lang]), lang, "web")
        for n, lang in enumerate(["en", "fr"] * 15)
    ]
    clean_rows[0] = (0, f"{clean_rows[0][1]}\n{NOTICE}", "en", "web")
    bad_rows = [
        (100, "1234 !!!"),
        (101, None),
        (102, clean_rows[2][1]),
        (103, clean_rows[4][1] + " thed"),
    ]
    rows = [
        (n, f"{NOTICE}\n{text}" if n == 6 else text, None if n == 7 else lang, source)
        for n, text, lang, source in clean_rows
    ]
    make_documents_df(
        spark, rows + [(*row, "en", "web") for row in bad_rows]
    ).write.parquet(str(tmp_path / "documents.parquet"))

    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary()
    )
    assert_rows_equal(
        decoded_df.select(corpus_pipeline.DOCUMENT_COLUMNS),
        [(*row, len(row[1])) for row in clean_rows],
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 5]),
        ("jaccard_join", [None, 1, 2, 3, 3, 5]),
        ("source_mix", [None, 3, 4, 5]),
        ("sentencepiece", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, kept):
    long_text = prose(random.Random(2), 100_000, SYLLABLES["en"])
    rows = [
        (None, "erth", None),
        (1, None, "en"),
        (2, "", None),
        (3, NOTICE, "en"),
        (3, NOTICE, "en"),
    ]
    rows += [(4, NOTICE, "en"), (5, long_text, "en")]
    result_df = STAGES[name](
        spark, make_documents_df(spark, [(*row, None) for row in rows]), ""
    )
    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])

    empty_df = STAGES[name](spark, make_documents_df(spark, []), "")
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    assert (result_df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes) == (
        name != "sentencepiece"
    )


def test_language_id_keeps_all_texts_with_letters_when_unlabelled(spark):
    rows = [(1, "word", None, "web"), (2, "42", None, "web")]
    assert_rows_equal(
        STAGES["language_id"](spark, make_documents_df(spark, rows), ""),
        [(*rows[0], 4)],
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # Deliberately append a byte that makes the string invalid UTF-8.
    invalid_utf8 = concat(lit("<article>Caf"), unhex(lit("E9")).cast("string"))
    documents_df = make_documents_df(spark, [(1, "", "fr", "web")]).withColumns(
        {"text": invalid_utf8, "html": invalid_utf8}
    )
    encoded_df = STAGES["sentencepiece"](
        spark, STAGES["language_id"](spark, documents_df, ""), ""
    )
    assert (
        decode_tokens(encoded_df, load_vocabulary()).first().text
        == "<article>Caf\ufffd"
    )
    assert (
        extract_main_text(documents_df, fit_block_classifier(documents_df))
        .select("text")
        .first()
        .text
        == "Caf\ufffd"
    )
