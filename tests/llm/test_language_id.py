"""Test language identification on held-out sample documents and closely related synthetic languages."""

import random
from zlib import crc32

import pytest
from pyspark.sql.functions import col, when

from fundtrail.llm import jobs, language_id
from fundtrail.llm.language_id import fit_language_model, identify_languages
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    get_physical_plan,
    prose,
    make_documents,
    with_clashing_columns,
)

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk og er en øj".split(),
    "no": "sk og er en øy".split(),
    "sv": "sk og er en öj".split(),
    "es": "la os de ra ción".split(),
    "pt": "la os de ra ção".split(),
    "xx": "日 本 語 の".split(),
}


def make_labelled_df(spark, seed, rows_per_language):
    rng = random.Random(seed)
    rows = [
        (lang, prose(rng, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(rows_per_language)
    ]
    return with_clashing_columns(make_df(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark, 1, 40))


def test_distinguishes_languages_within_family(spark, model):
    result_df = (
        identify_languages(make_labelled_df(spark, 2, 20), model)
        .select("lang", "lang_pred", "family")
        .distinct()
    )
    families = ["germanic"] * 3 + ["romance"] * 2 + ["xx"]
    assert_rows_equal(result_df, list(zip(SYLLABLES, SYLLABLES, families)))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    predictions = jobs.document_languages(spark, sample_dir).collect()
    true_labels = dict(documents_df.select("doc_id", "lang").collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.95 * len(held_out)

    corrupted_label = when(
        col("doc_id").isin([row.doc_id for row in held_out]), "zz"
    ).otherwise(col("lang"))
    documents_df.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(jobs.document_languages(spark, str(tmp_path)), predictions)


def test_handles_edge_cases(spark, model):
    rng = random.Random(3)
    bilingual_text = (
        prose(rng, 2000, SYLLABLES["sv"]) + " " + prose(rng, 150_000, SYLLABLES["pt"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ — !"),
        (None, "日本語"),
        (4, bilingual_text),
        (4, bilingual_text),
    ]
    result_df = identify_languages(make_documents(spark, rows), model).select(
        "doc_id", "lang_pred", col("score") > 0
    )
    assert_rows_equal(
        result_df,
        [(n, "und", False) for n in (1, 2, 3)]
        + [(None, "xx", True)]
        + [(4, "pt", True)] * 2,
    )


def test_ambiguous_text_scores_lower(model):
    assert (
        model.predict("lade osra rala deos")[1]
        < 0.8
        < model.predict("lación osra ciónde rala deción")[1]
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], ("und", 0.0)),
        ([("de", "Wort"), (None, "word"), ("fr", None), ("es", "1")], ("de", 1.0)),
    ],
)
def test_fits_on_empty_or_minimal_training_data(spark, rows, expected):
    assert (
        fit_language_model(make_df(spark, "lang string, text string", rows)).predict(
            "word"
        )[:2]
        == expected
    )


def test_sample_is_bounded_and_balanced(spark):
    sample_df = language_id._sample_per_language(
        make_labelled_df(spark, 4, 40).select("lang", "text"), 20
    )
    assert sorted(row.lang for row in sample_df.collect()) == sorted([*SYLLABLES] * 3)


def test_score_filter_does_not_evaluate_udf_twice(spark, model):
    filtered_df = identify_languages(
        make_documents(spark, [(1, "lación")]), model
    ).filter("score > 0.6")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents(spark, []), model).isEmpty()
