"""Test license scanning against reference SQL and on manually edited notices."""

import random

import pytest

from fundtrail.llm import jobs, statements
from fundtrail.llm.license_templates import NOTICES, TEMPLATES, Template
from fundtrail.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    assert_matches_statement,
    get_physical_plan,
    make_documents,
    with_clashing_columns,
)

MIT_NOTICE = NOTICES[0].text


def get_license_matches(spark, texts, **options):
    result_df = scan_licenses(
        with_clashing_columns(make_documents(spark, enumerate(texts))), **options
    )
    return [row.licenses for row in result_df.orderBy("doc_id").collect()]


def test_job_matches_reference_sql_without_shuffle_or_udf(spark, sample_dir):
    result_df = jobs.document_licenses(spark, sample_dir)
    assert_matches_statement(result_df, statements.COMMON_LICENSE_MENTIONS, sample_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "from_json")
    )


def test_job_handles_random_license_terms_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    terms = [
        "GNU",
        "general public",
        "License",
        "license",
        "Apache",
        "cc",
        "BY",
        "MIT",
        "mİt",
        "licenseé",
        "nc",
    ]
    texts = [
        "".join(rng.choice(terms) + rng.choice(" -_\n.") for _ in range(n % 40))
        for n in range(200)
    ]
    texts += [None, "", "cc by", "cc by", "filler " * 300_000 + "MIT license"]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.document_licenses(spark, str(tmp_path))
    assert_matches_statement(
        result_df, statements.COMMON_LICENSE_MENTIONS, str(tmp_path)
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) == bool(row.labels)


def test_matches_every_template_at_correct_offset(spark):
    matches_per_doc = get_license_matches(
        spark, [f"Two words. {template.text} More." for template in TEMPLATES]
    )
    for index, (template, matches) in enumerate(zip(TEMPLATES, matches_per_doc)):
        assert matches.count((index, template.label, 2, 1.0)) == 1


def test_fuzzy_match_requires_key_phrases_and_most_rare_words(spark):
    edited, missing_key_phrase, missing_rare_words = get_license_matches(
        spark,
        [
            MIT_NOTICE.replace("any person", "any natural or legal individual"),
            MIT_NOTICE.replace("without restriction", "with one restriction"),
            f"Permission is hereby granted {'blah ' * 23}without restriction",
        ],
    )
    assert [match.label for match in edited] == ["mit"] and 0.7 <= edited[0].score < 1
    assert missing_key_phrase == missing_rare_words == []


def test_preserves_input_columns_and_duplicate_rows(spark):
    result_df = scan_licenses(
        with_clashing_columns(
            make_documents(spark, [(None, None), (1, "CC-BY"), (1, "CC-BY")])
        )
    )
    expected = [
        (None, "extra", 0, []),
        (1, "extra", 2, ["cc-by"]),
        (1, "extra", 2, ["cc-by"]),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "words", "n_words", "licenses.label"), expected
    )


def test_handles_empty_input(spark):
    assert get_license_matches(spark, []) == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        get_license_matches(
            spark, ["text"], templates=[Template("own", "some words", ("other words",))]
        )
