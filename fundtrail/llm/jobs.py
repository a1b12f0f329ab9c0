"""Predefined jobs that each apply one operator, with standard settings, to a full table in a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `pages.parquet`
(`page_id`, `url`, `html`) and `embeddings.parquet` (`vec_id`, `embedding`, `label`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from fundtrail.llm.embedding_dedup import cluster_embeddings
from fundtrail.llm.exact_dedup import find_exact_duplicates
from fundtrail.llm.html_extraction import extract_main_text, fit_block_classifier
from fundtrail.llm.jaccard_join import cluster_by_jaccard
from fundtrail.llm.language_id import fit_language_model, identify_languages
from fundtrail.llm.license_templates import COMMON_NAMES, TEMPLATES
from fundtrail.llm.licenses import scan_licenses
from fundtrail.llm.line_dedup import remove_repeated_lines
from fundtrail.llm.mixing import plan_mix, summarize_mix
from fundtrail.llm.piece_vocabulary import load_vocabulary
from fundtrail.llm.tokenizing import encode_texts
from fundtrail.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from fundtrail.scaling.ordering import number_rows
from fundtrail.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct().withColumn("all", lit(0))
    ranked_sources = number_rows(sources, ["all"], [asc_nulls_last("source")], "place")
    return ranked_sources.select(
        "source", lit(list(weights))[(col("place") - 1) % len(weights)].alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mix with the corpus's word count, capped at three epochs per source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return summarize_mix(
        plan_mix(documents, assign_cyclic_weights(documents), share=1.0, max_epochs=3)
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their three-word shingles at a Jaccard similarity threshold of 0.9."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page URL by `URL_RULES`, falling back to a model fit on `labelled_urls` (`url`, `blocked`)."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, fit_url_model(labelled_urls), URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate mentions of the most common licenses in each document, and list all licenses detected."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    common_matches = F.filter(
        all_matches,
        lambda m: m.template.isin([TEMPLATES.index(name) for name in COMMON_NAMES]),
    )
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        size(common_matches).cast("long").alias("n_base"),
        array_min(common_matches["word"]).alias("first_word"),
        array_max(common_matches["word"]).alias("last_word"),
        format_labels(common_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates up to whitespace, mark which to keep, and return every text's digest for auditing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(documents, digest_all=True)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with a SentencePiece model, and check that the token IDs decode back to its text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, load_vocabulary(model_path)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as one line."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages), separator=" ").select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_kept_blocks",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
