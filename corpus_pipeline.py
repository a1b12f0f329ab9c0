"""Pipeline from raw documents to token ids: language identification, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns only the columns of the `documents` table. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fundtrail.llm.columns import NON_SPACE
from fundtrail.llm.jaccard_join import drop_near_duplicates
from fundtrail.llm.jobs import read_corpus_table, assign_cyclic_weights
from fundtrail.llm.language_id import fit_language_model, identify_languages
from fundtrail.llm.line_dedup import remove_repeated_lines
from fundtrail.llm.mixing import mixed_documents, plan_mix
from fundtrail.llm.piece_vocabulary import load_vocabulary
from fundtrail.llm.tokenizing import encode_texts
from fundtrail.scaling.lineage import materialize_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A score of 0.5 means two languages are equally likely.
MIN_LANGUAGE_SCORE = 0.55


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop texts that are null, have no letters or score too low.

    The model is trained on rows with a `lang` label. If there are none, texts cannot be scored, so all that
    contain a letter are kept unchanged. Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    predictions_df = identify_languages(docs.select(DOCUMENT_COLUMNS), model)
    confident_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", col("lang_pred")).select(DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result.

    Texts that were already null or blank are kept. Rows with the same id and text are not deduplicated
    against each other.
    """
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter((col("n_removed_lines") == 0) | col("text").rlike(NON_SPACE))
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the lowest id per cluster.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources using cyclic weights of 5, 2 and 1, emitting each document up to three times.

    The last document sampled from a source is truncated to fit its quota. Null counts as its own source, texts
    without words are dropped, and rows with the same id, source and text count as one document.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        mixed_documents(docs, plan_mix(docs, assign_cyclic_weights(docs)))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids`, `n_tokens` and `round_trip`. Null text yields null token ids."""
    return encode_texts(docs.select(DOCUMENT_COLUMNS), load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage finishes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), bulk=True
        )

    return run_stages(len(STAGES))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
