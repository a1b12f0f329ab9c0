"""Classify a position's sector from the tokens in its name, using naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from fundtrail.functions.text import has_value
from fundtrail.models.evaluation import ModelResult, is_held_out
from fundtrail.scaling.lineage import materialize_and_measure

NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.1


def classify_missing_sectors(
    holdings: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> ModelResult:
    """Predict a sector for each unlabelled name and for a 20% holdout of the labelled names.

    A name's label is its most frequent sector. The evaluation reports holdout accuracy alongside a
    majority-class baseline. Predictions are null if there is no training data.
    Tokens are hashed into `num_features` buckets, which fixes the weights per sector regardless of vocabulary size.
    """
    sector = col("sector")
    is_target = col("held_out") | sector.isNull()
    names, metrics = materialize_and_measure(
        _labelled_names(holdings), sectors=count_distinct(when(~is_target, sector))
    )
    predictions = _predict(
        names.filter(~is_target),
        names.filter(is_target),
        metrics["sectors"],
        num_features,
    )
    evaluation = predictions.filter("held_out").agg(
        count("*").alias("held_out_names"),
        avg((sector == col("predicted_sector")).cast("double")).alias("accuracy"),
        avg((sector == col("commonest_sector")).cast("double")).alias(
            "baseline_accuracy"
        ),
    )
    return ModelResult(
        predictions.select("name", "held_out", "predicted_sector"), evaluation
    )


def _labelled_names(holdings: DataFrame) -> DataFrame:
    sector_counts = (
        holdings.filter(col("name").isNotNull())
        .groupBy("name", "sector")
        .agg(count("*").alias("rows"), F.min("id").alias("first_id"))
    )
    most_frequent_sector = F.min(
        when(has_value("sector"), struct(-col("rows"), "sector"))
    )["sector"]
    return (
        sector_counts.groupBy("name")
        .agg(most_frequent_sector.alias("sector"), F.min("first_id").alias("first_id"))
        .withColumn("held_out", col("sector").isNotNull() & is_held_out("first_id"))
    )


def _predict(
    training: DataFrame, targets: DataFrame, num_sectors: int, num_features: int
) -> DataFrame:
    """Add the model's `predicted_sector` and the baseline's `commonest_sector` to the targets."""
    if not num_sectors:
        return targets.withColumns(
            dict.fromkeys(
                ["predicted_sector", "commonest_sector"], lit(None).cast("string")
            )
        )

    # Skip tokens with digits: coupons, years and series numbers do not predict the sector.
    tokens = regexp_extract_all(upper("name"), lit(r"(?<![\p{L}\d])\p{L}++(?!\d)"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    training, targets = (
        hashing_tf.transform(df.withColumn("words", tokens))
        for df in (training, targets)
    )

    indexer = StringIndexer(inputCol="sector", outputCol="label").fit(training)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(training))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(targets)).withColumn(
        "commonest_sector", lit(indexer.labels[0])
    )
