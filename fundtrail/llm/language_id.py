"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM that only
has to separate French from Spanish can focus its weights on the few features that distinguish them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from fundtrail.llm.columns import with_struct_fields
from fundtrail.llm.linear import Example, fit_svm, logistic
from fundtrail.llm.settings import configure_for_text
from fundtrail.scaling.lineage import materialize, materialize_and_count, working_tables
from fundtrail.scaling.ordering import top_n_per_group

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
# The last feature is a constant whose weight acts as the SVM's bias term.
_NUM_FEATURES = 2**_HASH_BITS + 1
_BIAS_FEATURE = 0.1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Calibrated so that a minimum pairwise margin of 1 gives a score of 0.95.
_LOG_ODDS_AT_MARGIN = 3.0
_CLASSIFIER_SCHEMA = "family string, classes array<string>, weights binary"


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier. Each column of `weights` is the SVM for a pair of `classes`, in `combinations` order."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, list[Example]], cost: float) -> "Contest":
        classes = sorted(examples)
        svms = [
            fit_svm(examples[pos], examples[neg], _NUM_FEATURES, cost)
            for pos, neg in combinations(classes, 2)
        ]
        return cls(
            classes, np.array(svms, np.float32).reshape(-1, _NUM_FEATURES).T.copy()
        )

    def winner(self, example: Example) -> tuple[str, float]:
        """Return the class with the highest minimum pairwise margin, and that margin. Ties break alphabetically."""
        indices, values = example
        min_margins = dict.fromkeys(self.classes, np.inf)
        for (pos, neg), margin in zip(
            combinations(self.classes, 2), (values @ self.weights[indices]).tolist()
        ):
            min_margins[pos], min_margins[neg] = min(min_margins[pos], margin), min(
                min_margins[neg], -margin
            )
        return max(min_margins.items(), key=lambda entry: entry[1])


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: Contest
    languages: dict[str, Contest]

    def predict(self, text: str | None) -> tuple[str, float, str | None]:
        """Return the language, a 0-1 confidence score based on the smaller of the two margins, and the family."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, None
        example = _extract_features(text)
        family, family_margin = self.families.winner(example)
        language, language_margin = self.languages[family].winner(example)
        return (
            language,
            float(logistic(_LOG_ODDS_AT_MARGIN * min(family_margin, language_margin))),
            family,
        )


def fit_language_model(
    labelled_documents: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on at most `max_examples` full texts, sampled by smallest hash with an equal quota per language.

    Rows with a null label or no letters are ignored, and duplicate rows count once. A language not listed in
    `families` is treated as its own family.
    """
    texts = labelled_documents.select(
        col(label_column).alias("lang"), col(text_column).alias("text")
    )
    with working_tables(configure_for_text(labelled_documents.sparkSession)):
        sample = _sample_per_language(
            texts.filter(col("lang").isNotNull()), max_examples
        )
        # The sample is bounded, so train in a single task and collect only the weights to the driver.
        rows = (
            sample.repartition(1)
            .mapInArrow(
                lambda batches: _fit_classifiers(batches, families, cost),
                _CLASSIFIER_SCHEMA,
            )
            .collect()
        )
    classifiers = {
        family: Contest(
            classes, np.frombuffer(weights, np.float32).reshape(_NUM_FEATURES, -1)
        )
        for family, classes, weights in rows
    }
    return LanguageModel(classifiers.pop(None, Contest.fit({}, cost)), classifiers)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `family` columns, predicted solely from each row's full, untruncated text.

    The score is 0.5 for a tie and approaches 1 with confidence; it is 1 if the model has only one language. Null
    texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    configure_for_text(documents.sparkSession)

    @arrow_udf("lang_pred string, score double, family string")
    def predict_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
        )
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return with_struct_fields(documents, predict_batch(make_valid_utf8(text_column)))


def _fit_classifiers(
    batches: Iterator[pa.RecordBatch],
    families: Mapping[str, Sequence[str]],
    cost: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one language classifier per family, plus the family classifier in a row with a null `family`."""
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    sample = {
        (row["draw"], row["lang"]): _extract_features(row["text"])
        for batch in batches
        for row in batch.to_pylist()
    }
    examples = defaultdict(lambda: defaultdict(list))
    for (_, language), example in sorted(sample.items()):
        family = family_by_language.get(language, language)
        examples[None][family].append(example)
        examples[family][language].append(example)
    for family, examples_by_class in examples.items():
        classifier = Contest.fit(examples_by_class, cost)
        row = [
            pa.array([family], pa.string()),
            [classifier.classes],
            [classifier.weights.tobytes()],
        ]
        yield pa.record_batch(row, ["family", "classes", "weights"])


def _sample_per_language(texts: DataFrame, max_examples: int) -> DataFrame:
    hashed = texts.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    sample_keys = _select_smallest_hashes(
        hashed.select("lang", "draw").distinct(), max_examples
    )
    # There are at most `max_examples` keys, so they are safe to broadcast.
    sample = hashed.join(
        broadcast(sample_keys), ["lang", "draw"], "left_semi"
    ).distinct()
    return sample.withColumn("text", make_valid_utf8("text"))


def _select_smallest_hashes(hashes: DataFrame, max_examples: int) -> DataFrame:
    """Select each language's smallest hashes up to an equal quota, prefiltering so only likely ones are ranked."""
    hashes = materialize(hashes)
    language_counts, n_languages = materialize_and_count(hashes.groupBy("lang").count())
    if n_languages > max_examples:
        raise ValueError(
            f"{max_examples} examples are too few for {n_languages} languages"
        )
    quota = max_examples // max(n_languages, 1)
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = hashes.join(language_counts, "lang").filter(
        expected_rank <= quota + 6 * math.sqrt(quota) + 12
    )
    return top_n_per_group(candidates, ["lang"], ["draw"], quota)


def _extract_features(text: str) -> Example:
    """Return the square roots of the hashed n-gram frequencies (a sparse unit vector), plus the bias feature."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word = (codepoints > 127) | ((codepoints >= ord("a")) & (codepoints <= ord("z")))
    # Collapse each run of ASCII digits, punctuation and whitespace into a single space.
    codepoints = np.where(is_word, codepoints, np.uint32(ord(" ")))[
        np.append(True, is_word[1:] | is_word[:-1])
    ]

    counts = np.zeros(_NUM_FEATURES, np.int64)
    ngram_hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] ^ codepoints[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(
            ngram_hashes >> (32 - _HASH_BITS), minlength=_NUM_FEATURES
        )
    indices = np.flatnonzero(counts > 0)
    values = np.sqrt(counts[indices] / counts.sum())
    return np.append(indices, _NUM_FEATURES - 1).astype(np.uint16), np.append(
        values, _BIAS_FEATURE
    ).astype(np.float32)
