"""URL filtering with allow/block rules and logistic regression on hashed character n-grams.

The model has a fixed number of weights, which are embedded in the query as a literal. Classification is therefore
a single pass of built-in functions over the URL column, with no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    endswith,
    exp,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    startswith,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtrail.functions.text import lower_ascii
from fundtrail.llm.columns import (
    nested_literal,
    bind_once,
    null_to_empty,
    with_struct_fields,
)
from fundtrail.llm.linear import Example, fit_logistic

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_PARTS = ("host", "path")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule that matches a lowercase `host`, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model for the log-odds of blocking, with one weight per n-gram bucket and a bias."""

    weights: np.ndarray
    bias: float

    def probability(self, parsed_url: Column) -> Column:
        """Return the probability that a URL parsed by `split_url` should be blocked."""

        def compute_log_odds(weights: Column) -> Column:
            def add_part(acc: Column, buckets: Column) -> Column:
                total = aggregate(
                    buckets,
                    lit(0.0),
                    lambda subtotal, bucket: subtotal + weights[bucket],
                )
                return acc + total / sqrt(greatest(size(buckets), lit(1)))

            return aggregate(
                _hash_ngrams(parsed_url, len(self.weights)), lit(self.bias), add_part
            )

        return 1 / (
            1
            + exp(
                -bind_once(
                    nested_literal(self.weights.round(5).tolist(), "array<double>"),
                    compute_log_odds,
                )
            )
        )


def split_url(url: Column | str) -> Column:
    """Parse a URL into its ASCII-lowercased `host` (after the first `://`) and `path` (no query or fragment)."""
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    num_buckets: int = 1 << 15,
    penalty: float = 0.02,
) -> UrlModel:
    """Fit a model on `url` and boolean `blocked` columns, ignoring duplicates and rows with nulls.

    Larger inputs are sampled down to the `max_examples` rows with the lowest hashes. With no training rows, every
    URL scores 0.5.
    """
    sample = (
        labelled.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(_hash_ngrams(split_url("url"), num_buckets).alias("parts"), "blocked")
        .collect()
    )

    def build_example(parts: list[list[int]]) -> Example:
        non_empty = [part for part in (*parts, [num_buckets]) if part]
        return np.concatenate(non_empty), np.concatenate(
            [np.full(len(part), len(part) ** -0.5) for part in non_empty]
        )

    examples = [build_example(row.parts) for row in sample]
    labels = [row.blocked for row in sample]
    weights = fit_logistic(examples, labels, np.zeros(num_buckets + 1), penalty)
    return UrlModel(weights[:-1], float(weights[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` or null, the `verdict`, and the model's `block_score`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when
    its score exceeds `threshold`. Every rule is evaluated for every row, so use rules for up to a few hundred
    overrides and put longer lists in the training data.

    A null URL, or one without `://`, has an empty host and path and is scored on the bias alone. Long URLs are not
    truncated. Rows are classified independently, so duplicates get identical results and empty input produces
    empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def classify(parsed_url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            in_domain = endswith(
                concat(lit("."), parsed_url.host), concat(lit("."), rule.host)
            )
            return in_domain & startswith(parsed_url.path, rule.path)

        def build_result(scored: Column) -> Column:
            model_verdict = when(scored.score > threshold, BLOCK).otherwise(ALLOW)
            return struct(
                parsed_url.host.alias("host"),
                parsed_url.path.alias("path"),
                concat(scored.rule.host, scored.rule.path).alias("rule"),
                coalesce(scored.rule.verdict, model_verdict).alias("verdict"),
                scored.score.alias("block_score"),
            )

        rule = get(F.filter(rules_array, matches_url), 0)
        return bind_once(
            struct(rule.alias("rule"), model.probability(parsed_url).alias("score")),
            build_result,
        )

    return with_struct_fields(pages, bind_once(split_url(url_column), classify))


def _hash_ngrams(parsed_url: Column, num_buckets: int) -> Column:
    """Hash the character n-grams of the host and path into buckets, adding start and end markers to both parts."""

    def hash_part(part: str) -> Column:
        padded = concat(lit("^"), lower_ascii(parsed_url[part]), lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
                for n in _NGRAM_LENGTHS
            )
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(num_buckets))
        )

    return array(*map(hash_part, _PARTS))
