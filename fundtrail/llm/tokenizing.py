"""SentencePiece encoding and decoding of a text column, in one pass and without a shuffle.

Pieces never cross word boundaries, so each task caches token ids per word and matches only cache misses against
the vocabulary. A text is encoded by concatenating the ids of its words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fundtrail.llm.columns import with_struct_fields
from fundtrail.llm.piece_lattice import PieceMatcher
from fundtrail.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from fundtrail.llm.settings import configure_for_text

# When a task's cached words and ids exceed this size, entries not used by the latest batch are evicted.
_WORD_CACHE_BYTES = 16 << 20


def encode_texts(
    documents: DataFrame, vocabulary: PieceVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add SentencePiece `token_ids`, the token count `n_tokens`, and a `round_trip` flag.

    The ids decode to the original text unless it contains U+2581, which the format cannot distinguish from a space.
    No BOS or EOS tokens are added. Null text yields null ids and empty text an empty array; both have 0 tokens and
    round-trip. Long texts and words are not truncated. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    configure_for_text(documents.sparkSession)

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _WordCache(PieceMatcher(vocabulary))
        for texts in batches:
            ids = _encode(texts, vocabulary, cache)
            counts = pc.list_value_length(ids).cast(pa.int64()).fill_null(0)
            round_trips = pc.equal(_decode(ids, vocabulary), texts).fill_null(True)
            yield pa.StructArray.from_arrays(
                [ids, counts, round_trips], ["token_ids", "n_tokens", "round_trip"]
            )

    return with_struct_fields(documents, encode(make_valid_utf8(text_column)))


def decode_tokens(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each array of token ids into text. A null array yields null, and an empty array an empty string.

    Control tokens are skipped. Null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes
    to U+FFFD.
    """
    configure_for_text(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, vocabulary)

    return df.withColumn(text_column, decode(ids_column))


class _WordCache:
    """Caches token ids per word across batches, so the matcher only encodes cache misses."""

    def __init__(self, matcher: PieceMatcher):
        self._matcher = matcher
        self._words = pa.array([], pa.string())
        self._ids = matcher.encode([])

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        is_hit = pc.is_in(self._words, dict_encoded.dictionary)
        hits = self._words.filter(is_hit)
        misses = dict_encoded.dictionary.filter(
            pc.invert(pc.is_in(dict_encoded.dictionary, hits))
        )
        new_ids = self._matcher.encode(misses.to_numpy(zero_copy_only=False))

        batch_words = pa.concat_arrays([hits, misses])
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids])
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._words, self._ids = batch_words, ids
        else:
            self._words, self._ids = pa.concat_arrays(
                [self._words, misses]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            pc.index_in(dict_encoded.dictionary, batch_words).take(dict_encoded.indices)
        )


def _encode(
    texts: pa.Array, vocabulary: PieceVocabulary, cache: _WordCache
) -> pa.ListArray:
    normalized = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
    )
    if vocabulary.leading_space:
        normalized = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_join_element_wise("", normalized, " "),
        )
    words, text_offsets = _split_before_spaces(normalized)
    ids = cache.encode(words)
    return pa.ListArray.from_arrays(
        ids.offsets.take(text_offsets), ids.values, mask=texts.is_null()
    )


def _split_before_spaces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of words, with leading spaces preserved, and each text's offsets into that array."""
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    content = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    ), np.searchsorted(word_offsets, text_offsets)


def _decode(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.StringArray:
    flat_ids = ids.values.fill_null(vocabulary.unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.surfaces)),
        flat_ids,
        vocabulary.unknown_id,
    )
    surfaces = pa.array(vocabulary.surfaces, pa.binary()).take(flat_ids)
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
    prefix = " " if vocabulary.leading_space else ""
    texts = pa.array(
        (text.as_py().decode(errors="replace").removeprefix(prefix) for text in joined),
        pa.string(),
    )
    return pc.if_else(ids.is_null(), None, texts)
