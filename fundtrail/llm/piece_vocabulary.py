"""Vocabulary and merge rules loaded from a SentencePiece model file."""

import math
import os
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE_MARK = "▁"
_DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with space markers replaced by literal spaces.

    `ids` maps each piece the encoder can emit to its id, and `surfaces` holds the decoded bytes for each id. For a
    BPE model, `parts` maps each multi-character piece to the pair merged to form it; for a unigram model it is None.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    parts: dict[str, tuple[str, str]] | None
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    leading_space: bool

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        Merges are undone in reverse order. The pair is invalid if, at any step, a merge across the boundary
        would take precedence, either by scoring higher or by being leftmost in a tie.
        """
        next_left_score = next_right_score = -math.inf
        while True:
            boundary_score = self.scores.get(left + right)
            if (
                boundary_score is not None
                and boundary_score > next_left_score
                and boundary_score >= next_right_score
            ):
                return False
            if len(left) > 1 and (
                len(right) == 1 or self.scores[left] < self.scores[right]
            ):
                next_left_score = self.scores[left]
                left = self.parts[left][1]
            elif len(right) > 1:
                next_right_score = self.scores[right]
                right = self.parts[right][0]
            else:
                return True


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Read a model file, by default `piece_bpe_32k.model` in the folder that `TOKENIZER_DIR` names.

    It must be a byte-pair or unigram model with byte fallback that leaves text as it is and starts pieces at
    spaces, as those of language models do. Any other is refused rather than encoded wrongly.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL), "rb"
    ) as file:
        model = model_format.ModelProto.FromString(file.read())
    piece_types = model.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    texts = [entry.piece.replace(SPACE_MARK, " ") for entry in model.pieces]
    ids = {
        texts[piece_id]: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == piece_types.NORMAL
    }
    if (
        trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
        or not trainer.byte_fallback
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
        or any(" " in piece.lstrip(" ") for piece in ids)
    ):
        raise ValueError(
            "the model changes its input, lacks byte fallback, or has pieces of an unsupported kind"
        )

    scores, parts = {
        piece: model.pieces[piece_id].score for piece, piece_id in ids.items()
    }, None
    if trainer.model_type == trainer.BPE:
        parts = {piece: pair for piece in ids if (pair := _last_merge(piece, scores))}
        ids = {
            piece: piece_id
            for piece, piece_id in ids.items()
            if len(piece) == 1 or piece in parts
        }

    def decode_piece(piece_type: int, text: str) -> bytes:
        if piece_type == piece_types.BYTE:
            return bytes([int(text[1:-1], 16)])
        return (
            {piece_types.CONTROL: "", piece_types.UNKNOWN: trainer.unk_surface}
            .get(piece_type, text)
            .encode()
        )

    surfaces = [
        decode_piece(entry.type, text) for entry, text in zip(model.pieces, texts)
    ]
    unsorted_byte_ids = (
        piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == piece_types.BYTE
    )
    byte_ids = sorted(unsorted_byte_ids, key=surfaces.__getitem__)
    return PieceVocabulary(
        ids,
        scores,
        parts,
        surfaces,
        byte_ids,
        trainer.unk_id,
        normalizer.add_dummy_prefix,
    )


def _last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Merge a piece's characters, highest score first. Return the final pair, or None if no merge forms the piece."""
    parts = list(piece)
    last_pair = None
    last_score = math.inf
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in zip(parts, parts[1:])
        ]
        best_score = max(merge_scores)
        if best_score == -math.inf:
            return None
        if best_score > last_score:
            raise ValueError(
                f"the model ranks a merge within {piece!r} above one that it needs first"
            )
        pos = merge_scores.index(best_score)
        last_pair = (parts[pos], parts[pos + 1])
        last_score = best_score
        parts[pos : pos + 2] = ["".join(last_pair)]
    return last_pair
