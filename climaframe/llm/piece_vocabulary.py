"""The pieces of a published SentencePiece model, as plain tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

SPACE = "▁"  # how the pieces write a space


@dataclass(frozen=True)
class PieceVocabulary:
    pieces: list[str]
    scores: list[float]
    byte_ids: dict[int, int]  # byte value -> id, for characters without a piece
    mergeable: dict[str, int]  # ordinary pieces -> id


def default_model_path() -> str:
    """The 32,000-piece BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str) -> PieceVocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(count)]
    bytes_of = {int(pieces[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
    ordinary = {
        pieces[i]: i
        for i in range(count)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    return PieceVocabulary(
        pieces, [model.get_score(i) for i in range(count)], bytes_of, ordinary
    )
