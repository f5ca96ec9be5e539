"""Encoding texts into vocabulary pieces and back."""

from __future__ import annotations

import os
import re
from array import array
from math import inf

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.words import Memo, map_rows

SPACE = "▁"
_MISSING = 10.0  # how far below the lowest piece score a character without a piece is rated


class PieceModel:
    """Pieces with scores; the best segmentation is the one with the highest sum.

    ``pieces`` lists text and score by id, with ``None`` for ids that stand for
    no text of their own; ``bytes_at`` is the id of the piece for byte 0, after which the other bytes follow.
    """

    def __init__(self, pieces: list[tuple[str, float] | None], bytes_at: int):
        self.pieces, self.bytes_at = pieces, bytes_at
        self._automaton = None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece ``.model`` file that has byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                 for i in range(len(model))]
        return cls([(model.id_to_piece(i), model.get_score(i)) if plain[i] else None for i in range(len(model))],
                   model.piece_to_id("<0x00>"))

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "bytes_at": self.bytes_at, "_automaton": None}

    def _prepare(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if piece:
                self._automaton.add_word(piece[0], (len(piece[0]), piece[1], i))
        self._automaton.make_automaton()
        self._lowest = min((p[1] for p in self.pieces if p), default=0.0) - _MISSING
        self._letters = {p[0] for p in self.pieces if p and len(p[0]) == 1}
        self._memo = Memo(self._segment)
        # No piece reaches into the next word or line, so a text can be cut there without changing the best sum.
        self._cut = re.compile(b" *[^ \n]+| +|\n" if not any(
            SPACE in p[0].lstrip(SPACE) or "\n" in p[0] and p[0] != "\n" for p in self.pieces if p) else b"(?s).+")
        self._texts = [(p[0].replace(SPACE, " ") if p else "").encode() for p in self.pieces]
        for byte in range(256):
            self._texts[self.bytes_at + byte] = bytes([byte])

    def _segment(self, word: bytes) -> bytes:
        """One pass of the automaton; every piece that ends at a character relaxes the best score there.

        Where two sums are equal the longer last piece wins. A character that is
        no piece is spelt in bytes.
        """
        text = word.decode("utf-8", "surrogatepass").replace(" ", SPACE)
        best, back = [0.0] + [-inf] * len(text), [None] * (len(text) + 1)
        spelt = [] if self._letters.issuperset(text) else [i for i, c in enumerate(text, 1) if c not in self._letters]
        for last, value in self._automaton.iter(text):
            length, score, _ = value
            last += 1
            while spelt and spelt[0] <= last:
                end = spelt.pop(0)
                best[end], back[end] = best[end - 1] + self._lowest, (1, 0, -1)
            total = best[last - length] + score
            if total > best[last]:
                best[last], back[last] = total, value
        for end in spelt:
            best[end], back[end] = best[end - 1] + self._lowest, (1, 0, -1)
        ids, at = [], len(text)
        while at:
            length, _, piece = back[at]
            ids += [piece] if piece >= 0 else [self.bytes_at + b for b in reversed(
                text[at - 1].encode("utf-8", "surrogatepass"))]
            at -= length
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text. Null and empty texts have none."""
        if not text:
            return np.zeros(0, np.int32)
        if not self._automaton:
            self._prepare()
        out = []
        # A literal space mark would come back as a space; it is spelt in bytes instead.
        for i, part in enumerate(text.split(SPACE)):
            if i:
                out.append(np.array([self.bytes_at + b for b in SPACE.encode()], np.int32).tobytes())
            part = (part if i else " " + part).encode("utf-8", "surrogatepass")
            out.append(self._memo.joined(self._cut.findall(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding is ``ids``."""
        if not self._automaton:
            self._prepare()
        return b"".join(map(self._texts.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def encode_texts(docs: DataFrame, model: PieceModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, tokens`` for every row; null and empty texts have an empty list."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, tokens array<int>",
                    lambda doc, text: (doc, shared.value.encode(text)), 64)


def decode_texts(rows: DataFrame, model: PieceModel, *, id_col: str = "doc_id",
                 tokens_col: str = "tokens") -> DataFrame:
    """Return ``id_col, tokens_col, text`` for every row; null and empty lists give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema[id_col].dataType.simpleString()
    return map_rows(rows, [id_col, tokens_col], f"`{id_col}` {kind}, `{tokens_col}` array<int>, text string",
                    lambda doc, ids: (doc, ids, shared.value.decode(ids or [])), 64)


def default_model(folder: str | None = None) -> PieceModel:
    """The 32,000-piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
