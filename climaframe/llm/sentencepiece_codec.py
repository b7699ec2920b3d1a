"""Exact SentencePiece BPE encoding through a table of last tokens.

The encoding of a text is decided prefix by prefix.  Every prefix has exactly
one last token: the vocabulary piece that ends there and can stand behind the
last token of the prefix before it.  Two tokens can stand side by side if
merging their joined characters gives back the same two tokens.  An automaton
over the vocabulary finds the pieces that end at each position, answers for
token pairs are remembered, and the ids are read off backwards from the end of
the text.  The time is linear in the length of the text.

No piece of the model reaches from a visible character into a following
space, and some characters (line ends) occur in no longer piece.  Texts are
therefore cut at those places, and the ids of short words are remembered.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from climaframe.llm.piece_vocabulary import SPACE, PieceVocabulary, load_vocabulary
from climaframe.llm.text_tasks import add_text_columns

REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 2_000_000
LONGEST_REMEMBERED_WORD = 64
NEVER = float("-inf")  # the score of a merge that does not happen


class PieceCodec:
    """Encodes and decodes as the SentencePiece library does.

    For BPE models with byte fallback, a space put before the text and no
    other normalisation.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.pieces = vocabulary.pieces
        self.scores = vocabulary.scores
        self.ids = vocabulary.mergeable
        self.byte_ids = vocabulary.byte_ids
        self.bytes_of = {i: bytes([value]) for value, i in vocabulary.byte_ids.items()}
        self.visible = [piece.replace(SPACE, " ") for piece in self.pieces]
        self.sizes = [len(piece) for piece in self.pieces]
        self.numbers = [str(i) for i in range(len(self.pieces))]
        self.borders: dict[int, tuple[list, list]] = {}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # A piece that merging never gives from its own characters is no token.
            if self._border_parts(i)[0][-1][0] == piece:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.cutter = self._cutter()
        self.by_words = "\n" in self.cutter.pattern and SPACE in self.cutter.pattern

    def _cutter(self) -> re.Pattern:
        """Matches the longest runs that no piece can reach out of."""
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            return re.compile(r".+", re.S)
        joined = set(chain.from_iterable(longer))
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in joined)
        if not alone:
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text, without begin or end ids; none for null."""
        if not text:
            return []
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        if not self.by_words or SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            return self._encode_cuts(SPACE + text.replace(" ", SPACE))
        # Words with single spaces between them: a word that starts a line
        # follows its line end instead of a space.
        words = text.replace("\n", " \n").split(" ")
        if not words[0]:
            return self._encode_cuts(SPACE + text.replace(" ", SPACE))
        found = list(map(self.words.get, words))
        if None in found:
            found = [
                self._word_ids(word) if ids is None else ids
                for word, ids in zip(words, found, strict=True)
            ]
        return list(chain.from_iterable(found))

    def _word_ids(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        if ids is None:
            if word.isalpha():
                ids = tuple(self._by_last_tokens(SPACE + word))
            else:
                ids = tuple(self._encode_cuts(word if word[:1] == "\n" else SPACE + word))
            if len(word) <= LONGEST_REMEMBERED_WORD:
                self.words[word] = ids
        return ids

    def _encode_cuts(self, spaced: str) -> list[int]:
        return list(chain.from_iterable(map(self._by_last_tokens, self.cutter.findall(spaced))))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; invalid bytes become the replacement character."""
        if self.bytes_of.keys().isdisjoint(ids):
            text = "".join(map(self.visible.__getitem__, ids))
        else:
            text = self._decode_bytes(ids)
        return text[1:] if text.startswith(" ") else text

    def _decode_bytes(self, ids: list[int]) -> str:
        parts = (
            self.bytes_of[i] if i in self.bytes_of else self.visible[i].encode() for i in ids
        )
        return b"".join(parts).decode("utf-8", errors="replace")

    def _by_last_tokens(self, text: str) -> list[int]:
        # last[e]: the last token of the prefix of length e; a character without
        # a piece is its own token, written as minus its code point minus one.
        last: list[int | None] = [None] * (len(text) + 1)
        pairs, count, sizes = self.pairs, len(self.pieces), self.sizes
        for at, piece in self.automaton.iter(text):
            if last[at + 1] is None:
                start = at + 1 - sizes[piece]
                if start:
                    before = last[start]
                    if before is None:
                        before = last[start] = -ord(text[start - 1]) - 1
                    pair = before * count + piece
                    if pair not in pairs:
                        pairs[pair] = self._side_by_side(before, piece)
                    if not pairs[pair]:
                        continue
                last[at + 1] = piece
        ids: list[int] = []
        end = len(text)
        while end:
            token = last[end]
            if token is None or token < 0:
                ids.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= sizes[token]
        ids.reverse()
        return ids

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours: no merge ever reaches over their border.

        At the border stand the last part of the left token and the first part
        of the right one, both growing as merges proceed.  The token pair is
        impossible if at some moment the two parts would rather join each other
        than take their next step; the leftmost of equal merges comes first.
        """
        if left < 0:
            return True
        ends, starts = self._border_parts(left)[1], self._border_parts(right)[0]
        i = j = 0
        while True:
            (end, end_score), (start, start_score) = ends[i], starts[j]
            joined = self.ids.get(end + start)
            if joined is not None:
                score = self.scores[joined]
                if score > end_score and score >= start_score:
                    return False
            if end_score == start_score == NEVER:
                return True
            if end_score >= start_score:
                i += 1
            else:
                j += 1

    def _border_parts(self, piece: int) -> tuple[list, list]:
        """First and last parts of a piece over time, with the score of the merge that ends each."""
        parts = self.borders.get(piece)
        if parts is None:
            firsts, lasts = [], []
            tokens = list(self.pieces[piece])
            while len(tokens) > 1 and (best := self._best_merge(tokens)):
                score, at = best
                if at == 0:
                    firsts.append((tokens[0], score))
                if at == len(tokens) - 2:
                    lasts.append((tokens[-1], score))
                tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
            firsts.append((tokens[0], NEVER))
            lasts.append((tokens[-1], NEVER))
            parts = self.borders[piece] = (firsts, lasts)
        return parts

    def _best_merge(self, tokens: list[str]) -> tuple[float, int] | None:
        """Score and place of the leftmost best merge of two neighbours."""
        best = None
        for at in range(len(tokens) - 1):
            joined = self.ids.get(tokens[at] + tokens[at + 1])
            if joined is not None and (best is None or self.scores[joined] > best[0]):
                best = self.scores[joined], at
        return best


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """One codec for each model and Python process, with what it remembers."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(load_vocabulary(path))
    return _codecs[path]


def encode_texts(frame: DataFrame, model_path: str, column: str = "text", into: str = "ids") -> DataFrame:
    """Every row with the ids of its whole text; null and empty texts have none."""
    added = T.StructType([T.StructField(into, T.ArrayType(T.IntegerType()))])

    def prepare():
        encode = codec(model_path).encode
        return lambda texts: [[encode(text) for text in texts]]

    return add_text_columns(frame, column, added, prepare)


def decode_ids(frame: DataFrame, model_path: str, column: str = "ids", into: str = "text") -> DataFrame:
    """Every row with the text of its ids; null ids give an empty text."""
    added = T.StructType([T.StructField(into, T.StringType())])

    def prepare():
        decode = codec(model_path).decode
        return lambda rows: [[decode(ids or []) for ids in rows]]

    return add_text_columns(frame, column, added, prepare)


def round_trip_digests(frame: DataFrame, model_path: str, column: str = "text") -> DataFrame:
    """Every row with the size and SHA-256 of its ids and of the text decoded from them.

    Encoding and decoding happen in one task, so the ids, several times the
    size of the text, are never moved.  Ids are digested as decimal numbers
    joined by commas.
    """
    added = T.StructType(
        [
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def prepare():
        own = codec(model_path)

        def digests(texts: list) -> list:
            sizes, of_ids, of_texts = [], [], []
            for text in texts:
                ids = own.encode(text)
                written = ",".join(map(own.numbers.__getitem__, ids))
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(written.encode()).hexdigest())
                of_texts.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            return [sizes, of_ids, of_texts]

        return digests

    return add_text_columns(frame, column, added, prepare)
