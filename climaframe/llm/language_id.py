"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which the forward algorithm finds in one pass.  No
piece reaches over a space, so the probability of a text is the product over
its words, and a task computes each distinct word once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.llm.piece_vocabulary import SPACE, load_vocabulary
from climaframe.llm.text_tasks import WordNumbers, add_text_columns

UNDETERMINED = "und"
LETTER_RUNS = regex.compile(r"\p{L}+")
WORD_PATTERN = r"\p{L}+"
WORDS_AT_ONCE = 10_000
SMOOTHING = 0.05  # added to the expected count of every piece


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # (pieces + 1, languages); the last row is an unknown character
    vocabulary_path: str


class Segmentations:
    """Finds the vocabulary pieces inside words and sums over the ways to chain them."""

    def __init__(self, vocabulary_path: str) -> None:
        import ahocorasick

        pieces = load_vocabulary(vocabulary_path)
        self.unknown = len(pieces.pieces)
        self.sizes = np.array([len(p) for p in pieces.pieces] + [1])
        self.automaton = ahocorasick.Automaton()
        for piece, i in pieces.mergeable.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice], np.ndarray]:
        """Pieces in all words: start and end nodes, piece ids, groups to process in order, last nodes.

        Nodes are the places between characters.  A group holds at most one
        piece for each end node, and groups come by distance from the word's start.
        """
        text = "".join(SPACE + word for word in words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends_of_words = np.cumsum(sizes)
        first = np.repeat(ends_of_words - sizes, sizes)  # of the word that holds a character
        word = np.repeat(np.arange(len(words)), sizes)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        last, piece = found[:, 0], found[:, 1]
        alone = np.ones(len(text), dtype=bool)
        alone[last[self.sizes[piece] == 1]] = False
        missing = np.flatnonzero(alone)
        last = np.concatenate([last, missing])
        piece = np.concatenate([piece, np.full(len(missing), self.unknown)])
        size = self.sizes[piece]
        step = (last - first[last] + 1) * 64 + size  # pieces have at most 16 characters
        order = np.argsort(step, kind="stable")
        last, piece, size, step = last[order], piece[order], size[order], step[order]
        borders = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
        # A word of n characters has n + 1 nodes, so node numbers run ahead by the word's number.
        end = last + word[last] + 1
        groups = [slice(a, b) for a, b in zip(borders[:-1], borders[1:], strict=True) if b > a]
        return end - size, end, piece, groups, ends_of_words + np.arange(len(words))

    def score(self, words: list[str], log_p: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, over all segmentations."""
        scores = [np.zeros((0, log_p.shape[1]))]
        for at in range(0, len(words), WORDS_AT_ONCE):
            start, end, piece, groups, last = self.find(words[at : at + WORDS_AT_ONCE])
            scores.append(self._forward(start, end, piece, groups, last, log_p)[last])
        return np.concatenate(scores)

    def _forward(self, start, end, piece, groups, last, log_p) -> np.ndarray:
        total = np.full((last[-1] + 1, log_p.shape[1]), -np.inf)
        total[np.concatenate([[0], last[:-1] + 1])] = 0.0
        for g in groups:
            total[end[g]] = np.logaddexp(total[end[g]], total[start[g]] + log_p[piece[g]])
        return total

    def expected_counts(self, words: list[str], times: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """How often each piece is used in one language, over all segmentations of counted words."""
        start, end, piece, groups, last = self.find(words)
        before = self._forward(start, end, piece, groups, last, log_p[:, None])[:, 0]
        after = np.full(len(before), -np.inf)
        after[last] = 0.0
        # Backwards, pieces that start at one node are told apart by their sizes,
        # and a node's value is complete before pieces that end there are used.
        for g in reversed(groups):
            after[start[g]] = np.logaddexp(after[start[g]], after[end[g]] + log_p[piece[g]])
        of_word = np.searchsorted(last, end)
        used = np.exp(before[start] + log_p[piece] + after[end] - before[last][of_word])
        return np.bincount(piece, used * times[of_word], minlength=self.unknown + 1)


_segmentations: dict[str, Segmentations] = {}


def segmentations(path: str) -> Segmentations:
    if path not in _segmentations:
        _segmentations[path] = Segmentations(path)
    return _segmentations[path]


def learn_languages(
    docs: DataFrame, vocabulary_path: str, per_language: int = 300, passes: int = 3
) -> LanguageModel:
    """Piece probabilities of every ``lang`` in ``docs`` by expectation maximisation.

    Learns from about ``per_language`` documents of each language, chosen by a
    hash of their id.  The words of that bounded sample are counted by Spark;
    each pass sums the expected uses of the pieces over them.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = len(load_vocabulary(vocabulary_path).pieces) + 1
    if not languages:
        return LanguageModel([], np.zeros((pieces, 0)), vocabulary_path)
    share = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))]
    )
    of_row = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    place = F.pmod(of_row, F.lit(1 << 20)) / float(1 << 20)
    words = (
        labelled.where(F.coalesce(place, F.lit(0.0)) < share[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower(F.make_valid_utf8("text")), F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .persist()
    )
    log_p = np.full((pieces, len(languages)), -np.log(pieces))
    spark = docs.sparkSession
    for _ in range(passes):
        given = spark.sparkContext.broadcast(log_p)

        def uses(batches, given=given):
            total = np.zeros((pieces, len(languages)))
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    at = languages.index(lang)
                    total[:, at] += segmentations(vocabulary_path).expected_counts(
                        rows["word"].tolist(), rows["count"].to_numpy(float), given.value[:, at]
                    )
            piece, at = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "at": at, "uses": total[piece, at]})

        counted = (
            words.mapInPandas(uses, "piece long, at long, uses double")
            .groupBy("piece", "at")
            .agg(F.sum("uses").alias("uses"))
            .toPandas()  # at most one row for each piece and language
        )
        total = np.full((pieces, len(languages)), SMOOTHING)
        total[counted["piece"], counted["at"]] += counted["uses"]
        log_p = np.log(total / total.sum(axis=0))
    words.unpersist()
    return LanguageModel(languages, log_p, vocabulary_path)


def identify_languages(frame: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Every row with ``lang_pred`` and ``score``, the probability of that language.

    Null texts and texts without a letter are ``und`` with score 0; so is every
    text if the model knows no language.  Letters are compared in lower case;
    the first of equally likely languages in alphabetical order wins.
    """
    added = T.StructType(
        [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = shared.value
        sums = segmentations(own.vocabulary_path)
        memory = {"words": WordNumbers(), "scores": np.zeros((0, len(own.languages)))}

        def identify(texts: list) -> list:
            if memory["words"].full():
                memory.update(words=WordNumbers(), scores=memory["scores"][:0])
            words = memory["words"]
            numbers = [words.of(LETTER_RUNS.findall((text or "").lower())) for text in texts]
            fresh = sums.score(words.new_words(), own.log_probabilities)
            scores = memory["scores"] = np.concatenate([memory["scores"], fresh])
            names, sure = [], []
            for of_text in numbers:
                if not len(of_text) or not own.languages:
                    names.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = scores[of_text].sum(axis=0)
                best = int(total.argmax())
                names.append(own.languages[best])
                sure.append(float(1.0 / np.exp(total - total[best]).sum()))
            return [names, sure]

        return identify

    return add_text_columns(frame, column, added, prepare)
