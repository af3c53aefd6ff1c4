"""Token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character, and dynamic programming carries only the best score and the number
of pieces behind it.  Ties fall as in the tokenizer itself: on equal scores
the piece that starts first wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column

from shoprec.llm.words import struct_array, text_udf

SPACE_MARK = "▁"  # stands for a space inside pieces
_UNKNOWN_PENALTY = 10.0


def rank_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Scores for a vocabulary sorted by frequency: thousandths of the Zipf log-probability, as whole numbers."""
    return {piece: float(-round(1000 * math.log(rank))) for rank, piece in enumerate(pieces, 2)}


class UnigramCounter:
    """Counts the pieces of the best segmentation; unknown characters count one piece per UTF-8 byte.

    Scores must be whole numbers: their sums are then exact, and a text may be
    cut wherever no piece can cross, which is what makes word results reusable.
    """

    def __init__(self, scores: dict[str, float]):
        if not scores:
            raise ValueError("the vocabulary is empty")
        if any(s != int(s) for s in scores.values()):
            raise ValueError("scores must be whole numbers")
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, scores))
        crossing = any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in scores)
        stop = "" if any("\n" in p for p in scores) else "\n"
        self.chunk = regex.compile(".+" if crossing else rf"\n|{SPACE_MARK}*[^{SPACE_MARK}{stop}]+|{SPACE_MARK}+", regex.DOTALL)
        self.count_chunk = lru_cache(maxsize=1 << 17)(self._count_chunk)

    def __reduce__(self):
        return UnigramCounter, ({p: s for p, (_, s) in self.pieces.items()},)

    def _count_chunk(self, chunk: str) -> int:
        ring = self.longest + 1  # positions further back than the longest piece are never asked for
        best, count = [0.0] * ring, [0] * ring
        done = 0

        def single(end: int) -> None:
            """Reach ``end`` by an unknown character where no piece has led there better."""
            char = chunk[end - 1]
            if char not in self.single:
                score = best[(end - 1) % ring] + self.unknown
                if not reached or score > best[end % ring]:
                    best[end % ring] = score
                    count[end % ring] = count[(end - 1) % ring] + len(char.encode())

        reached = True
        for last, (length, score) in self.pieces.iter(chunk):
            end = last + 1
            if end > done:
                if done:
                    single(done)
                reached = False
                for gap in range(done + 1, end):
                    single(gap)
                done = end
            start = (end - length) % ring
            total = best[start] + score
            if not reached or total > best[end % ring]:
                best[end % ring], count[end % ring], reached = total, count[start] + 1, True
        if done:
            single(done)
        reached = False
        for gap in range(done + 1, len(chunk) + 1):
            single(gap)
        return count[len(chunk) % ring]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; a null or empty text has none."""
        if not text:
            return 0
        marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
        return sum(map(self.count_chunk, self.chunk.findall(marked)))


def token_count(text: Column, counter: UnigramCounter) -> Column:
    """struct(n_chars, n_tokens) of each whole text (null: 0 and 0)."""
    def count(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return struct_array(n_chars=pa.array([len(t or "") for t in values], pa.int64()),
                            n_tokens=pa.array([counter.count(t) for t in values], pa.int64()))
    return text_udf(count, "n_chars long, n_tokens long")(text)
