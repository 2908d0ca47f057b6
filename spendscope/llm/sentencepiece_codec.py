"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text once and keeps, for each boundary it has reached,
the best last piece and the boundary before it.  Only boundaries within the
longest piece's reach can still be extended; as soon as the backpointer paths
of all of them run through one boundary, the ids up to there are final and are
committed, so a text of any length needs a small window.

What makes a last piece the best one depends on the vocabulary.  A unigram
vocabulary scores pieces with log probabilities, and the highest sum wins.  A
byte-pair vocabulary scores them with merge ranks; there exactly one last piece
is consistent with merging in rank order, namely the one that merging keeps
apart from the piece before it.  Both give the ids of the SentencePiece library.

No piece crosses from a word into the space before the next, so words are
searched one by one and their ids cached.
"""

from __future__ import annotations

import gc
import math
import re
import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendscope.llm.common import WordCache

CACHED_WORDS = 600_000  # some 150 MB in each Python worker
SHARED_BEGIN = 6  # characters after which the search's state is remembered for other words

SPACE_MARK = "▁"  # stands for a space in the pieces of a model file
UNKNOWN_PENALTY = 10.0  # below the lowest score of a unigram vocabulary
NEVER = -math.inf  # below the rank of every merge
WORDS = re.compile(r" *[^ ]+| +")
UNKNOWN_TEXT = " ⁇ "


@dataclass
class Vocabulary:
    """Pieces with their scores; spaces are written as spaces.

    ``ids`` maps each ordinary piece to its id.  A character without a piece is
    written as its UTF-8 bytes if ``byte_ids`` has them, else as ``unknown``.
    """

    ids: dict[str, int]
    scores: dict[int, float]
    byte_ids: list[int] | None
    unknown: int
    merges: bool
    texts: list[bytes] = field(default_factory=list)
    cached_words: int = CACHED_WORDS

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        self.lowest = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.pieces = {number: piece for piece, number in self.ids.items()}
        self.lengths = {number: len(piece) for piece, number in self.ids.items()}
        self.whole_words = not any(re.search("[^ ] ", piece) for piece in self.ids)
        self.made = WordCache(self._last_merge)
        self.apart = WordCache(self._stay_apart, self.cached_words * 5 // 6)
        self.words = WordCache(lambda word: self._packed(self._search_word(" " + word)), self.cached_words)
        self.begins = WordCache(self._begin, self.cached_words // 6)

    def _merged(self, text: str, parts_left: int = 1) -> list[str]:
        """``text`` merged in rank order, the leftmost of equal ranks first, down to ``parts_left`` parts at least."""
        parts = list(text)
        while len(parts) > parts_left:
            found = [(-self.scores[n], i) for i, (a, b) in enumerate(pairwise(parts)) if (n := self.ids.get(a + b)) is not None]
            if not found:
                break
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _last_merge(self, piece: str) -> tuple[float, str, str]:
        """Rank of the merge that makes ``piece``, and the two parts it joins; a single character is never made."""
        if len(piece) == 1:
            return NEVER, "", ""
        first, second = self._merged(piece, 2)[:2]
        return -self.scores[self.ids[piece]], first, second

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two neighbouring pieces alone.

        Takes the merges that made the pieces back, the latest first.  If the
        parts that then touch at the border could merge earlier than the merge
        just taken back, merging would have crossed the border.  Of merges with
        equal ranks the leftmost comes first.
        """
        left, right = self.pieces[pair[0]], self.pieces[pair[1]]
        made, piece_at, scores = self.made, self.ids.get, self.scores
        left_rank, _, left_end = made[left]
        right_rank, right_begin, _ = made[right]
        taken_back, on_the_right = math.inf, False
        while True:
            across = piece_at(left + right)
            if across is not None:
                rank = -scores[across]
                if rank < taken_back or (rank == taken_back and on_the_right):
                    return False
            if left_rank > right_rank:
                taken_back, on_the_right, left = left_rank, False, left_end
                left_rank, _, left_end = made[left]
            elif right_rank > NEVER:
                taken_back, on_the_right, right = right_rank, True, right_begin
                right_rank, right_begin, _ = made[right]
            else:
                return True

    def search(self, text: str) -> Iterator[int]:
        """Ids of ``text``; a character without a piece is given as -1 minus its code point."""
        # boundary -> (boundary before it, last piece, score of the path)
        reached: dict[int, tuple[int, int | None, float]] = {0: (0, None, 0.0)}
        done = 0
        piece_at, apart = self.ids.get, self.apart
        for end in range(1, len(text) + 1):
            best = None
            for start in range(end - 1, max(done, end - self.longest) - 1, -1):
                piece = piece_at(text[start:end])
                if piece is None:
                    if start < end - 1:
                        continue
                    piece = -1 - ord(text[start])
                _, before, total = reached[start]
                if self.merges:
                    if before is None or before < 0 or piece < 0 or apart[before, piece]:
                        best = (start, piece, 0.0)
                        break
                else:
                    total += self.scores[piece] if piece >= 0 else self.lowest
                    if best is None or total > best[2]:
                        best = (start, piece, total)
            reached[end] = best
            if end - done >= 4 * self.longest:
                common = self._common_boundary(reached, max(done, end + 1 - self.longest), end)
                yield from self._path(reached, done, common)
                reached = {k: v for k, v in reached.items() if k >= common}
                done = common
        yield from self._path(reached, done, len(text))

    def _extend(self, text: str, begin: int, last: list[int]) -> None:
        """Go on with the search of a merging vocabulary from the boundary ``begin`` to the end of a short text.

        ``last`` holds the best last piece at each boundary; its length gives the boundary before.
        """
        piece_at, apart = self.ids.get, self.apart
        for start in range(begin, len(text)):
            end = start + 1
            piece = piece_at(text[start])
            if piece is None:
                last.append(-1 - ord(text[start]))
                continue
            before = last[start]
            while before >= 0 and not apart[before, piece]:
                start -= 1
                piece = piece_at(text[start:end])
                while piece is None:
                    start -= 1
                    piece = piece_at(text[start:end])
                before = last[start]
            last.append(piece)

    def _begin(self, text: str) -> list[int]:
        last = self.begins[text[:-1]].copy() if len(text) > 1 else [-1]
        self._extend(text, len(text) - 1, last)
        return last

    def _search_word(self, text: str) -> list[int]:
        """Like ``search``; short words that begin alike go on from the state that the first of them reached there."""
        if not self.merges or len(text) > 4 * self.longest:
            return list(self.search(text))
        last = self.begins[text[:SHARED_BEGIN]]
        if len(text) > SHARED_BEGIN:
            last = last.copy()
            self._extend(text, SHARED_BEGIN, last)
        path, end, lengths = [], len(text), self.lengths
        while end:
            piece = last[end]
            path.append(piece)
            end -= lengths[piece] if piece >= 0 else 1
        path.reverse()
        return path

    @staticmethod
    def _common_boundary(reached: dict, first: int, last: int) -> int:
        """Latest boundary through which the paths to all of ``first..last`` run."""
        live = set(range(first, last + 1))
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(reached[furthest][0])
        return live.pop()

    @staticmethod
    def _path(reached: dict, start: int, end: int) -> list[int]:
        path = []
        while end > start:
            end, piece, _ = reached[end]
            path.append(piece)
        return path[::-1]

    def _packed(self, path: list[int]) -> bytes:
        if min(path, default=0) >= 0:
            return struct.pack(f"<{len(path)}i", *path)
        ids: list[int] = []
        for piece in path:
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in chr(-1 - piece).encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        text = text.replace(SPACE_MARK, " ")
        if not self.whole_words:
            return self._packed(list(self.search(" " + text)))
        # Each word goes with the spaces before it; the first of them is understood.
        words = [w[1:] for w in WORDS.findall(" " + text)] if text[0] == " " or "  " in text else text.split(" ")
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``, without the space that encoding puts before a text."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes, cached_words: int = CACHED_WORDS) -> Vocabulary:
    """Vocabulary of a SentencePiece model file's contents, which remembers the ids of so many words."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_proto=model)
    ids, scores, texts, byte_ids = {}, {}, [], {}
    for number in range(len(file)):
        piece = file.id_to_piece(number).replace(SPACE_MARK, " ")
        if file.is_byte(number):
            value = int(piece[3:5], 16)
            byte_ids[value] = number
            texts.append(bytes([value]))
        elif file.is_unknown(number):
            texts.append(UNKNOWN_TEXT.encode())
        elif file.is_control(number) or file.is_unused(number):
            texts.append(b"")
        else:
            ids[piece] = number
            scores[number] = file.get_score(number)
            texts.append(piece.encode())
    # Merge ranks are whole numbers, log probabilities are not.
    merges = all(score.is_integer() for score in scores.values())
    in_order = [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else None
    return Vocabulary(ids, scores, in_order, file.unk_id(), merges, texts, cached_words)


@contextmanager
def _collection_paused() -> Iterator[None]:
    """No search leaves reference cycles, but looking for them goes through all that is remembered, again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [i for i, field_name in enumerate(batch.schema.names) if field_name != name]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), column], names=[*(batch.schema.names[i] for i in kept), name]
    )


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with the piece ids of each whole text in the array column ``ids``.

    A null or empty text has no ids.  Other columns and repeated rows stay as
    they are; a column already named like ``ids`` is replaced.  Fewer
    ``cached_words`` save memory where tasks need it for other things.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model, cached_words)
        for batch in batches:
            with _collection_paused():
                packed = [vocabulary.encode(t.as_py() or "") for t in batch.column(text)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            flat = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield _replaced(batch, ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))

    return docs.mapInArrow(run, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of each id array in the column ``text``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            with _collection_paused():
                texts = [vocabulary.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(ids)]
            yield _replaced(batch, text, pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, _with_column(encoded, text, T.StringType()))
