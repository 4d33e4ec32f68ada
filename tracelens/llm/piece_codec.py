"""Encoding and decoding with a SentencePiece byte-pair vocabulary by suffix arrays.

Texts repeat their words, so a batch's new words are encoded together. Their text is
indexed by a suffix array, a binary search finds the range of suffixes that begin with
each piece, and every place in a range is an edge from where the piece begins to where it
ends. Sorted by position, the edges are relaxed from left to right, in all words at once:
the encoding of a word's first characters up to a position ends with the one piece whose
neighbour before it would stay apart from it under the vocabulary's merges. The ids equal
those of the SentencePiece library; only the vocabulary itself is read with it.

Defined results: null and empty texts have no ids and decode to an empty text; characters
outside the vocabulary become byte pieces; repeated rows are encoded each; an empty table
gives an empty result.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import table_path

SPACE = "▁"
#: Characters of the longest piece, four to a sort key.
LONGEST = 16
#: Words whose ids a worker keeps, and characters indexed at once.
KEPT_WORDS = 800_000
INDEXED = 1 << 18
#: A time after all merges, and marks of places in a word that aren't the end of a piece.
NEVER = 1 << 40
UNREACHED, WORD_START = -2, -1

_WORD = re.compile(f"{SPACE}*[^{SPACE}]*")


def default_model_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """``words`` maps each kept word to its packed 32-bit ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in every]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.written = [p.replace(SPACE, " ").encode("utf-8") for p in self.pieces]
        for b, i in self.bytes.items():
            self.written[i] = bytes([b])
        normal = self._learn_merges([i for i in every if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i))], model.get_score)
        self.ids = np.array(normal)
        self.lengths = np.array([len(self.pieces[i]) for i in normal])
        # Numbers for the vocabulary's characters; 0 ends a word and 1 is any other.
        alphabet = sorted({ord(c) for i in normal for c in self.pieces[i]})
        self.code_of = np.ones(sys.maxunicode + 1, np.uint64)
        self.code_of[alphabet] = np.arange(len(alphabet)) + 2
        codes = self._codes("".join(self.pieces[i].ljust(LONGEST, "\0") for i in normal)).reshape(-1, LONGEST)
        codes[np.arange(LONGEST)[None] >= self.lengths[:, None]] = 0
        self.low = _keys(codes)
        codes[np.arange(LONGEST)[None] >= self.lengths[:, None]] = 0xFFFF
        self.high = _keys(codes)
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])
        self.words: dict[str, bytes] = {}

    def _learn_merges(self, normal: list[int], score) -> list[int]:
        """Finds the merge that makes each piece, and returns the pieces that merges reach.

        ``made[i]`` is when piece i is merged (-1 for a character), ``halves[:, i]`` from
        what; ``pairs`` and ``pair_made`` list every pair whose text is a piece."""
        number = {self.pieces[i]: i for i in normal}
        self.made = np.full(len(self.pieces), -1)
        for place, i in enumerate(sorted((i for i in normal if len(self.pieces[i]) > 1), key=lambda i: -score(i))):
            self.made[i] = place
        split = np.array([(number[p[:k]], number[p[k:]], i, len(p)) for p, i in number.items()
                          for k in range(1, len(p)) if p[:k] in number and p[k:] in number], np.int64).reshape(-1, 4)
        split = split[np.lexsort((split[:, 1], split[:, 0]))]
        self.pairs = np.append(split[:, 0] << 20 | split[:, 1], np.iinfo(np.int64).max)
        self.pair_made = np.append(self.made[split[:, 2]], NEVER)
        self.may_merge = np.zeros(1 << 22, bool)  # tells most other pairs apart at once
        self.may_merge[_slot(split[:, 0], split[:, 1])] = True
        self.halves = np.full((2, len(self.pieces)), -1)
        reached = self.made < 0
        for length in range(2, LONGEST + 1):  # halves are shorter than what they make
            left, right, whole, _ = split[split[:, 3] == length].T
            known = reached[left] & reached[right]
            left, right, whole = left[known], right[known], whole[known]
            right_one = self.stay_apart(left, right, 2 * self.made[whole])
            self.halves[:, whole[right_one]] = left[right_one], right[right_one]
            reached[whole[right_one]] = True
        return [i for i in normal if reached[i]]

    def _codes(self, text: str) -> np.ndarray:
        return self.code_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether merges made earlier than ``before`` (twice a time) join none of the
        neighbouring pieces.

        The merges that made the two pieces are undone from the last to the first. The parts
        that then meet at the border must not merge earlier than the merge just undone; of
        two equal merges the left one comes first."""
        apart, rows = np.ones(len(left), bool), np.arange(len(left))
        while len(rows):
            joined = self.may_merge[_slot(left, right)]
            key = left[joined] << 20 | right[joined]
            place = np.searchsorted(self.pairs, key)
            joined[joined] = (self.pairs[place] == key) & (2 * self.pair_made[place] < before[joined])
            apart[rows[joined]] = False
            a, b = self.made[left], self.made[right]
            more = ~joined & (np.maximum(a, b) >= 0)
            rows, left, right, a, b = rows[more], left[more], right[more], a[more], b[more]
            undo_right = b >= a
            before = 2 * np.maximum(a, b) + undo_right
            left, right = (np.where(undo_right, left, self.halves[1, left]),
                           np.where(undo_right, self.halves[0, right], right))
        return apart

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end, start, piece) of every place of every piece."""
        padded = np.concatenate([codes, np.zeros(LONGEST, np.uint64)])
        keys = _keys(np.lib.stride_tricks.sliding_window_view(padded, LONGEST)[: len(codes)])
        order = np.lexsort(keys[::-1])
        keys = [k[order] for k in keys]
        first, last = _search(keys, self.low, False), _search(keys, self.high, True)
        count = last - first
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count - first, count)]
        return start + self.lengths[piece], start, self.ids[piece]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        text, size = "\0".join(words) + "\0", len(self.pieces)
        codes = self._codes(text)
        codes[starts[1:] - 1] = 0
        end, start, ids = self.edges(codes)
        other = np.flatnonzero(codes == 1)  # characters that no piece holds
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        end, start, ids = np.append(end, other + 1), np.append(start, other), np.append(ids, size + chars[other])
        # Edges that end equally far into their words are relaxed together.
        depth = end - np.repeat(starts[:-1], np.diff(starts))[start]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        end, start, ids = end[order], start[order], ids[order]
        # The last piece up to each place, and where it begins.
        piece, begin = np.full(len(codes) + 1, UNREACHED), np.zeros(len(codes) + 1, np.int64)
        piece[starts] = WORD_START
        bounds = np.concatenate([[0], np.cumsum(np.bincount(depth))])
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            e, s, i = end[low:high], start[low:high], ids[low:high]
            before = piece[s]
            fits = before != UNREACHED
            pair = np.flatnonzero((before >= 0) & (before < size) & (i < size))
            fits[pair] = self.stay_apart(before[pair], i[pair], np.full(len(pair), 2 * NEVER))
            piece[e[fits]], begin[e[fits]] = i[fits], s[fits]
        # All words are walked back together to find the places where their pieces end.
        used, at = np.zeros(len(codes) + 1, bool), starts[1:] - 1
        while len(at := at[piece[at] != WORD_START]):
            used[at] = True
            at = begin[at]
        ends = np.flatnonzero(used)
        found = piece[ends]
        strange = found >= size
        written = "".join(map(chr, (found[strange] - size).tolist()))
        width = np.ones(len(found), np.int64)
        width[strange] = [len(c.encode("utf-8", "replace")) for c in written]
        packed = np.repeat(found, width)
        packed[np.repeat(strange, width)] = self.byte_ids[np.frombuffer(written.encode("utf-8", "replace"), np.uint8)]
        cuts = 4 * np.append(0, np.cumsum(width))[np.searchsorted(ends, starts, side="right")]
        data = packed.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE))[:-1] if t else [] for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.words]
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words = {}
            new = list(dict.fromkeys(w for words in split for w in words))
        at = np.cumsum([len(w) + 1 for w in new])
        for k in range(int(at[-1]) // INDEXED + 1 if new else 0):
            some = new[np.searchsorted(at, k * INDEXED): np.searchsorted(at, (k + 1) * INDEXED)]
            if some:
                self.words.update(zip(some, self.encode_words(some)))
        return [b"".join([self.words[w] for w in words]) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 40_503 + right * 2_654_435_761 >> 7) & ((1 << 22) - 1)


def _keys(codes: np.ndarray) -> list[np.ndarray]:
    """Sort keys of rows of ``LONGEST`` 16-bit codes, the first four codes first."""
    packed = [np.zeros(len(codes), np.uint64) for _ in range(LONGEST // 4)]
    for k in range(LONGEST):
        packed[k // 4] = packed[k // 4] << np.uint64(16) | codes[:, k]
    return packed


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Where each wanted row belongs among sorted rows, before or after equal ones."""
    low, high = (np.searchsorted(keys[0], wanted[0], side) for side in ("left", "right"))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for k, w in zip(keys, wanted):
            less |= equal & (k[middle] < w)
            equal &= k[middle] == w
        right = open_ & (less | (equal & after))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The worker's codec, loaded once and kept between tasks."""
    return PieceCodec(path)


def encode_column(text, path: str):
    """Column of id arrays of a text column."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        parts = [codec(path).encode(texts.iloc[k: k + 500].tolist()) for k in range(0, len(texts), 500)]
        return pd.Series([np.frombuffer(i, np.int32) for part in parts for i in part])

    # Else Spark would encode again for each later use of the column.
    return encode.asNondeterministic()(text)


def decode_column(ids, path: str):
    """Column of texts of an id array column; a null array is an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode(i) if i is not None else "" for i in ids])

    return decode(ids)


def verify_column(text, path: str):
    """Column of the number and checksum of a text's piece ids, and whether they decode to it.

    Ids are encoded and decoded in one pass, so that they needn't leave the worker."""

    @F.pandas_udf("n_ids long, ids_crc32 long, round_trip boolean")
    def verify(texts: pd.Series) -> pd.DataFrame:
        codes, found = codec(path), []
        for k in range(0, max(len(texts), 1), 500):
            part = texts.iloc[k: k + 500].tolist()
            found += [(len(ids) // 4, zlib.crc32(ids), codes.decode(np.frombuffer(ids, np.int32)) == (text or ""))
                      for text, ids in zip(part, codes.encode(part))]
        return pd.DataFrame(found, columns=["n_ids", "ids_crc32", "round_trip"])

    return verify.asNondeterministic()(text)


def run_piece_codec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether they decode to its text."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return docs.select("doc_id", verify_column(F.col("text"), default_model_path()).alias("found")).select(
        "doc_id", "found.*")
