"""SentencePiece encoding and decoding as the shortest path through a weighted transducer.

The model is compiled into three parts. The normaliser maps spaces to the word mark and puts one
before the text. The piece transducer reads characters along a tree of all pieces and writes piece
ids. Byte fallback accepts any other character and writes the ids of its bytes. An input is composed
with them by walking the tree from each of its characters at once, which yields an arc for every
piece that fits. Arcs are then weighed in the tropical semiring: a piece costs nothing after a
piece that it can stand beside, and infinitely much if the model's merge rules would have joined
text across their border. One path of finite cost is left for each prefix, so the shortest path
gives the same ids as applying the merge rules in order.

Many words are walked in one go with array operations, and each task process remembers the words
it has met. Null texts have no ids. Decoding returns the text; a literal word mark becomes a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from tidyload.llm.shared import Remembered, slices

MARK = "▁"
CHUNK = re.compile(r" *[^ ]+| +")


class NumberTable:
    """Finds the places of numbers in a list; they are hashed to slots, and to the next free one if taken."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.bits = max(4, (4 * len(numbers)).bit_length())
        self.slots, self.places = np.full(1 << self.bits, -1), np.full(1 << self.bits, -1)
        left, step = np.arange(len(numbers)), 0
        while len(left):
            at = self._slot(numbers[left], step)
            put = np.zeros(len(left), dtype=bool)
            put[np.unique(at, return_index=True)[1]] = True
            put &= self.slots[at] < 0
            self.slots[at[put]], self.places[at[put]] = numbers[left[put]], left[put]
            left, step = left[~put], step + 1

    def _slot(self, numbers: np.ndarray, step: int) -> np.ndarray:
        mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        return (mixed.astype(np.int64) + step) & ((1 << self.bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1."""
        at = self._slot(wanted, 0)
        held = self.slots[at]
        out = np.where(held == wanted, self.places[at], -1)
        open_ = np.flatnonzero((held != wanted) & (held >= 0))
        step = 1
        while len(open_):
            at = self._slot(wanted[open_], step)
            held = self.slots[at]
            same = held == wanted[open_]
            out[open_[same]] = self.places[at[same]]
            open_, step = open_[~same & (held >= 0)], step + 1
        return out


class PieceTransducer:
    """A compiled merge-rule model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(n)]
        is_byte = [library.is_byte(i) for i in range(n)]
        names = [library.id_to_piece(i) for i in range(n)]
        if sum(is_byte) != 256 or library.normalize(" AÅ  b") != f"{MARK}{MARK}AÅ{MARK}{MARK}b":
            raise ValueError("only models with byte fallback and the identity normaliser are supported")
        pieces = {names[i]: i for i in range(n) if not special[i] and not is_byte[i]}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece of this model goes on over the start of a word")
        self.byte_ids = np.array([i for i in range(n) if is_byte[i]], dtype=np.int64)
        self.texts = [b"" if special[i] else names[i].replace(MARK, " ").encode() for i in range(n)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([value])
        self.other = n  # stands for a character that is no piece
        self.words = Remembered(self._encode_words, most=250_000)
        self._compile_tree(pieces)
        self._compile_merges(pieces, np.array([library.get_score(i) for i in range(n)]))

    def _compile_tree(self, pieces: dict[str, int]) -> None:
        """Arcs of the tree of pieces by (state, character), and what each state accepts."""
        states = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        self.arcs = NumberTable(np.array([states[p[:-1]] << 21 | ord(p[-1]) for p in states if p], dtype=np.int64))
        self.targets = np.array([s for p, s in states.items() if p], dtype=np.int64)
        self.accepts = np.full(len(states), -1)
        self.accepts[[states[p] for p in pieces]] = list(pieces.values())
        inside = {ord(a) << 21 | ord(b) for p in pieces for a, b in zip(p, p[1:])}
        self.inner_pairs = NumberTable(np.array(sorted(inside), dtype=np.int64))

    def _compile_merges(self, pieces: dict[str, int], scores: np.ndarray) -> None:
        """How each piece is put together by the merge rules, short pieces first.

        Pieces that the rules never build can't be part of an encoding and are no longer accepted.
        """
        n = self.other + 1
        long = sorted((i for p, i in pieces.items() if len(p) > 1), key=lambda i: -scores[i])
        self.rank, self.left, self.right = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
        self.rank[long] = np.arange(1, len(long) + 1)
        keys, self.merge_rank = np.empty(0, np.int64), np.empty(0, np.int64)
        self.merges = NumberTable(keys)
        by_length: dict[int, list[tuple[int, int, int]]] = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if a is not None and b is not None and max(self.rank[a], self.rank[b]) < self.rank[i]:
                    by_length.setdefault(len(piece), []).append((i, a, b))
        built = self.rank == 0
        for length in sorted(by_length):
            whole, a, b = np.array(by_length[length]).T
            good = built[a] & built[b] & self.can_stand_beside(a, b)
            whole, a, b = whole[good], a[good], b[good]
            self.left[whole], self.right[whole], built[whole] = a, b, True
            keys, self.merge_rank = np.r_[keys, a * n + b], np.r_[self.merge_rank, self.rank[whole]]
            self.merges = NumberTable(keys)
        self.accepts[(self.accepts >= 0) & ~built[self.accepts]] = -1

    def can_stand_beside(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave the border between pieces a and b alone.

        The merges that built both pieces are undone, latest first. Two parts that met at the border
        must not have had a merge of their own that came before the one that took either away. Of
        equal merges the one further left comes first, which the odd numbers express.
        """
        good, at = np.ones(len(a), dtype=bool), np.arange(len(a))
        taken = np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            found = self.merges.find(a * (self.other + 1) + b)
            crossed = found >= 0
            crossed[crossed] = 2 * self.merge_rank[found[crossed]] < taken[crossed]
            good[at[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            going = ~crossed & ((rank_a > 0) | (rank_b > 0))
            a, b, at, rank_a, rank_b = a[going], b[going], at[going], rank_a[going], rank_b[going]
            undo_a = rank_a > rank_b
            taken = np.where(undo_a, 2 * rank_a, 2 * rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def _arcs_over(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All arcs (start, end, piece) over the characters; none passes the end of its stretch."""
        at, state = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        found, length = [], 0
        while len(at):
            step = self.arcs.find(state << 21 | chars[at + length])
            length += 1
            if length == 1:
                lone = np.ones(len(at), dtype=bool)
                lone[step >= 0] = self.accepts[self.targets[step[step >= 0]]] < 0
                found.append((at[lone], at[lone] + 1, np.full(lone.sum(), self.other)))
            at, state = at[step >= 0], self.targets[step[step >= 0]]
            piece = self.accepts[state]
            found.append((at[piece >= 0], at[piece >= 0] + length, piece[piece >= 0]))
            more = at + length < ends[at]
            at, state = at[more], state[more]
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        return start, end, piece

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        if not words:
            return []
        chars = np.frombuffer("".join(words).replace(" ", MARK).encode("utf-32-le"), "<u4").astype(np.int64)
        word_ends = np.cumsum([len(w) for w in words])
        # No piece holds these two characters side by side, so every path has a border there.
        border = np.r_[self.inner_pairs.find(chars[:-1] << 21 | chars[1:]) < 0, True]
        border[word_ends - 1] = True
        stops = np.flatnonzero(border) + 1
        sizes = np.diff(np.r_[0, stops])
        begins, ends = np.repeat(stops - sizes, sizes), np.repeat(stops, sizes)
        start, end, piece = self._arcs_over(chars, ends)
        reach = end - begins[start]
        order = np.argsort(reach, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        cuts = np.searchsorted(reach[order], np.arange(1, int(reach.max()) + 2))
        last, back = np.full(len(chars) + 1, -1), np.zeros(len(chars) + 1, np.int64)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            a, b, p = start[low:high], end[low:high], piece[low:high]
            first = a == begins[a]
            free = first.copy()
            free[~first] = self.can_stand_beside(last[a[~first]], p[~first])
            last[b[free]], back[b[free]] = p[free], a[free]
        on_path, at = np.zeros(len(chars) + 1, dtype=bool), stops
        while len(at):
            on_path[at] = True
            at = back[at]
            at = at[at > begins[np.minimum(at, len(chars) - 1)]]
        places = np.flatnonzero(on_path)
        ids, counts = last[places], np.ones(len(places), np.int64)
        unknown = np.flatnonzero(ids == self.other)
        spelled = [chr(c).encode() for c in chars[places[unknown] - 1].tolist()]
        counts[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, counts)
        if len(unknown):
            out[out == self.other] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        upto = np.r_[0, np.cumsum(counts)]
        bounds = (upto[np.searchsorted(places, np.r_[0, word_ends], side="right")] * 4).tolist()
        data = out.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        chunks = [CHUNK.findall(f" {t.replace(MARK, ' ')}") if t else [] for t in texts]
        known = self.words.learn(chunks)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4") for words in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that make no character become the replacement character."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept with the words it has met for the next tasks of the same process."""
    return PieceTransducer(model)


def _shipped(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as source:
        return spark.sparkContext.broadcast(source.read())


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", check: bool = False) -> DataFrame:
    """``docs`` with the piece ids of each text in ``_ids`` in place of the text.

    With ``check`` the ids are decoded again, and ``_round_trip`` says whether that gives the text
    back. Columns that already have these names are replaced.
    """
    model = _shipped(docs.sparkSession, model_file)
    docs = docs.select(text, *[c for c in docs.columns if c not in (text, "_ids", "_round_trip")])
    schema = StructType(docs.schema.fields[1:]).add("_ids", ArrayType(IntegerType()))
    if check:
        schema = schema.add("_round_trip", BooleanType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = transducer(model.value)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in slices(texts, 1 << 20):
                ids = compiled.encode(texts[part])
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns = batch.slice(part.start, part.stop - part.start).columns[1:]
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())))
                if check:
                    columns.append(pa.array([compiled.decode(i) == (t or "") for i, t in zip(ids, texts[part])]))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "_ids") -> DataFrame:
    """``encoded`` with the text of its ids in ``_decoded``; null ids give an empty text."""
    model = _shipped(encoded.sparkSession, model_file)

    @pandas_udf("string")
    def decode(batch: pd.Series) -> pd.Series:
        compiled = transducer(model.value)
        return pd.Series(["" if x is None else compiled.decode(x) for x in batch], dtype=object)

    return encoded.withColumn("_decoded", decode(ids))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(docs, model_file, check=True)
    return encoded.select(
        "doc_id", F.size("_ids").alias("n_ids"), F.col("_ids").alias("ids"), F.col("_round_trip").alias("round_trip")
    )
