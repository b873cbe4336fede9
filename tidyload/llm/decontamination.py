"""Benchmark passages in training texts, found by spaced seeds and tolerant of changed words.

A spaced seed looks at some words of a short window and ignores the others, so a window still
matches when ignored words were replaced. The hashes of all seeds of the benchmark are joined with
those of the training texts. Each hit lines a text up with a benchmark item, and the aligned words
around it are compared: 16 in a row (or the whole item, if it is shorter), of which four in five
must be equal, count as a leak. Of 16 words, any two may be replaced, and nearly any three.

The benchmark is read in blocks of bounded size, each sent to all tasks once, so the texts are
never shuffled. Words are compared in lower case without the punctuation around them.

Items of up to 12 words have seeds as long as themselves, which together allow for every choice of
words that may be replaced: two from 10 words, one from 5, none below. So an item of one or two
words is found in every text that holds them; a benchmark should not list bare words as items.
Items with the same text count as one, under their least id. Null texts have no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.shared import Remembered, slices, written

#: Words looked at (1) and ignored (0). Together they hit any 16 words of which two were replaced.
SEEDS = ("1000011111", "1010101011", "1100011101", "1110010011")
#: Items of up to so many words have seeds of their own.
SHORT = 12
OVERLAP = 16
LEAST_EQUAL = 0.8
#: Benchmark characters in one block; bounds what is sent to each task.
BLOCK_CHARS = 32 << 20
EDGE = " \t\r\n.,;:!?\"'`()[]{}<>*_-|&$%#"


def _hash_words(words: list[str]) -> list[bytes]:
    """Eight bytes per word, none for bare punctuation."""
    plain = [w.strip(EDGE) for w in words]
    return [xxhash.xxh64_digest(w.encode("utf-8", "replace")) if w else b"" for w in plain]


@lru_cache(maxsize=1)
def _word_hashes() -> Remembered:
    return Remembered(_hash_words)


def hashed_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and where each text starts, with the end last."""
    split = [(t or "").lower().split() for t in texts]
    known = _word_hashes().learn(split)
    data = [b"".join(map(known.__getitem__, words)) for words in split]
    starts = np.cumsum([0, *(len(d) // 8 for d in data)])
    return np.frombuffer(b"".join(data), dtype="<u8"), starts


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """One hash per window as long as the seed, of the words that the seed looks at."""
    n = max(0, len(words) - len(seed) + 1)
    out = np.full(n, int(seed, 2), dtype=np.uint64)
    for place in (i for i, looked_at in enumerate(seed) if looked_at == "1"):
        out = (out ^ words[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def short_seeds(length: int) -> list[str]:
    """Seeds for items of ``length`` words; whichever words may be replaced, one seed ignores them all.

    The words are dealt into groups, and each seed ignores as many groups as words may be replaced.
    """
    replaced = length - math.ceil(LEAST_EQUAL * length)
    groups = length if replaced < 2 else 5
    ignored = combinations(range(groups), replaced)
    return ["".join("0" if i % groups in some else "1" for i in range(length)) for some in ignored]


class SeedIndex:
    """The seeds of one block of benchmark items, ready to be joined with texts."""

    def __init__(self, texts: list[str]) -> None:
        self.words, self.starts = hashed_texts(texts)
        lengths = np.diff(self.starts)
        hashes, places, self.seeds = [], [], []
        if (lengths > SHORT).any() or not lengths.any():
            self.seeds += SEEDS
            for seed in SEEDS:
                found = seed_hashes(self.words, seed)
                at = np.arange(len(found))
                at = at[self._inside(at, self.starts, seed)]
                at = at[lengths[np.searchsorted(self.starts, at, side="right") - 1] > SHORT]
                hashes.append(found[at])
                places.append(at)
        for length in range(1, SHORT + 1):
            at = self.starts[:-1][lengths == length]
            for seed in short_seeds(length) if len(at) else []:
                self.seeds.append(seed)
                hashes.append(seed_hashes(self.words, seed)[at])
                places.append(at)
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        self.hashes, self.places = joined[order], np.concatenate(places)[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    @staticmethod
    def _inside(at: np.ndarray, starts: np.ndarray, seed: str) -> np.ndarray:
        """Whether the seed's windows that begin at these places end in the same text."""
        return at + len(seed) <= starts[np.searchsorted(starts, at, side="right")]

    def alignments(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift): places in the texts less places in the items."""
        out = []
        for seed in self.seeds:
            hashes = seed_hashes(words, seed)
            at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
            at = at[self._inside(at, starts, seed)] if len(at) else at
            low, high = (np.searchsorted(self.hashes, hashes[at], side=s) for s in ("left", "right"))
            n = high - low
            at, first = np.repeat(at, n), np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) if len(n) else low
            place = self.places[first + np.arange(len(at))]
            text = np.searchsorted(starts, at, side="right") - 1
            item = np.searchsorted(self.starts, place, side="right") - 1
            found = np.stack([text, item, at - place], axis=1)
            if "0" not in seed:  # all words are equal, so no later place is better than the first
                found = found[np.unique(found[:, :2], axis=0, return_index=True)[1]]
            out.append(found)
        return np.unique(np.concatenate(out), axis=0)

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text, item, first word in the text, equal words) of the best overlap of each pair."""
        words, starts = hashed_texts(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, shift in self.alignments(words, starts).tolist():
            begin, end = self.starts[item], self.starts[item + 1]
            low, high = max(begin, starts[text] - shift), min(end, starts[text + 1] - shift)
            wanted = min(OVERLAP, end - begin)
            if high - low < wanted:
                continue
            equal = np.r_[0, np.cumsum(self.words[low:high] == words[low + shift : high + shift])]
            in_window = equal[wanted:] - equal[:-wanted]
            top = int(in_window.argmax())
            if in_window[top] >= LEAST_EQUAL * wanted:
                found = (int(in_window[top]), -int(low + shift + top - starts[text]))
                best[text, item] = max(best.get((text, item), found), found)
        return [(text, item, -place, equal) for (text, item), (equal, place) in sorted(best.items())]


def benchmark_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[tuple[list, list[str]]]:
    """The distinct texts of a benchmark with their least ids, in blocks of bounded size."""
    size = F.length(text)
    distinct = items.where(F.col(text).isNotNull()).groupBy(text).agg(F.min(item_id).alias("_id"))
    parts = distinct.withColumn("_part", F.pmod(F.xxhash64(text), F.lit(1024)))
    sizes = parts.groupBy("_part").agg(F.sum(size).alias("_size"))
    upto = F.sum("_size").over(Window.orderBy("_part"))
    blocks = sizes.select(F.col("_part").alias("_p"), F.floor(upto / BLOCK_CHARS).alias("_block"))
    placed = written(parts.join(blocks, F.col("_part") == F.col("_p")).select("_block", "_id", text), "benchmark")
    for (block,) in placed.select("_block").distinct().orderBy("_block").collect():
        rows = placed.where(F.col("_block") == block).orderBy("_id", text).collect()
        yield [r["_id"] for r in rows], [r[text] for r in rows]


@lru_cache(maxsize=1)
def _index_of(texts: tuple[str, ...]) -> SeedIndex:
    return SeedIndex(list(texts))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text and benchmark item found in it: doc_id, item_id, first_word, n_equal.

    ``first_word`` is the place where the best overlap begins, counted in compared words.
    """
    spark = docs.sparkSession
    kinds = docs.schema[doc_id].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_equal long"
    found = spark.createDataFrame([], schema)
    for ids, texts in benchmark_blocks(items):
        block = spark.sparkContext.broadcast((ids, tuple(texts)))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            names, wanted = block.value
            index = _index_of(wanted)
            for batch in batches:
                column = batch.column(1).to_pylist()
                for part in slices(column):
                    rows = index.leaks(column[part])
                    at, item, first, equal = zip(*rows) if rows else ((), (), (), ())
                    columns = [
                        batch.column(0).take(pa.array([part.start + i for i in at], pa.int64())),
                        pa.array(names).take(pa.array(item, pa.int64())),
                        pa.array(first, pa.int64()),
                        pa.array(equal, pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_equal"])

        found = found.union(docs.select(doc_id, text).mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", least_words: int = 3) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Items of fewer than ``least_words`` words, such as a bare answer, occur in any text and take none
    out; ``find_leaks`` reports them too.
    """
    place = docs.columns.index(text)
    for _, texts in benchmark_blocks(items):
        block = docs.sparkSession.sparkContext.broadcast(tuple(texts))

        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = _index_of(block.value)
            telling = np.diff(index.starts) >= least_words
            for batch in batches:
                column, clean = batch.column(place).to_pylist(), np.ones(batch.num_rows, dtype=bool)
                for part in slices(column):
                    clean[[part.start + row[0] for row in index.leaks(column[part]) if telling[row[1]]]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
