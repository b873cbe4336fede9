"""Exact duplicates, found by recipes: the ordered identifiers of a text's content-defined chunks.

A rolling hash of the last 32 bytes decides where a chunk may end, so equal texts have equal chunks
and an insertion changes only the chunks around it. Every different chunk is moved once from each
task that holds it, to make sure that no two different chunks share an identifier. After that two
texts are equal if and only if their recipes are, and only recipes are compared and joined, however
long the texts and however many copies they have.

Null texts count as empty and have an empty recipe. Of equal texts the row with the largest doc_id
stays; null ids come last, and of rows that also share the id one stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.shared import written

WINDOW = 32
#: A chunk ends at the first border after LEAST bytes, or after MOST bytes.
LEAST, MOST, BORDER_BITS = 512, 16384, 11
BYTE_HASHES = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
#: Copies of one text are spread over this many tasks when they learn which of them stays.
SPREAD = 64

Digest = Callable[[memoryview, int], bytes]


def borders(data: np.ndarray, block: int = 1 << 18) -> list[int]:
    """Places after a byte of ``data`` where the hash of the last ``WINDOW`` bytes begins with zeros."""
    found = [np.empty(0, dtype=np.int64)]
    for at in range(0, len(data), block):
        start = max(0, at - WINDOW + 1)
        hashes, step = BYTE_HASHES[data[start : at + block]], 1
        while step < WINDOW:
            hashes[step:] += hashes[:-step] << np.uint32(step)
            step *= 2
        places = np.flatnonzero(hashes >> np.uint32(32 - BORDER_BITS) == 0) + start + 1
        found.append(places[places > at])
    return np.concatenate(found).tolist()


def chunk_ends(places: list[int], start: int, stop: int) -> list[int]:
    """Where the chunks of the text from ``start`` to ``stop`` end, given the borders around it."""
    ends, at = [], start
    while at < stop:
        next_border = bisect_left(places, at + LEAST)
        at = min(stop, at + MOST, places[next_border] if next_border < len(places) else stop)
        ends.append(at)
    return ends


def chunk_texts(texts: pa.BinaryArray) -> tuple[memoryview, np.ndarray, list[int]]:
    """The bytes of all ``texts``, the places where chunks begin and end, and the number of chunks of each."""
    _, offsets, data = texts.buffers()
    stops = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].tolist()
    data = memoryview(data or b"")[: stops[-1]]
    places = borders(np.frombuffer(data, dtype=np.uint8))
    ends, sizes = [stops[0]], []
    for start, stop in zip(stops, stops[1:]):
        of_text = chunk_ends(places, start, stop)
        ends += of_text
        sizes.append(len(of_text))
    return data, np.array(ends, dtype=np.int32), sizes


def xxh128(chunk: memoryview, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def _identifiers(data: memoryview, ends: np.ndarray, seed: int, digest: Digest) -> list[bytes]:
    places = ends.tolist()
    return [digest(data[a:b], seed) for a, b in zip(places, places[1:])]


def chunk_contents(texts: DataFrame, seed: int, digest: Digest) -> DataFrame:
    """The different chunks of the binary column ``text`` with their identifiers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends, _ = chunk_texts(batch.column("text"))
            chunks = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.record_batch([pa.array(_identifiers(data, ends, seed, digest), pa.binary()), chunks], ["id", "chunk"])

    return texts.select("text").mapInArrow(cut, "id binary, chunk binary").distinct()


def with_recipes(texts: DataFrame, seed: int, digest: Digest) -> DataFrame:
    """``texts`` with ``recipe``, the identifiers of its chunks one after the other, in place of ``text``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends, sizes = chunk_texts(batch.column("text"))
            ids, at, recipes = _identifiers(data, ends, seed, digest), 0, []
            for n in sizes:
                recipes.append(b"".join(ids[at : at + n]))
                at += n
            yield batch.drop_columns(["text"]).append_column("recipe", pa.array(recipes, pa.binary()))

    return texts.mapInArrow(describe, texts.drop("text").withColumn("recipe", F.lit(b"")).schema)


def verified_recipes(texts: DataFrame, digest: Digest = xxh128) -> DataFrame:
    """``with_recipes`` under a seed that gives no two different chunks of the table one identifier."""
    for seed in count():
        same_id = chunk_contents(texts, seed, digest).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if same_id.isEmpty():
            return written(with_recipes(texts, seed, digest).withColumn("row", F.monotonically_increasing_id()), "recipes")


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", digest: Digest = xxh128) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256."""
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.sha2(content, 256).alias("text_sha256"), content.cast("binary").alias("text")
    )
    rows = verified_recipes(texts, digest).withColumn("share", F.pmod("row", F.lit(SPREAD)))
    shares = rows.groupBy("recipe", "share").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("n")
    )
    groups = shares.groupBy("recipe").agg(F.max("last").alias("stays"), F.sum("n").alias("group_size"))
    known = shares.select("recipe", "share").join(groups, "recipe")
    return rows.join(known, ["recipe", "share"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row left of all that have the same text: the one with the largest doc_id."""
    stay = exact_copies(docs, text, doc_id).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_hash"))
    columns = [f"c{i}" for i in range(len(docs.columns))]
    at = dict(zip(docs.columns, columns))
    rows = docs.toDF(*columns).withColumn("_text_hash", F.sha2(F.coalesce(at[text], F.lit("")), 256))
    match = rows[at[doc_id]].eqNullSafe(stay["_id"]) & (rows["_text_hash"] == stay["_hash"])
    left = rows.join(stay, match, "left_semi").dropDuplicates([at[doc_id], "_text_hash"])
    return left.select(*columns).toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
