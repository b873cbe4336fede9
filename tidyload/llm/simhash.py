"""Near-duplicate documents by SimHash fingerprints, searched through Golay-code keys.

The binary Golay code splits all 23-bit words into balls of radius 3 around its 4,096 code words.
A word has at most six code words within distance 4, and two words that differ in one or two bits
always share one of them. So the numbers of the near code words are keys that survive small
errors. Two 64-bit fingerprints that differ in at most three bits agree fully in one of four
16-bit blocks. Of the other 48 bits, either the first 23 hold at most two of the errors, and then
the pair shares a code word there, or they hold all three, and then the last 25 bits agree.
Equal keys bring candidate pairs together, and the exact bit distance decides.

Texts are compared by fingerprint only once, however many copies they have. Null texts count as
empty; texts without a word have fingerprint zero and are linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidyload.llm.components import connected_components
from tidyload.llm.shared import numbered, written

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEED = 42
MOST_BITS = 3
#: Members of a bucket that are compared by shifting the sorted bucket; larger ones are searched.
SMALL_BUCKET = 8


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles: each bit is set if it is set in over half the hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, last = b" ".join(words), max(0, len(words) - shingle_words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:last] + 1).tolist()]
    stops = ends[-1 - last :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each text in ``_fp``, as a signed 64-bit integer."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("_fp", of(F.col(text).cast("binary")))


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the code's generator; zero for code words."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


@cache
def error_patterns() -> np.ndarray:
    """For each syndrome the errors of up to four bits that cause it: one or six, the first repeated."""
    bits = [p for n in range(5) for p in combinations(range(23), n)]
    errors = np.array([sum(1 << b for b in p) for p in bits], dtype=np.int64)
    by_syndrome: list[list[int]] = [[] for _ in range(2048)]
    for s, e in zip(syndrome(errors).tolist(), errors.tolist()):
        by_syndrome[s].append(e)
    return np.array([(e * 6)[:6] if len(e) == 1 else e for e in by_syndrome], dtype=np.int64)


def near_code_words(words: np.ndarray) -> np.ndarray:
    """Six code-word numbers for each 23-bit word; words with one near code word repeat it."""
    return (words[:, None] ^ error_patterns()[syndrome(words)]) >> 11


def search_keys(fps: np.ndarray) -> np.ndarray:
    """28 keys per fingerprint; any two fingerprints that differ in at most three bits share one."""
    bits = fps.view(np.uint64)
    keys = []
    for block in range(4):
        turned = np.bitwise_or(bits >> np.uint64(16 * block), bits << np.uint64((64 - 16 * block) % 64))
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        first = (turned >> np.uint64(16) & np.uint64(0x7FFFFF)).astype(np.int64)
        last = (turned >> np.uint64(39)).astype(np.int64)
        head = exact << 2 | block
        keys.append((near_code_words(first) << 18 | head[:, None]) << 1)
        keys.append((last << 18 | head)[:, None] << 1 | 1)
    return np.concatenate(keys, axis=1)


def _close(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)) <= MOST_BITS


def _search(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what belongs together in one bucket, found by widening circles.

    What has been reached is not compared again, so dense buckets take little more than one
    comparison per member.
    """
    links, left = [], members
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            centre = front.pop()
            near = _close(left, np.int64(centre))
            reached, left = left[near], left[~near]
            links += [(int(centre), x) for x in reached.tolist()]
            front += reached.tolist()
    return links


def _links_in_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within runs of equal keys; the rows come sorted by key, and a run may span frames."""
    kept_keys, kept_fps = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        found = []
        for start, size in zip(starts[sizes > SMALL_BUCKET].tolist(), sizes[sizes > SMALL_BUCKET].tolist()):
            found += _search(fps[start : start + size])
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        keys, fps = keys[small], fps[small]
        out = [np.array(found, dtype=np.int64).reshape(-1, 2)]
        for shift in range(1, SMALL_BUCKET):
            near = (keys[shift:] == keys[:-shift]) & _close(fps[shift:], fps[:-shift])
            out.append(np.stack([fps[shift:][near], fps[:-shift][near]], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["a", "b"]).drop_duplicates()

    for frame in frames:
        keys = np.r_[kept_keys, frame["key"].to_numpy()]
        fps = np.r_[kept_fps, frame["_fp"].to_numpy()]
        if not len(keys):
            continue
        whole = int(np.searchsorted(keys, keys[-1]))
        yield links(keys[:whole], fps[:whole])
        kept_keys, kept_fps = keys[whole:], fps[whole:]
    yield links(kept_keys, kept_fps)


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints ``_fp`` that join all within the bit distance."""

    @pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series([np.unique(k) for k in search_keys(values.to_numpy(np.int64))], dtype=object)

    keyed = fps.select("_fp", F.explode(keys("_fp")).alias("key"))
    n = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(n, "key").sortWithinPartitions("key").mapInPandas(_links_in_buckets, "a long, b long")


def near_duplicates(marked: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per distinct ``_fp``: its component and the component's first document.

    ``first`` holds the least doc_id reachable over links, nulls last, and that document's ``_fp``.
    """
    first = F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("doc_id"), F.col("_fp").alias("fp")))
    distinct = written(marked.groupBy("_fp").agg(first.alias("first")), "fingerprints")
    found = connected_components(fingerprint_links(distinct.select("_fp")))
    placed = distinct.join(found, distinct["_fp"] == found["node"], "left").select(
        "_fp", "first", F.coalesce("component", "_fp").alias("component")
    )
    heads = placed.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("head"))
    return written(
        placed.join(heads, F.col("component") == F.col("c")).select(F.col("_fp").alias("fp_"), "component", "head"),
        "near-duplicates",
    )


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the least doc_id.

    Rows that share id and fingerprint count as copies of one document.
    """
    rows, at = numbered(docs)
    doc_id = at[doc_id]
    marked = written(fingerprints(rows, at[text], shingle_words), "marked")
    heads = near_duplicates(marked.select(doc_id, "_fp"), doc_id).select("head.fp", "head.doc_id").distinct()
    heads = heads.select(F.col("fp").alias("_head_fp"), F.col("doc_id").alias("_head_id"))
    match = (F.col("_fp") == F.col("_head_fp")) & marked[doc_id].eqNullSafe(F.col("_head_id"))
    return marked.join(heads, match, "left_semi").dropDuplicates(["_fp", doc_id]).select(*rows.columns).toDF(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the least doc_id among its near duplicates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = written(fingerprints(docs).select("doc_id", "_fp"), "marked")
    groups = near_duplicates(marked)
    return marked.join(groups, F.col("_fp") == F.col("fp_")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
    )
