"""How corpus filters interact: what each would remove at any place of any order, and what only it catches.

A document that fails some of five filters survives those of their 32 subsets that hold none of
them. Its survival word has one bit for each subset, set where the document survives. Adding the
words up bit by bit gives the survivors of every subset at once, and every figure of every order of
the filters is a difference of two such counts. Words are added with carry-save adders: three words
become a word of sums and one of carries, so counting costs a few bit operations a word.

Null texts count as empty, and null parts as the part named by an empty string. Rows without a
doc_id are copies of nothing. Of rows that share id and text none counts as the smaller one. Labels
given twice count if either does. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from tidyload.llm.shared import written

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8; all others begin one.
CONTINUING = bytes(range(0x80, 0xC0))


def failed_text_filters(text: bytes) -> int:
    """Bit 0: under 200 words; 1: under half of them distinct; 2: over 3 % capitals; 3: a symbol."""
    words = text.split()  # bytes are split at ASCII white space only
    capitals = len(text) - len(text.translate(None, CAPITALS))
    few, repetitive = len(words) < 200, 100 * len(set(words)) < 50 * len(words)
    loud = 100 * capitals > 3 * len(text.translate(None, CONTINUING))
    return few | repetitive << 1 | loud << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


@arrow_udf(IntegerType())
def _failed_text_filters(texts: pa.Array) -> pa.Array:
    return pa.array([failed_text_filters(t.as_py()) for t in texts], pa.int32())


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, a word whose bit S is set if no filter of subset S is failed."""
    sets = np.arange(1 << filters, dtype=np.uint64)
    survives = (sets[:, None] & sets[None, :]) == 0
    return (survives.astype(np.uint64) << sets).sum(axis=1).astype(np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * n :]])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(docs: DataFrame, part: Column, failed: Sequence[Column], labels: Sequence[Column]) -> DataFrame:
    """Per part: the survivors of every subset of up to five filters, among all rows and those of each label.

    ``failed`` and ``labels`` hold boolean columns without nulls. ``survivors`` holds 32 counts for
    all rows, then 32 for each label; subset S has the filters whose bits are set in S.
    """
    words, n_labels = survival_words(len(failed)), len(labels)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, group in frame.groupby("part", sort=False):
                survived = words[group["failed"].to_numpy()]
                labelled = [survived[group["labels"].to_numpy() >> i & 1 == 1] for i in range(n_labels)]
                rows.append((name, np.concatenate([positional_popcount(w) for w in (survived, *labelled)])))
            yield pd.DataFrame(rows, columns=["part", "counts"])

    def packed(flags: Sequence[Column]) -> Column:
        return sum((F.shiftleft(f.cast("int"), i) for i, f in enumerate(flags)), F.lit(0))

    rows = docs.select(part.alias("part"), packed(failed).alias("failed"), packed(labels).alias("labels"))
    counts = rows.mapInPandas(count, "part string, counts array<long>")
    return counts.groupBy("part").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(32 * (1 + n_labels))]).alias("survivors"))


def filter_steps(survivors: DataFrame, filters: str, labels: Mapping[str, int]) -> DataFrame:
    """Per part, order of the ``filters`` (one letter each) and step: what the step keeps and removes.

    ``labels`` names a column for each label and says where it stands among those of ``subset_survivors``.
    """
    places = [[filters.index(letter) for letter in order] for order in permutations(filters)]
    bits = 1 << np.array(places)
    after, own = np.cumsum(bits, axis=1).ravel(), bits.ravel()
    before, every = after - own, (1 << len(filters)) - 1
    steps = pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(order) for order in permutations(filters)], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(places)),
        }
    )

    def work_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, counts in zip(frame["part"], frame["survivors"]):
                left, *labelled = np.asarray(counts, dtype=np.int64).reshape(-1, 32)
                removed = left[before] - left[after]
                out = steps.assign(part=part, kept=left[after], removed=removed)
                out["redundant"] = left[0] - left[own] - removed
                out["unique_fails"] = left[every - own] - left[every]
                for name, i in labels.items():
                    out[name] = labelled[i][before] - labelled[i][after]
                out["shapley"] = out["removed"].groupby(own).transform("sum")
                yield out[columns]

    figures = ["kept", "removed", "redundant", "unique_fails", *labels, "shapley"]
    columns = ["part", "filter_order", "step", *figures]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in figures)
    return survivors.mapInPandas(work_out, schema)


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters over ``docs``: the four of ``failed_text_filters`` and earlier copies.

    ``docs`` needs doc_id, text and lang, which names the part; ``labels`` needs doc_id, quality and
    toxic. Only small rows are shuffled: texts are compared by their SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = written(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("text_hash"),
            _failed_text_filters(text.cast("binary")).alias("failed"),
        ),
        "filter-audit",
    )
    firsts = scanned.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad")
    )
    rows = scanned.join(firsts, ["doc_id", "text_hash"], "left").join(marks, "doc_id", "left")
    failed = [F.col("failed").bitwiseAND(1 << i) != 0 for i in range(4)]
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    flags = [F.coalesce(c, F.lit(False)) for c in ("good", "bad")]
    survivors = subset_survivors(rows, F.col("part"), [*failed, copy], flags)
    return filter_steps(survivors, "ABCDE", {"good_lost": 0, "toxic_lost": 1})


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each filter keeps, removes and costs in labelled documents, per language and order of the filters."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_documents(docs, labels)
