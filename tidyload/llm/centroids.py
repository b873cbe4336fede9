"""Centroid clustering in whole numbers, on vectors kept as bit planes.

Components are whole numbers in two's complement. Bit i of all 64 components of a vector makes one
64-bit word, its i-th plane. The dot product of a vector and a centroid is the sum over pairs of
their planes of 2^(i+j) times the number of bits set in both, with a minus sign for the sign planes.
So distances, sums and centroids are exact and do not depend on how rows are spread over tasks.

Vectors that do not have exactly 64 components, or hold a null, NaN or infinity, are left out.
Components beyond 2^27 either way count as 2^27. Each round moves one row of sums per task and
cluster. An empty table gives no rows, and with fewer vectors than clusters each starts a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.shared import written

WIDTH = 64
LARGEST = 1 << 27


def pack(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as rows of bit planes, lowest bit first; the last plane holds the signs."""
    bits = (numbers[:, None, :] >> np.arange(planes)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes)
    weights[-1] *= -1
    return weights


def unpack(packed: np.ndarray) -> np.ndarray:
    """The whole numbers of packed rows."""
    bits = np.unpackbits(packed.astype("<u8")[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_weights(packed.shape[1]), dtype=np.int64)


def dot_products(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors with packed centres, by counting bits set in both."""
    planes = vectors.shape[1]
    total = np.zeros((len(vectors), len(centres)), dtype=np.int64)
    for power in range(2 * planes - 1):
        counts = np.zeros(total.shape, dtype=np.int16)  # at most 64 a pair of planes
        for i in range(max(0, power - planes + 1), min(power, planes - 1) + 1):
            j = power - i
            both = np.bitwise_count(vectors[:, i, None] & centres[None, :, j])
            if (i == planes - 1) != (j == planes - 1):
                counts -= both
            else:
                counts += both
        total += counts.astype(np.int64) << power
    return total


def nearest(vectors: np.ndarray, centres: np.ndarray, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centre of each packed vector, the smaller one in a tie, and the squared distance."""
    packed, sizes = pack(centres, vectors.shape[1]), (centres * centres).sum(axis=1)
    clusters, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(vectors), block):
        part = vectors[at : at + block]
        own = (unpack(part) ** 2).sum(axis=1)
        squared = own[:, None] + sizes[None, :] - 2 * dot_products(part, packed)
        clusters.append(squared.argmin(axis=1))
        distances.append(squared.min(axis=1))
    return np.concatenate(clusters), np.concatenate(distances)


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("planes")
    return column.flatten().to_numpy().view(np.uint64).reshape(len(column), -1)


def packed_vectors(vectors: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and ``planes`` of each usable vector, with components floor(scale * x)."""
    x = F.col(vector).cast("array<double>")
    usable = (F.size(x) == WIDTH) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.least(F.greatest(F.floor(v * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    rows = vectors.where(usable).select(F.col(vec_id).alias("vec_id"), whole.alias("numbers"))
    highest, lowest = rows.agg(F.max(F.array_max("numbers")), F.min(F.array_min("numbers"))).first()
    planes = max(highest or 0, -1 - (lowest or 0), 1).bit_length() + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy().reshape(-1, WIDTH)
            words = pa.array(pack(numbers, planes).astype(np.uint64).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(numbers) + 1, dtype=np.int32) * planes, words)
            yield batch.drop_columns(["numbers"]).append_column("planes", lists)

    schema = rows.select("vec_id", F.array(F.lit(0).cast("long")).alias("planes")).schema
    return written(rows.mapInArrow(work, schema), "bit-planes")


def first_centres(packed: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 under ``seed``."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = packed.orderBy(key, "planes").limit(clusters).select("planes").collect()
    return unpack(np.array([r["planes"] for r in rows], dtype=np.int64).view(np.uint64)) if rows else np.empty((0, WIDTH), np.int64)


def moved_centres(packed: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centre as the floor of its vectors' mean; centres without a vector stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), WIDTH), dtype=np.int64)
        sizes = np.zeros(len(centres), dtype=np.int64)
        for batch in batches:
            vectors = _planes(batch)
            clusters, _ = nearest(vectors, centres)
            sizes += np.bincount(clusters, minlength=len(centres))
            for at in range(0, len(vectors), 4096):
                numbers, own = unpack(vectors[at : at + 4096]), clusters[at : at + 4096]
                for c in np.unique(own):
                    sums[c] += numbers[own == c].sum(axis=0)
        used = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(used), pa.array(sizes[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["c", "n", "sums"])

    parts = packed.select("planes").mapInArrow(add_up, "c long, n long, sums array<long>")
    totals = parts.groupBy("c").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
    centres = centres.copy()
    for row in totals.collect():  # one row for each cluster
        centres[row["c"]] = np.array(row["sums"]) // row["n"]
    return centres


def assigned(packed: DataFrame, centres: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every packed vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = nearest(_planes(batch), centres)
            found = batch.drop_columns(["planes"]).append_column("cluster", pa.array(clusters.astype(np.int32)))
            yield found.append_column("distance", pa.array(distances))

    schema = packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return packed.mapInArrow(assign, schema)


def cluster_vectors(packed: DataFrame, clusters: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """The written clusters of all packed vectors after ``rounds`` moves of the centres, and the final centres."""
    centres = first_centres(packed, clusters, seed)
    for _ in range(rounds if len(centres) else 0):
        centres = moved_centres(packed, centres)
    return written(assigned(packed, centres), "clusters"), centres


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings in 40 clusters, with distances, their sums and a checksum of each centroid."""
    packed = packed_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), scale=256)
    found, centres = cluster_vectors(packed, clusters=40, rounds=5, seed=2)
    spreads = {r["cluster"]: r["spread"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    rows = [(c, spreads[c], sum(spreads.values()), names[c]) for c in spreads]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of the 40 clusters.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
