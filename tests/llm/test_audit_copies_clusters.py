"""Filter audit, exact duplicates and clusters against plain versions, on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyload.llm import centroids, exact_dedup, filter_audit

DOC = "doc_id long, text string, lang string, part string, failed string, recipe string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmn", k=rng.randint(2, 7))) for _ in range(n))


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    loud = 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    return [len(words) < 200, 100 * len(set(words)) < 50 * len(words), loud, bool(re.search(r"[#$%&*|]", text))]


def plain_audit(rows, labels):
    """Applies every order of the filters to every document, one by one."""
    docs = [(i, t or "", lang or "") for i, t, lang, *_ in rows]
    least = defaultdict(list)
    for i, t, _ in docs:
        if i is not None:
            least[t].append(i)
    failed = [[*fails(t), i is not None and min(least[t]) < i] for i, t, _ in docs]
    out = {}
    for part in {d[2] for d in docs}:
        total = defaultdict(int)
        for order in itertools.permutations(range(5)):
            left = [n for n, d in enumerate(docs) if d[2] == part]
            everything = list(left)
            name = "".join("ABCDE"[f] for f in order)
            for step, f in enumerate(order, 1):
                gone = [n for n in left if failed[n][f]]
                left = [n for n in left if not failed[n][f]]
                own = [n for n in everything if failed[n][f]]
                good, toxic = (sum(labels.get(docs[n][0], (0, 0))[k] == 1 for n in gone) for k in (0, 1))
                alone = sum(sum(failed[n]) == 1 for n in own)
                out[part, name, step] = [len(left), len(gone), len(own) - len(gone), alone, good, toxic]
                total[f] += len(gone)
        for (p, name, step), row in out.items():
            if p == part:
                row.append(total["ABCDE".index(name[step - 1])])
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([20, 210, 260])) for _ in range(40)]
    texts = [t.upper() if i % 5 == 0 else t + " #é" if i % 7 == 0 else t for i, t in enumerate(texts)]
    texts += ["a b " * 150, "", " \n", None, "A" * 20000, "x\x1cy\x85z w", prose(rng, 30000)] + rng.choices(texts, k=40)
    out = [(i, t, rng.choice(["en", "de", None, ""]), "x", "y", "z") for i, t in enumerate(texts)]
    return out + [(None, texts[0], "en", None, None, None), (None, None, None, None, None, None), out[3], out[3]]


def test_the_audit_equals_filtering_in_every_order(spark, rows):
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 80, 2)}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(spark.createDataFrame(rows, DOC), table)
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == plain_audit(rows, labels)


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], DOC)
    assert filter_audit.audit_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 100, 1001])
def test_bits_are_counted_by_position(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


# The second gives different chunks one identifier until the second seed.
@pytest.mark.parametrize(
    "digest", [exact_dedup.xxh128, lambda chunk, seed: exact_dedup.xxh128(chunk, seed) if seed else bytes(chunk[:1])]
)
def test_copies_are_those_with_equal_texts(spark, rows, digest):
    found = exact_dedup.exact_copies(spark.createDataFrame(rows, DOC), digest=digest).collect()
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(-1 if i is None else i)
    hashes = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    for r in found:
        ids = hashes[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max(ids), len(ids)) and (not r["kept"] or r["doc_id"] == max(ids))


def test_one_row_of_each_text_is_left(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted({r[1] or "" for r in rows})
    assert exact_dedup.drop_copies(docs.where("false")).count() == 0


def test_an_insertion_changes_only_the_chunks_around_it():
    text = prose(random.Random(1), 40000).encode()
    cut = lambda t: {t[a:b] for a, b in itertools.pairwise([0, *exact_dedup.chunk_ends(exact_dedup.borders(np.frombuffer(t, np.uint8)), 0, len(t))])}
    old, new = cut(text), cut(text[:100000] + b"inserted" + text[100000:])
    assert len(old) > 50 and len(new - old) <= 3
    assert max(map(len, cut(b"a" * 100000))) <= exact_dedup.MOST


def plain_clusters(vectors, k, rounds):
    """vec_id and 64 whole numbers each, in plain Python."""
    name = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    centres = [v for _, v in sorted(vectors, key=lambda r: name(r[0]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    pick = lambda v: min((far(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in vectors:
            own[pick(v)[1]].append(v)
        centres = [[sum(x) // len(own[n]) for x in zip(*own[n])] if own[n] else c for n, c in enumerate(centres)]
    return {i: pick(v)[::-1] for i, v in vectors}, centres


@pytest.mark.parametrize("n, size", [(300, 0.4), (3, 1000.0), (0, 1.0)])
def test_clusters_equal_plain_arithmetic(spark, n, size):
    rng = np.random.default_rng(n)
    rows = [(i, (rng.normal(size=64) * size).astype(np.float32).tolist()) for i in range(n)]
    odd = [(1000, None), (1001, [1.0] * 63), (1002, [1.0] * 65), (1003, [None] + [1.0] * 63), (1004, [float("nan")] * 64), (1005, [float("-inf")] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("planes", F.lit("x"))
    packed = centroids.packed_vectors(table, scale=256)
    found, centres = centroids.cluster_vectors(packed, clusters=8, rounds=3, seed=2)
    expected, expected_centres = plain_clusters([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 8, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centres.tolist() == expected_centres


def test_bit_planes_hold_the_largest_numbers():
    numbers = np.random.default_rng(0).integers(-centroids.LARGEST, centroids.LARGEST + 1, (20, 64))
    numbers[0], numbers[1] = -centroids.LARGEST, centroids.LARGEST
    packed = centroids.pack(numbers, 29)
    assert (centroids.unpack(packed) == numbers).all()
    assert (centroids.dot_products(packed, packed) == numbers @ numbers.T).all()
