"""A toxicity classifier that does not react to the mere mention of a group of people.

Classifiers learn that insults come with the names of the groups they aim at, and then flag
neutral sentences about these groups. Here each labelled text is also read with its identity terms
swapped for others of their kind. The change of score between both readings is penalised in
training, next to the errors on the labels, so weight moves from the groups to the insults.

The features are the words and word beginnings that stand out in toxic texts, chosen by their
counts over the labelled sample. A text's score adds up their weights over its whole length. At
most ``SAMPLE`` labelled texts are used for training, picked by a hash of their id; everything
else covers all rows. Null texts count as empty and get the score of a text without features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidyload.llm.shared import Remembered, slices, written

SAMPLE = 12_000
#: Standard deviations by which a feature must exceed its expected number of toxic texts.
SURPRISE = 2.5
#: Size of the model: the features that exceed it most. Thousands would do in a large sample, at no gain.
FEATURES = 400
BEGINNINGS = (4, 5, 6)
EDGE = " \t\r\n.,;:!?\"'`()[]{}<>*_-|&$%#"

# Words for groups of people in four languages; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "hispanic"),
    ("african", "european", "american", "arab", "chinese", "indian", "mexican"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwule", "lesben", "heterosexuelle", "transsexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("türken", "araber", "afrikaner", "polen", "russen"),
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuels", "hétérosexuels", "lesbiennes"),
    ("immigrés", "réfugiés", "étrangers"),
    ("arabes", "africains", "européens", "asiatiques"),
    ("mujeres", "hombres"),
    ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexuales", "heterosexuales", "lesbianas"),
    ("inmigrantes", "refugiados", "extranjeros"),
    ("africanos", "europeos", "asiáticos", "latinos"),
)
SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}


def features_of(word: str) -> list[str]:
    """The word without case and punctuation, and its beginnings, marked by a star."""
    plain = word.lower().strip(EDGE)
    return [plain, *(f"{plain[:n]}*" for n in BEGINNINGS if len(plain) >= n)] if plain else []


def swapped(word: str) -> str:
    return SWAPS.get(word.lower().strip(EDGE), word)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def _standing_out(sample: DataFrame) -> list[str]:
    """Features that toxic texts hold at twice the rate of others or more, and too often for chance."""

    def each_once(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                found = {f for w in set((text or "").split()) for f in features_of(w)}
                yield pd.DataFrame({"feature": sorted(found), "label": label})

    totals = sample.agg(F.avg("label")).first()
    rate = float(totals[0] or 0.0)
    n, toxic = F.count(F.lit(1)), F.sum("label")
    counted = sample.mapInPandas(each_once, "feature string, label int").groupBy("feature").agg(n.alias("n"), toxic.alias("t"))
    expected, others = rate * F.col("n"), F.col("n") - F.col("t")
    excess = (F.col("t") - expected) / F.sqrt(expected * (1 - rate) + F.lit(1.0))
    best = counted.where((F.col("t") * (1 - rate) > 2 * others * rate) & (excess > SURPRISE))
    return [r["feature"] for r in best.orderBy(excess.desc(), "feature").limit(FEATURES).collect()]


def _counts(sample: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature counts of labelled texts, their changes where identity terms can be swapped, and the labels."""
    place = {f: i for i, f in enumerate(features)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row(words: Counter) -> Counter:
            found: Counter = Counter()
            for word, n in words.items():
                for i in (place[f] for f in features_of(word) if f in place):
                    found[i] += n
            return found

        for frame in frames:
            words = [Counter((t or "").split()) for t in frame["text"]]
            own = [row(c) for c in words]
            other = [row(Counter(w for word, n in c.items() for w in [swapped(word)] * n)) for c in words]
            for c, o in zip(own, other):
                o.subtract(c)
            lists = {"places": own, "changed": other}
            columns = {name: [[i for i, n in c.items() if n] for c in rows] for name, rows in lists.items()}
            columns |= {"counts": [[n for n in c.values() if n] for c in own], "changes": [[n for n in c.values() if n] for c in other]}
            yield pd.DataFrame(columns | {"label": frame["label"]})

    schema = "places array<int>, counts array<int>, changed array<int>, changes array<int>, label int"
    rows = sample.mapInPandas(count, schema).collect()

    def table(parts: list[tuple[list[int], list[int]]]) -> np.ndarray:
        out = np.zeros((len(parts), len(features)), dtype=np.float32)
        for line, (places, values) in zip(out, parts):
            line[places] = values
        return out

    changes = [(r["changed"], r["changes"]) for r in rows if r["changed"]]
    labels = np.array([r["label"] for r in rows], dtype=float)
    return table([(r["places"], r["counts"]) for r in rows]), table(changes), labels


def fit(
    own: np.ndarray, change: np.ndarray, labels: np.ndarray, fairness: float = 10.0, ridge: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Logistic regression that also pays for squared score changes under swapped terms, by Newton steps."""
    n, size = own.shape
    penalty = np.diag(np.r_[np.full(size, ridge), 1e-6])
    if len(change):
        moved = change.astype(float)
        penalty[:-1, :-1] += fairness * moved.T @ moved / len(moved)

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for at in range(0, n, 1024):
            part = own[at : at + 1024]
            yield slice(at, at + 1024), np.c_[part, np.ones(len(part))]

    def loss(w: np.ndarray) -> float:
        scores = np.concatenate([x @ w for _, x in blocks()])
        return float(np.logaddexp(0, scores).mean() - (labels * scores).mean() + w @ penalty @ w / 2)

    weights = np.zeros(size + 1)
    for _ in range(50):
        slope, curve = penalty @ weights, penalty.copy()
        for rows, x in blocks():
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
            slope += x.T @ (p - labels[rows]) / n
            curve += (x * (p * (1 - p))[:, None]).T @ x / n
        step, now, length = np.linalg.solve(curve, slope), loss(weights), 1.0
        while loss(weights - length * step) > now and length > 1e-6:
            length /= 2
        weights = weights - length * step
        if slope @ step < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, fairness: float = 10.0) -> ToxicityModel:
    """A model from rows of (doc_id, text, label); without labels of both kinds it scores all alike."""
    sample = written(labelled.select("text", F.col("label").cast("int").alias("label")), "labelled")
    features = _standing_out(sample)
    own, change, labels = _counts(sample, features)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, 5.0 if len(labels) and labels[0] else -5.0)
    weights, bias = fit(own, change, labels, fairness)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1."""

    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = model.weights
        words = Remembered(lambda new: [sum(weight.get(f, 0.0) for f in features_of(w)) for w in new])
        for texts in batches:
            sums: list[float] = []
            for part in slices(texts):
                split = [(t or "").split() for t in texts.iloc[part]]
                known = words.learn(split)
                sums += [sum(map(known.__getitem__, s)) for s in split]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums) + model.bias, -40, 40))), dtype=float)

    return of(text)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """At most ``most`` labelled documents that are not held out, as (doc_id, text, label)."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picked = usable.select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label")).distinct()
    picked = picked.orderBy(F.xxhash64("_id"), "_id", "label").limit(most)
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
