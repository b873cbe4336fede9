"""Raw documents to token ids: filter, de-duplicate, decontaminate, pseudonymise and encode.

Each stage reads what the stage before it wrote, so a failed run can start again from the last
finished stage and no plan spans more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.decontamination import drop_leaks
from tidyload.llm.pieces import encode_texts
from tidyload.llm.pseudonyms import pseudonymise_texts, secret_key
from tidyload.llm.quality import keep_good
from tidyload.llm.shared import written
from tidyload.llm.simhash import keep_one_of_each


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal values."""
    changed = pseudonymise_texts(docs, secret_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as piece ids."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.col("_ids").alias("ids"), F.size("_ids").alias("n_ids"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("pseudonyms", with_pseudonyms),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
