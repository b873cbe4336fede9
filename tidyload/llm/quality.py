"""Quality rules whose limits follow each language and source instead of fixed cut-offs.

A first pass measures every text and summarises the measures in one quantile sketch per
(language, source). Sketches merge, so partial sketches leave each task and a source that holds
most of the corpus costs no more to shuffle than a small one. The quartiles give each group an
outlier fence per measure; a second pass joins the fences to the documents and judges them.
Everything is expressed in Spark's own functions.

Null texts count as empty. Null languages and sources are groups of their own. Each row is
judged by itself, so repeated rows and ids get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.shared import numbered, written

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Measure:
    """A ratio to watch; its quartile spread counts as ``least_spread`` at least."""

    name: str
    least_spread: float
    two_sided: bool = False


MEASURES = (
    Measure("mean_word_chars", 0.25, two_sided=True),
    Measure("symbols_per_word", 0.05),
    Measure("repeated_share", 0.10),
    Measure("capital_share", 0.05),
)


def _covered_words(window_starts: Column) -> Column:
    """Words inside 3-word windows that start at the given ascending positions."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        window_starts,
        start,
        lambda acc, p: F.struct(
            (acc["covered"] + p + 3 - F.greatest(p, acc["end"])).alias("covered"), (p + 3).alias("end")
        ),
        lambda acc: acc["covered"],
    )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_m`` of counts and ratios of the whole text.

    A window's words are compared by one 64-bit hash. Windows are only sorted in texts that
    repeat one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns(
        {
            "_words": F.filter(F.split(body, SPACE), lambda w: w != ""),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHAR)),
            "_symbols": F.length(F.regexp_replace(body, NOT_SYMBOL, "")),
            "_capitals": F.length(F.regexp_replace(body, r"\P{Lu}+", "")),
        }
    )
    n = F.size("_words")
    words = F.col("_words")
    windows = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
            ),
        ),
    )
    hashed = split.select(
        *docs.columns,
        F.col("_symbols"),
        F.col("_capitals"),
        n.cast("long").alias("_n"),
        F.length(F.array_join("_words", "")).cast("long").alias("_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
        windows.alias("_windows"),
    )
    repeats = F.size(F.array_distinct(F.col("_windows.h"))) < F.size("_windows")
    ordered = hashed.withColumn("_windows", F.when(repeats, F.sort_array("_windows")))
    seen = F.col("_windows")
    again = F.filter(
        seen,
        lambda w, k: F.coalesce(F.get(seen, k - 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get(seen, k + 1)["h"] == w["h"], F.lit(False)),
    )
    repeated = F.coalesce(_covered_words(F.sort_array(F.transform(again, lambda w: w["i"]))), F.lit(0))
    counted = ordered.withColumn("_repeated", repeated.cast("long"))
    per_word = F.greatest(F.col("_n"), F.lit(1))
    measures = F.struct(
        F.col("_n").alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        (F.col("_chars") / per_word).alias("mean_word_chars"),
        (F.col("_symbols") / per_word).alias("symbols_per_word"),
        (F.col("_repeated") / per_word).alias("repeated_share"),
        (F.col("_capitals") / F.greatest(F.col("_chars"), F.lit(1))).alias("capital_share"),
    )
    # As a generated column the measures are computed once per row. A filter on a projected column
    # would be pushed below the projections, with the whole text analysis copied into each lambda.
    return counted.select(*docs.columns, F.explode(F.array(measures)).alias("_m"))


def base_failed(min_words: int = 50, most_repeated_percent: int = 50) -> Column:
    """Texts too short or too repetitive to be judged against their group at all."""
    m = F.col("_m")
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > most_repeated_percent * m["n_words"])


def group_limits(
    measured: DataFrame, lang: str = "lang", source: str = "source", fence: float = 3.0, half_rows: int = 25
) -> DataFrame:
    """One row per (language, source): the lowest and highest accepted value of each measure.

    The limits lie ``fence`` quartile spreads outside the quartiles. These are a mean of the group's own
    and those of its language, from the merged sketches. The group's weigh more the more judged texts it
    has, half at ``half_rows``, so one more text never moves the limits by a jump.
    """
    sketches = written(
        measured.where(~base_failed())
        .groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.kll_sketch_agg_double(F.col("_m")[m.name]).alias(m.name) for m in MEASURES],
        ),
        "quality-sketches",
    )
    by_lang = sketches.groupBy(F.col("_lang").alias("_l")).agg(
        *[F.kll_merge_agg_double(m.name).alias(f"{m.name}_lang") for m in MEASURES]
    )
    own = F.col("_rows") / (F.col("_rows") + half_rows)
    limits = []
    for m in MEASURES:
        low, high = (
            own * F.kll_sketch_get_quantile_double(m.name, F.lit(q))
            + (1 - own) * F.kll_sketch_get_quantile_double(f"{m.name}_lang", F.lit(q))
            for q in (0.25, 0.75)
        )
        reach = fence * F.greatest(high - low, F.lit(m.least_spread))
        limits.append((high + reach).alias(f"_high_{m.name}"))
        if m.two_sided:
            limits.append((low - reach).alias(f"_low_{m.name}"))
    joined = sketches.join(by_lang, F.col("_lang").eqNullSafe(F.col("_l")))
    return written(joined.select("_lang", "_source", *limits), "quality-limits")


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``_base_failed`` and ``_kept``, by the limits of each row's group."""
    within = F.lit(True)
    for m in MEASURES:
        value = F.col("_m")[m.name]
        within &= value <= F.col(f"_high_{m.name}")
        if m.two_sided:
            within &= value >= F.col(f"_low_{m.name}")
    match = measured[lang].eqNullSafe(limits["_lang"]) & measured[source].eqNullSafe(limits["_source"])
    failed = base_failed()
    return measured.join(limits, match, "left").select(
        *[measured[c] for c in measured.columns],
        failed.alias("_base_failed"),
        (~failed & F.coalesce(within, F.lit(True))).alias("_kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    rows, at = numbered(docs)
    measured = measure_texts(rows, at[text])
    judged = judge(measured, group_limits(measured, at[lang], at[source]), at[lang], at[source])
    return judged.where("_kept").select(*rows.columns).toDF(*docs.columns)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rule, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    measured = measure_texts(docs).drop("text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(measured, group_limits(measured)).select(
        "doc_id",
        *[F.col("_m")[c].alias(c) for c in counts],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )
