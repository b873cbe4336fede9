"""Allow and block web addresses by site rules, then by a weighted vocabulary.

A rule names a host, with all its subdomains, and the start of a path; the longest fitting rule
decides. Addresses without a rule are searched for the terms of two lists in one pass of an
Aho-Corasick automaton. A term counts where no letter or digit touches it. One strict term
blocks an address, and so do several different soft terms. Terms are sought in the whole address,
with percent signs decoded; a soft term that only names a parameter, as in ``?track=1``, does not count.

Null addresses and those without ``://`` have an empty host and path, so no rule fits them; their
terms count like all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Terms that mark a page as unwanted by themselves, by language; several languages share the first line.
STRICT = {
    "all": "casino hentai phishing porn porno sex spam viagra warez xxx",
    "en": "escort escorts hardcore milf nude nudes pornography webcamsex",
    "de": "erotik fick ficken nutten pornos sexkontakte",
    "fr": "escorte libertinage pornographie salope sexe",
    "es": "follar pornografia prostitutas putas sexo",
}
# Terms that only count together, as each also stands in harmless addresses.
SOFT = {
    "all": "bonus keygen poker torrent torrents",
    "en": "ads adult bet bets betting cheap crack cracked dating free gambling jackpot loan loans lottery pharmacy pills "
    "replica serials slots tracker tracking win winner",
    "de": "apotheke billig gewinn gewinnspiel gratis kostenlos kredit kredite lotto rezeptfrei sofortkredit wetten",
    "fr": "credit gagner gratuit gratuite loterie paris pharmacie pilules rencontre rencontres",
    "es": "apuestas barato citas farmacia ganar gratis loteria pastillas prestamo prestamos",
}

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct of verdict and rule; null if none fits."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(*found, none)


def terms_of(lists: Mapping[str, str], languages: Sequence[str] | None = None) -> tuple[str, ...]:
    """The terms of the given languages, or of all, and those that languages share."""
    chosen = lists if languages is None else ["all", *languages]
    return tuple(sorted({term for language in chosen for term in lists[language].split()}))


def vocabulary_verdict(
    address: Column,
    strict: tuple[str, ...] = terms_of(STRICT),
    soft: tuple[str, ...] = terms_of(SOFT),
    soft_needed: int = 2,
) -> Column:
    """``block`` for one strict term or ``soft_needed`` different soft terms, else ``allow``."""

    @pandas_udf("string")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for weight, words in ((1, soft), (soft_needed, strict)):
            for word in words:
                terms.add_word(word, (word, weight))
        terms.make_automaton()

        def blocked(address: str | None) -> bool:
            text, hits = unquote(address or "").lower(), {}
            for end, (word, weight) in terms.iter(text):
                before, after = text[end - len(word) : end - len(word) + 1], text[end + 1 : end + 2]
                names_parameter = after == "=" and weight < soft_needed
                if not (end >= len(word) and before.isalnum()) and not after.isalnum() and not names_parameter:
                    hits[word] = weight
            return sum(hits.values()) >= soft_needed

        for batch in batches:
            yield batch.map(lambda text: "block" if blocked(text) else "allow")

    return verdict(address)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``_host``, ``_path``, the ``_rule`` that decided (or null) and ``_verdict``.

    Columns that already have one of these names are replaced.
    """
    pages = pages.drop("_host", "_path", "_rule", "_verdict", "_fit", "_by_terms")
    split = pages.withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url))})
    found = split.withColumns(
        {
            "_fit": fitting_rule(F.col("_host"), F.col("_path"), rules),
            "_by_terms": vocabulary_verdict(F.coalesce(F.col(url), F.lit(""))),
        }
    )
    return found.select(
        *pages.columns,
        "_host",
        "_path",
        F.col("_fit.rule").alias("_rule"),
        F.coalesce("_fit.verdict", "_by_terms").alias("_verdict"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"),
    )
