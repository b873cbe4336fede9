"""Quality rules, URL filter, near duplicates and decontamination against plain versions of the same rules."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidyload.llm import decontamination, quality, simhash, url_filter

DOC = "doc_id long, text string, lang string, source string, _m string, _fp long"


def words(rng, n, letters="abcdefghij"):
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))][0]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose, with copies, junk, nulls and columns named like working columns."""
    rng = random.Random(1)
    rows = [(i, words(rng, 80 + i % 40), "en", "a" if i % 3 else None, "x", i) for i in range(240)]
    rows += [(240 + i, " ".join(w + "$$$" for w in words(rng, 90).split()), "en", "a", "x", 1) for i in range(6)]
    rows += [(None, None, None, None, None, None), (300, "", "en", "a", "x", 1), (301, "a b a b a b", "en", "a", "x", 1)]
    rows += [rows[0], rows[0], (500, rows[0][1] + " end", "en", "a", "x", 2), (501, " \n\t", "en", "a", "x", 2)]
    return spark.createDataFrame(rows, DOC)


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(found, found[1:], found[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_measures_equal_a_plain_count(spark, docs):
    extra = [(1, "é à é à é à\né à é à é à\nb", "", "", "", 0), (2, "a a a a", "", "", "", 0), (3, "x y z | <#", "", "", "", 0)]
    both = docs.union(spark.createDataFrame(extra, DOC)).drop("_m")
    for row in quality.measure_texts(both).collect():
        assert tuple(row["_m"])[:5] == plain_counts(row["text"])


def test_symbol_junk_is_rejected_and_prose_kept(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert not set(ids) & {*range(240, 246), 300, 301, None}
    assert set(range(240)) <= set(ids) and ids.count(0) == 3


def test_a_source_sets_its_own_limits(spark):
    rng = random.Random(2)
    code = [(i, " ".join(w + "&" for w in words(rng, 90).split()), "en", "code", "", 0) for i in range(150)]
    prose = [(1000 + i, words(rng, 90), "en", "prose", "", 0) for i in range(150)]
    odd = [(2000, code[0][1], "en", "prose", "", 0)]
    ids = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(code + prose + odd, DOC)).collect()}
    assert ids == {*range(150), *range(1000, 1150)}


def test_empty_table_stays_empty(spark):
    none = spark.createDataFrame([], DOC)
    assert quality.keep_good(none).count() == 0
    assert simhash.keep_one_of_each(none).count() == 0


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(-(2**63), 2**63 - 1, 3000, dtype=np.int64)
    other = one.copy()
    for _ in range(3):
        other ^= np.int64(1) << rng.integers(0, 64, len(one))
    assert all(np.intersect1d(a, b).size for a, b in zip(simhash.search_keys(one), simhash.search_keys(other)))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fps = []
    for centre in centres:
        at = centre
        for _ in range(12):  # chains whose ends are far apart
            for _ in range(rng.randint(0, 4)):
                at ^= 1 << rng.randrange(64)
            fps.append(at - (1 << 64) if at >> 63 else at)
    rows = list(enumerate(fps)) + [(1000, 0), (1001, 0), (None, 7)]
    group = {i: i for i in range(len(rows))}
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if ((a ^ rows[j][1]) & (2**64 - 1)).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = {}
    for i, (doc, _) in enumerate(rows):
        expected.setdefault(group[i], []).append(doc)
    first = {rows[i][1]: min((d for d in expected[g] if d is not None), default=None) for i, g in group.items()}
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, _fp long")).collect()
    assert {r["fp_"]: r["head"]["doc_id"] for r in found} == first


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 500 not in ids
    assert len({300, 501, None} & set(ids)) == 1  # all three have no word


def test_benchmark_passages_are_found_through_changed_words(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 20 + i)) for i in range(12)] + [(50, None), (51, "too short"), (52, ""), (3, "x"), (53, None)]
    items.append((99, items[0][1]))
    changed = items[4][1].split()
    changed[3] = changed[11] = changed[17] = "other"
    rows = [
        (1, f"{words(rng, 40)} {items[0][1].upper()}. {words(rng, 9)}"),
        (2, f"{words(rng, 5)} {' '.join(changed)}"),
        (3, words(rng, 3000)),
        (4, None),
        (5, ""),
        (6, f"{' '.join(items[7][1].split()[:8])} {words(rng, 30)}"),
        (None, items[5][1]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 0), (2, 4), (None, 5)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, bench).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(1, 15))
def test_short_benchmark_items_are_found_with_any_words_replaced(length):
    rng = random.Random(length)
    items = [" ".join(f"w{length}x{i}" for i in range(length)), words(rng, 30), "", "one more"]
    index = decontamination.SeedIndex(items)
    for replaced in range(length // 5 + 2):
        for places in itertools.combinations(range(length), replaced):
            copy = ["other" if i in places else w for i, w in enumerate(items[0].split())]
            found = index.leaks([words(rng, 7), f"{words(rng, 6)} {' '.join(copy)}, {words(rng, 6)}", " ".join(copy)])
            leak = replaced <= length // 5
            assert found == ([(1, 0, 6, length - replaced), (2, 0, 0, length - replaced)] if leak else []), places


def test_short_benchmark_items_in_a_table(spark):
    texts = ["Who wrote Faust?", "When did the long war end?", "the long war", None]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(1, "Quiz: who wrote Faust? Who wrote faust?"), (2, "when did the last war end"), (3, "who wrote it"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 0, 1, 3), (2, 1, 0, 5)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, bench).collect()} == {3, 4}
    answer = spark.createDataFrame([(1, "it"), (2, "the last")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, answer).collect()} == {2, 3}
    assert decontamination.drop_leaks(docs, answer).count() == 4


def test_urls(spark):
    cases = {
        "http://A.Example.org/en/12?q": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
        "https://x.com": ("x.com", "", None, "allow"),
        "https://my-casino.net/": ("my-casino.net", "/", None, "block"),
        "https://casinos.net/free/": ("casinos.net", "/free/", None, "allow"),
        "https://free.net/free/": ("free.net", "/free/", None, "allow"),
        "https://free.net/cheap-things#top": ("free.net", "/cheap-things", None, "block"),
        "no address, casino": ("", "", None, "block"),
        "see https://porn.example.net/": ("porn.example.net", "/", None, "block"),
        "https://sussex.ac.uk/x/track": ("sussex.ac.uk", "/x/track", None, "allow"),
        "https://a.fr/rencontres/gratuites-gratuit": ("a.fr", "/rencontres/gratuites-gratuit", None, "block"),
        "https://a.net/search?q=porn": ("a.net", "/search", None, "block"),
        "https://a.net/search?q=free%20porn#top": ("a.net", "/search", None, "block"),
        "https://a.net/search?q=cheap+pills": ("a.net", "/search", None, "block"),
        "https://a.net/news?track=1&x=20": ("a.net", "/news", None, "allow"),
        "www.Casino.net/best offers": ("", "", None, "block"),
        "/search?q=porn": ("", "", None, "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in cases], "url string, _host string")
    for r in url_filter.judge_urls(pages).collect():
        assert (r["_host"], r["_path"], r["_rule"], r["_verdict"]) == cases[r["url"]]


def test_terms_equal_a_search_for_each_term(spark):
    """Random addresses, judged term by term with regular expressions."""
    rng, strict, soft = random.Random(8), url_filter.terms_of(url_filter.STRICT), url_filter.terms_of(url_filter.SOFT)
    parts = [*rng.sample(strict, 4), *rng.sample(soft, 12), "a", "7", "é", "%20", "=", "-", "-", "/", "/", ".", "?", "&", "_"]
    urls = ["https://" + "".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(600)]
    stands = lambda term, text, after: re.search(rf"(?<![^\W_]){term}(?![^\W_{after}])", text)
    for row in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=()).collect():
        text = row["url"].replace("%20", " ")
        found = sum(bool(re.search(rf"(?<![^\W_]){t}(?!=)(?![^\W_])", text)) for t in soft)
        unwanted = found >= 2 or any(stands(t, text, "") for t in strict)
        assert row["_verdict"] == ("block" if unwanted else "allow"), row["url"]


def test_one_more_text_moves_the_limits_a_little(spark):
    """A source of its own kind, with 99 and with 100 texts."""
    rng = random.Random(3)
    rows = [(i, words(rng, 90), "en", "prose", "", 0) for i in range(300)]
    rows += [(1000 + i, " ".join(w + "&" * (j % 3) for j, w in enumerate(words(rng, 90).split())), "en", "code", "", 0) for i in range(100)]
    found = []
    for n in (399, 400):
        measured = quality.measure_texts(spark.createDataFrame(rows[:n], DOC).drop("_m"))
        found.append(quality.group_limits(measured).where("_source = 'code'").first()["_high_symbols_per_word"])
    assert abs(found[0] - found[1]) < 0.02 * found[0]
