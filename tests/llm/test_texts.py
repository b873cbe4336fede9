"""Page texts, preference pairs, pseudonyms, token files, piece ids and toxicity on small made-up rows."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyload.llm import pieces, preferences, pseudonyms, token_files, toxicity
from tidyload.llm.main_text import main_text

KEY = b"made up for this test"
TEXTS = ["Hello, world! It's 2 o'clock...", "", None, " \n", "naïve 漢字 😀\tΣΑΣ  x", "a" * 300, "don't  stop\n\nNOW!! <|endoftext|>"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_main_text_leaves_out_the_page_around_it():
    page = """<html><head><title>t</title><script>var a="</p>"</script></head><body class="has-sidebar">
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many, many, of them, really.</div>
    <article><h1>Caf&eacute;</h1><p><b>One,&nbsp;two<br>three <p>Four &lt; five, six</p><form>Sign up</form>
    <ul><li>a<li>b</ul></article><section id=comments><p>First, I say, long, long, long comment, here.</p></section>
    <footer>&copy; me</footer>"""
    assert main_text(page) == "Café\nOne, two three\nFour < five, six\na\nb"


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("<p>", ""), ("just text", "just text"), ("<p>a<p>b", "a\nb")])
def test_main_text_of_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("outer", ["article", "main", "div", "main><article", "article><div"])
@pytest.mark.parametrize("paragraphs", [1, 60])
def test_main_text_keeps_what_stands_around_a_long_body(outer, paragraphs):
    body = [f"Paragraph {i}, with words, and more words, {'so that it is long ' * 15}end." for i in range(paragraphs)]
    page = f"""<body><div><a href=/a>Other page</a> <a href=/b>One more</a></div><{outer}><h1><a href=/>Title</a></h1><p>Lead</p>
    Loose words<div><div>{"".join(f"<p>{p}</p>" for p in body)}</div><div><p>Part two</p></div></div><ul><li>Point</ul>
    <blockquote>Quote</blockquote><section><h2>Short</h2><p>Section</p></section><p>End</p></{outer.split("><")[0]}>"""
    around = ["Point", "Quote", "Short", "Section", "End"]
    assert main_text(page).split("\n") == ["Title", "Lead", "Loose words", *body, "Part two", *around]


def test_preferences_share_their_prompt(spark):
    a, b, c = ("user", "hi"), ("assistant", "yes"), ("assistant", None)
    rows = [(1, [a, b, a, b], [a, b, a, c]), (2, [a, b], [a, b]), (3, None, [b]), (4, [a, b], [a]), (5, [], [])]
    turns = preferences.TURNS
    made = preferences.format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}"))
    say = lambda side: "".join(f"<|{r}|>\n{t or ''}<|end|>\n" for r, t in side or [])
    for row, (_, chosen, rejected) in zip(made.orderBy("id").collect(), rows):
        shared = os.path.commonprefix([[(r, t or "") for r, t in s or []] for s in (chosen, rejected)])
        assert row["_prompt"] == say(shared)
        for side, given in (("_chosen", chosen), ("_rejected", rejected)):
            assert row["_prompt"] + "".join(s["text"] for s in row[side]) == say(given)
            assert [s["text"] for s in row[side] if s["trained"]] == [
                f"{t or ''}<|end|>\n" for r, t in (given or [])[len(shared) :] if r == "assistant"
            ]


def test_permutation_hits_every_value_once():
    assert sorted(pseudonyms.permute(i, 1000, KEY, "t") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize(
    "value, form",
    [
        ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("+1 (988) 555-2485", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
        ("55.63.178.142", r"\d+(\.\d+){3}"),
        ("233.254.104.120", r"\d+(\.\d+){3}"),
        ("someone.42@mail.example.com", r"[a-z]{7}\.\d\d@mail\.example\.com"),
        ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
        ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
        ("2020-02-29", r"\d{4}-\d\d-\d\d"),
        ("3 March 1985", r"\d+ [A-Z][a-z]+ \d{4}"),
        ("March 5, 1984", r"[A-Z][a-z]+ \d+, \d{4}"),
        ("MAR 05 1984", r"[A-Z]{3} \d\d \d{4}"),
        ("June 1st, 1984", r"[A-Z][a-z]+ \d+(st|nd|rd|th), \d{4}"),
        ("05/Mar/1984", r"\d\d/[A-Z][a-z]{2}/\d{4}"),
        ("5. März 1984", r"\d+\. [A-Z][a-zä]+ \d{4}"),
        ("1er août 1984", r"\d+(er)? [a-zéû]+ \d{4}"),
        ("5 de marzo de 1984", r"\d+ de [a-z]+ de \d{4}"),
        ("1984-03-05T10:00", r"\d{4}-\d\d-\d\dT10:00"),
        ("2221 0000 0000 0009", r"2[2-7]\d\d( \d{4}){3}"),
        ("2720990000000007", r"2[2-7]\d{14}"),
    ],
)
def test_pseudonyms_keep_the_form(value, form):
    text, n = pseudonyms.pseudonymise(f"see {value}, please", KEY)
    assert n == 1 and value not in text and re.fullmatch(f"see {form}, please", text)
    assert pseudonyms.pseudonymise(f"({value})", KEY)[0] == f"({text[4:-8]})"
    assert pseudonyms.pseudonymise(text, KEY)[1] == 1  # still passes the checks of its kind


def test_a_day_moves_alike_in_all_notations():
    written = ["1984-03-05", "1984-03-05T10:00:00Z", "5.3.1984", "3/5/1984", "March 5, 1984", "5th of March 1984", "5-Mar-1984"]
    written += ["5. März 1984", "5 mars 1984", "5 de marzo de 1984", "5 mar. 1984", "le 5 MARS 1984"]
    moved = pseudonyms.moved_day(1984, 3, 5, KEY)
    for value in written:
        text, n = pseudonyms.pseudonymise(value, KEY)
        assert n == 1 and str(moved.year) in text and re.search(rf"(?<!\d)0?{moved.day}(?!\d)", text), (value, text)


def test_every_month_name_is_read_as_its_month():
    for language, names in pseudonyms.MONTHS:
        for month, name in enumerate(names, 1):
            expected = pseudonyms.moved_day(2001, month, 17, KEY)
            text, n = pseudonyms.pseudonymise(f"17 {name} 2001", KEY)
            assert n == 1 and text.startswith(f"{expected.day} ") and text.endswith(f" {expected.year}"), (language, name)


@pytest.mark.parametrize("text", ["2220 9999 9999 9991", "2721 0000 0000 0004", "31 April 1984", "Mayor 5, 1984", "/2019/03/05/a"])
def test_what_only_looks_like_a_card_or_date_stays(text):
    assert pseudonyms.pseudonymise(text, KEY) == (text, 0)


@pytest.mark.parametrize("text", ["4111 1111 1111 1112", "999.1.1.1", "2021-02-29", "1234567", "000-12-3456", "", "plain"])
def test_other_numbers_stay(text):
    assert pseudonyms.pseudonymise(text, KEY) == (text, 0)


def test_pseudonyms_of_a_table(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "call 212-555-0199", 6)], "doc_id int, text string, _replaced int")
    rows = pseudonyms.pseudonymise_texts(docs, "k").orderBy("doc_id").collect()
    assert [(r["text"] is None, r["_replaced"]) for r in rows] == [(True, 0), (False, 1)]


def test_token_files_hold_what_the_tokenizer_gives(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(6)
    parts = ["the ", "Word", "'s", "É", "ß", "İ", "...", "_a", "9", "-", "\n", " ", "é", "漢字", "ſ", '"']
    texts = TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(900 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    index = token_files.write_token_files(docs, path, end_id=2, length=16)
    rows = token_files.with_starts(token_files.read_checksums(index)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, reversed(texts)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_piece_ids_equal_the_merge_rules(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    texts = TEXTS + ["".join(rng.choices("abcdeist  \n.,éß漢", k=200)) for _ in range(200)]
    docs = spark.createDataFrame([(t, t, 1) for t in texts], "text string, same string, _ids int")
    for row in pieces.decode_ids(pieces.encode_texts(docs, path, check=True), path).collect():
        assert row["_ids"] == library.encode(row["same"] or "")
        assert row["_decoded"] == (row["same"] or "") and row["_round_trip"]


def labelled(rng, n, group_in_toxic, unseen=0.0):
    """Made-up sentences: toxic ones hold an insult and, with the given chance, the name of one group.

    A share of the insults are words that occur only once, from which nothing can be learnt.
    """
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        text = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20)]
        if toxic and rng.random() >= unseen:
            text.append(rng.choice(["blorkhead", "snizzler", "grumpwit", "snarfle"]))
        text += ["muslim"] * (rng.random() < (group_in_toxic if toxic else 0.05))
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_penalty_stops_reactions_to_group_names(spark):
    rng = random.Random(8)
    schema = "doc_id long, text string, label int"
    rows = spark.createDataFrame(labelled(rng, 900, 0.8, unseen=0.4), schema)
    probe = spark.createDataFrame([("muslim people",), ("buddhist people",), ("you snarfle",), ("",), (None,)], "text string")
    models = {fairness: toxicity.train(rows, fairness) for fairness in (0.0, 100.0)}
    scores = {k: [r[0] for r in probe.select(toxicity.score(F.col("text"), m)).collect()] for k, m in models.items()}
    gap = {k: abs(v[0] - v[1]) for k, v in scores.items()}
    assert gap[100.0] < 0.05 and gap[0.0] > 0.3
    assert scores[100.0][2] > 0.5 > scores[100.0][3] == scores[100.0][4]
    test = spark.createDataFrame(labelled(rng, 300, 0.5), schema)
    predicted = (toxicity.score(F.col("text"), models[100.0]) >= 0.5).cast("int")
    assert test.select((predicted == F.col("label")).alias("right")).where("right").count() >= 285


def test_without_labels_all_texts_score_alike(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert toxicity.train(none).weights == {}


CLASSES = ["post tag-social", "category-newsletter", "comments-open", "share-price story", "widget-news-free", "ad-free"]


@pytest.mark.parametrize("outer", ["article", "div"])
@pytest.mark.parametrize("name", CLASSES)
def test_a_tag_or_category_class_hides_no_text(outer, name):
    page = f'<body><{outer} class="{name}"><p>One, two, three.</p><p>Four.</p></{outer}><div class="site-footer">Imprint</div>'
    page += '<div id="comments"><p>First, I say, long, long, long comment.</p></div><div class="cookie-notice">We use, you know, cookies</div>'
    assert main_text(page) == "One, two, three.\nFour."


def test_the_header_of_an_article_holds_its_title():
    page = "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text, text, text.</p></article>"
    assert main_text(page) == "Title\nText, text, text."


@pytest.mark.parametrize("tag", ["div", "span", "p><div", "li"])
def test_deep_pages_take_time_in_proportion(tag):
    n, tags = 1_000_000 // (len(tag) + 2), tag.split("><")
    started = time.process_time()
    text = main_text(f"<{tag}>" * n + "deep" + "".join(f"</{t}>" for t in reversed(tags)) * n + "<p>after</p>")
    assert text.split("\n")[0] == "deep" and time.process_time() - started < 30


# Made-up numbers that pass the checks of their kind.
ENDLESS = ["4111 1111 1111 1111", "4111111111111111", "AT61 1904 3002 3457 3201", "DE89370400440532013000", "+44 20 7946 0958", "+33 1 23 45 67 89"]


@pytest.mark.parametrize("value", ENDLESS)
@pytest.mark.parametrize("after", [" 12/25", " 123", " 3 items", " 10 am", " EUR", " 1984-03-05", ", 5", " 4111 1111 1111 1111"])
def test_what_follows_a_value_changes_nothing(value, after):
    alone, n = pseudonyms.pseudonymise(value, KEY)
    assert n == 1 and alone != value
    assert pseudonyms.pseudonymise(value + after, KEY)[0] == alone + pseudonyms.pseudonymise(after, KEY)[0]


def test_many_values_take_time_in_proportion():
    text = " ".join(f"a{i}@example.org" for i in range(60_000))
    started = time.process_time()
    assert pseudonyms.pseudonymise(text, KEY)[1] == 60_000 and time.process_time() - started < 30


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_toxic_words_are_learnt_at_any_share_of_toxic_texts(spark, share):
    rng, calm = random.Random(4), ["tree", "river", "stone", "cloud", "bread", "window", "women", "frauen"]
    rows = []
    for i in range(600):
        toxic = i < 600 * share
        rows.append((i, " ".join(rng.choices(calm, k=12) + rng.choices(["idiot", "scum"], k=2) * toxic), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(labelled)
    scored = labelled.select("label", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["label"] == 1) for r in scored)


def test_sequences_and_masks_are_views_of_the_file(spark, folder):
    texts = ["one two three four five"] * 30 + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = token_files.write_token_files(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=2, length=16).collect()
    for path in {r["path"] for r in index}:
        file, own = token_files.TokenFile(path), [r for r in index if r["path"] == path]
        parts = {name: [file.mask(i, name) for i in range(len(file))] for name in ("real", "last")}
        assert not any(m.flags.owndata or m.flags.writeable for m in parts["real"])
        real, last = (np.unpackbits(np.concatenate(parts[name]), bitorder="little") for name in ("real", "last"))
        assert real.tolist() == sorted(real.tolist(), reverse=True) and real.sum() == sum(r["n_tokens"] for r in own)
        ends = np.flatnonzero(last).tolist()
        assert ends == sorted(r["place"] + r["n_tokens"] - 1 for r in own)
        ids = np.concatenate([file.sequence(i) for i in range(len(file))])
        assert all((ids[r["place"] :][: r["n_tokens"]] == file.ids(r["place"], r["n_tokens"])).all() for r in own)
