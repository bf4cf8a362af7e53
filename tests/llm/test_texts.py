"""Language-model scores, languages, tokens and page texts on small made-up texts."""

from __future__ import annotations

import json
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linewright.llm.backoff import score_documents
from linewright.llm.bpe import FragmentEncoder, _remembered, encode_documents
from linewright.llm.jobs import document_scores
from linewright.llm.languages import CrossParser, identify_languages, is_held_out, keep_identified, labelled_samples
from linewright.llm.pages import extract_main_text, page_text
from line_helpers import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_scores_against_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 30))) for _ in range(60)] + [None, "zz yy", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").split() for t in texts]
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    every = sum((grams(w) for w in words), Counter())
    total = sum(map(len, words))
    got = {r.doc_id: r for r in score_documents(df, order=3).collect()}
    for i, w in enumerate(words):
        others, score = every - grams(w), 0.0
        for k in range(len(w)):
            for n in range(min(3, k + 1), 0, -1):
                gram, steps = tuple(w[k - n + 1 : k + 1]), min(3, k + 1) - n
                if n == 1 or others[gram]:
                    base = total - len(w) if n == 1 else others[gram[:-1]]
                    score += math.log(0.4**steps * (max(others[gram], 0.5) if n == 1 else others[gram]) / base)
                    break
        assert got[i].n_words == len(w) and math.isclose(got[i].log_score, score, abs_tol=1e-9)
    assert score_documents(df.limit(0)).count() == 0


def test_documents_are_scored_with_trigrams(spark, scratch):
    texts = ["a b c", "a b c", "x b d", "x b d", "x b c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.log_score for r in document_scores(spark, scratch).collect()}
    # Of the 12 words elsewhere 2 are x, both before b; "x b" is always followed by d, "b" by c in 2 of 4 cases.
    assert math.isclose(got[4], math.log(2 / 12) + math.log(2 / 2) + math.log(0.4 * 2 / 4))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    samples = labelled_samples(docs.filter(~is_held_out()))
    got = identify_languages(docs.filter(is_held_out()), samples)
    labelled = got.filter("lang is not null")
    assert labelled.filter("lang = lang_pred").count() >= 0.97 * labelled.count()
    assert got.filter("score < 0 or score > 1").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 - 3!",), ("the and of",), ("漢字",)], "text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, samples).collect()] == [True, True, True, False, False]
    assert [r.text for r in keep_identified(odd, samples).collect()] == ["the and of"]
    assert {r.lang_pred for r in identify_languages(odd, ()).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    # Made-up text of 200 letters, most of them too rare for a column of their own.
    rng = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(200)]
    learned = "".join(rng.choices(letters, weights=[1 / (i + 1) for i in range(200)], k=3000))
    parser = CrossParser((("zh", learned),))
    for n in (1, 7, 400):
        text, phrases, at = "".join(rng.choices(sorted(set(learned)), k=n)) + learned[50:90], 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in learned:
                end += 1
            phrases, at = phrases + 1, end
        assert parser.parse([text])[0].tolist() == [[phrases]]


def test_thousands_of_letters_take_bounded_memory():
    # Made-up text with 2,500 ideographs beside an alphabetic one.
    rng = random.Random(6)
    ideographs = "".join(chr(0x4E00 + int(2500 * rng.random() ** 3)) for _ in range(60_000))
    words = " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(10_000))
    tracemalloc.start()
    parser = CrossParser((("en", words), ("zh", ideographs)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    assert [lang for lang, _ in parser.identify([ideographs[100:300], words[50:200]])] == ["zh", "en"]


def test_whole_texts_are_learned(spark):
    # Made-up texts: a copy counts once, and texts beyond the limit are passed over.
    long, rows = "b" * 90, [("en", "a" * 30)] * 3 + [("en", "c" * 101), ("fr", "d" * 101), (None, "e"), ("de", None), ("de", "")]
    df = spark.createDataFrame([*rows, ("en", long), ("en", "f" * 60)], "lang string, text string")
    assert labelled_samples(df, chars=100) == (("de", ""), ("en", "a" * 30 + "\n" + "f" * 60))
    assert labelled_samples(df, rows=9)[1][1].count("\n") == 3
    assert labelled_samples(df.limit(0)) == ()


def test_only_learned_languages_are_kept(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    english = docs.filter("lang = 'en'")
    samples = labelled_samples(docs.filter(~is_held_out() & (F.col("lang") != "fr")))
    # Made-up noise: random letters.
    rng = random.Random(3)
    noise = spark.createDataFrame([("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)),) for _ in range(50)], "text string")
    assert keep_identified(noise, samples).count() == 0
    french = docs.filter("lang = 'fr' and length(text) > 300")
    assert keep_identified(french, samples).count() <= 0.1 * french.count()
    for clean in (english, english.withColumn("text", F.substring("text", 1, 30))):
        assert keep_identified(clean.filter(is_held_out()), samples).count() >= 0.99 * clean.filter(is_held_out()).count()


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    alphabet = "ab'sST.,! \t\n\x1c\x85\xa0é́中1٣😀ΣİÅ<|>"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "it's 'TIS", "x" * 3000, "ΟΔΟΣ. ﬀ ǅ", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_documents(df, TOKENIZER, outputs=["ids", "decoded"]).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_ascii_texts_follow_the_rules_of_the_file():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        lower = json.load(f)
    capitals = lower | {"normalizer": {"type": "NFC"}}  # the same vocabulary, but capitals stay
    rng = random.Random(3)
    alphabet = "".join(map(chr, range(128))) + 9 * "'" + 4 * "stremvldSTREMVLD"
    texts = ["".join(rng.choice(alphabet) for _ in range(30)) for _ in range(2000)] + ["It's WE'LL 'Twas 42nd x_y"]
    for definition in map(json.dumps, (lower, capitals)):
        library, encoder = Tokenizer.from_str(definition), FragmentEncoder(definition)
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text
            assert encoder.decode(encoder.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


def test_pieces_in_use_stay_remembered():
    encoded = []
    remembered = _remembered(lambda piece: encoded.append(piece) or piece.encode(), most=3)
    for i in range(9):
        assert remembered("the") == b"the" and remembered(f"rare{i}") == f"rare{i}".encode()
    assert encoded.count("the") == 1 and len(encoded) == 10
    long = "x" * 100
    assert remembered(long) == remembered(long) == long.encode() and encoded.count(long) == 2


def test_tokens_of_odd_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, None), (3, ""), (4, " \n ")]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, outputs=["decoded"]).collect()
    both = (2, "a</w> b</w>")
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in got) == [
        (0, *both), (1, *both), (1, *both), (2, 0, ""), (3, 0, ""), (4, 0, ""),
    ]


def test_certain_cuts_rejoin_to_the_word():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = FragmentEncoder(f.read())
    parts = encoder.fragments("qzxjqhello")
    assert "".join(parts) == "qzxjqhello" and len(parts) > 1 and parts[-1].endswith("hello")


def test_page_texts(spark):
    # Made-up pages: one host without article elements, one page with everything to leave out.
    shop = "<body><div class=top>Shop of things</div><div class=story><p>{}</p><p>{}</p></div><p>Call us</p></body>"
    story = "word " * 40
    full = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><article><h1>A &amp;  B</h1>"
        "<p>one<br>two <b>bo</b>ld<p>three &eacute;<script>x='</p>'</script><div class='ad'>Buy</div>"
        "<form>mail</form><section id=comments>nice!</section></article><aside>more</aside><footer>f</footer>"
    )
    pages = [(i, f"http://shop.example/{i}", shop.format(f"{i} {story}", f"end {i}")) for i in range(5)]
    pages += [(10, "http://x.example/", full), (11, None, None), (12, "nowhere", ""), (10, "http://x.example/", full)]
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(
        spark.createDataFrame([(*p, "h") for p in pages], "page_id long, url string, html string, host string")).collect())
    want = [(i, f"{i} {story.strip()}\nend {i}") for i in range(5)] + [(10, "A & B\none two bold\nthree é")] * 2 + [(11, ""), (12, "")]
    assert got == [(i, t, len(t)) for i, t in want]
    assert re.fullmatch(r"\d .*", got[0][1].split("\n")[0])


def texts_of(spark, pages):
    """The text of each page by its place in ``pages``, which has hosts and pages."""
    rows = [(i, host and f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_template_texts_inside_articles_are_left_out(spark):
    # Made-up pages: a notice under an unlisted name repeats inside each article, whose id differs by page.
    page = "<body class='post-{0}'><article id=post-{0}><h1>Title {0}</h1><div class=hint>Join the club</div><p>Story {0}</p></article>"
    got = texts_of(spark, [("club.example", page.format(i)) for i in range(6)] + [("one.example", page.format(7))])
    assert got == [f"Title {i}\nStory {i}" for i in range(6)] + ["Title 7\nJoin the club\nStory 7"]


def test_names_around_the_main_text_do_not_hide_it(spark):
    # Made-up pages with layout names on the elements around the text.
    article = "<body class='single has-sidebar'><div class='content with-comments'><article><p>Story {}</p></article><div class=comments>Nice</div></div>"
    plain = "<body class=has-sidebar><p>Shop</p><div class='content with-comments'><div class=story><p>{}</p></div><div class=comments>Nice {}</div></div>"
    long = [f"{i} " + "word " * 40 + "end" for i in range(4)]
    got = texts_of(spark, [("a.example", article.format(1))] + [("b.example", plain.format(t, i)) for i, t in enumerate(long)])
    assert got == ["Story 1", *long]


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages: most pages of a host, and most of those without one, are copies that differ in an advert.
    page = "<body><p>Welcome</p><div class=story><p>{}</p></div><div class=ad>{}</div></body>"
    copied, others = "copied " * 30 + "end", [f"{i} " + "word " * 30 + "end" for i in range(3)]
    pages = [(host, page.format(t, n)) for host in ("c.example", None) for n, t in enumerate([copied] * 6 + others)]
    assert texts_of(spark, pages) == ([copied] * 6 + others) * 2


def test_no_text_of_an_article_is_lost(spark):
    # Made-up recipes that share headings and a step, and a box that all of them show.
    recipe = (
        "<article><h1>Cake {0}</h1><div class=hint><h2>Join in</h2><p>Every week</p></div><h2>Ingredients</h2>"
        "<ul><li>{0} eggs<li>salt</ul><h2>Method</h2><p>Take {0} bowls.</p><p>Serve warm.</p><h2>More</h2></article>"
    )
    got = texts_of(spark, [("cakes.example", recipe.format(i)) for i in range(5)])
    assert got == [f"Cake {i}\nIngredients\n{i} eggs\nsalt\nMethod\nTake {i} bowls.\nServe warm." for i in range(5)]
    quotes = "<p class=it's>Hello world</p><p title='a > b' lang = \"x>y\">It's second</p><p>third</p><a href='cut"
    names = "<article><div class='related-work'>Earlier studies</div><div class='related-posts'>Read on</div><p>Text</p></article>"
    assert texts_of(spark, [("a.example", quotes), ("b.example", names)]) == [
        "Hello world\nIt's second\nthird", "Earlier studies\nText"]


def test_broken_pages_take_no_longer():
    for broken in ("<a b ", "<p>x", "<div>x", "<!x ", "<p a='", '<p a="b>', "<!--", "<title>"):
        start = time.monotonic()
        page_text("<p>Hello</p>" + broken * (1_000_000 // len(broken)), set(), "")
        assert time.monotonic() - start < 20, broken
