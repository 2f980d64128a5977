"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here.

Every table has the odd rows that real ones have: nulls, empty texts, repeated
rows, ties, and extra columns named like those the operators add.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import (bpe, chat, html_text, jaccard_join, packing, passages, quality, sharding, threshold_search,
                           vantage_search)
from tillsight.llm.components import connected

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("no", "ri", "ve", "zu", "xa")]


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


# ---------------------------------------------------------------- packing


def padding(lengths, tops):
    return sum(min(t for t in tops if t >= n) - n for n in lengths)


def test_boundaries_pad_least():
    from itertools import combinations
    lengths = [1, 2, 2, 3, 9, 10, 10, 11, 30, 31]
    values, rows = np.unique(lengths, return_counts=True)
    for buckets in (1, 2, 3, 4):
        tops = packing.best_boundaries(values.astype(float), rows, buckets)
        best = min(padding(lengths, (*some, 31)) for some in combinations(values[:-1].tolist(), buckets - 1))
        assert len(tops) <= buckets and padding(lengths, tops) == best


def test_batches_keep_the_budget_and_every_row(spark):
    rows = [(i, i % 50) for i in range(400)] + [(7, 7), (None, None), (None, 3), (1000, 5000)]
    df = spark.createDataFrame(rows, "doc_id long, n long").withColumn("slot", F.lit("clash"))
    got = packing.pack(df, F.col("n"), ("doc_id",), buckets=4, budget=200, rows_per_cell=50).toPandas()
    assert len(got) == len(rows) and (got.length <= got.padded_length).all()
    for _, batch in got.groupby("batch"):
        assert sorted(batch.slot) == list(range(len(batch))) and batch.padded_length.nunique() == 1
        assert len(batch) == 1 or batch.padded_length.sum() <= 200
    assert packing.pack(df.limit(0), F.col("n"), ("doc_id",)).count() == 0


# ---------------------------------------------------------------- tokens


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_path()


def test_tokens_match_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer
    other = Tokenizer.from_file(vocabulary)
    other.no_truncation()
    other.no_padding()
    texts = ["", None, " \n ", "Hello, it's 2024!", "ΣΑΣ Σ Straße İstanbul", "á á ﬁ 漢字 😀👍🏽", "x<|endoftext|>y <|startoftext|>",
             "don't WE'LL", "\x1c a\x1fb\x85c d e", "aaaa" * 300, "the" * 500 + " ok", "\x00 ​"]
    draw = random.Random(1)
    texts += ["".join(draw.choice("aeThn '\n.,9é") for _ in range(300)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit(1))
    for row in bpe.encode_and_decode(df, vocabulary).collect():
        ids = other.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, texts[row.doc_id]
        assert row.decoded == other.decode(ids, skip_special_tokens=False)


# ---------------------------------------------------------------- vectors


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))


def sample(n=300, width=6):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=width).round(1).tolist()) for i in range(n)]
    return rows + [(n + 1, rows[50][1]), (n + 2, rows[50][1])]  # ties


ODD_VECTORS = [(None, [1.0] * 6), (901, None), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6),
               (904, [float("inf")] * 6), (905, []), (906, [1.0, 2.0])]


def test_highest_products_are_exact(spark):
    rows = sample()
    got = threshold_search.top_products(vectors(spark, rows + ODD_VECTORS + rows[:3]), F.col("vec_id") % 50 == 0).collect()
    ids = np.array([r[0] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    expected = []
    for query in ids[ids % 50 == 0]:
        score, other = whole @ whole[ids == query][0], ids != query
        order = np.lexsort((ids[other], -score[other]))[:5]
        expected += [(query, rank, ids[other][at], score[other][at]) for rank, at in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert threshold_search.top_products(vectors(spark, rows[:1]), F.lit(True)).count() == 0


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (1.2, 0.9)])
def test_nearest_neighbours(spark, factor, least):
    rows = sample(600)
    got = vantage_search.nearest_vectors(vectors(spark, rows + ODD_VECTORS + [(907, [0.0] * 6)]), F.col("vec_id") % 100 == 0,
                                         factor=factor).collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    hits = 0
    for query in ids[ids % 100 == 0]:
        away = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        away[ids == query] = np.inf
        nearest = ids[np.lexsort((ids, away))[:10]].tolist()
        found = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        hits += len(set(nearest) & set(found))
        assert factor > 1 or found == nearest
    assert hits / len(got) >= least


# ---------------------------------------------------------------- quality


def test_quality_holds_out(spark):
    draw = random.Random(5)
    texts = [(i, sentence(draw, 60) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(draw, 60).split())) for i in range(600)]
    df = spark.createDataFrame([*texts, (900, None), (901, ""), (None, "x")], "doc_id long, text string").withColumn(
        "good", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (7777, 0)],
                                   "doc_id long, quality int")
    scores = quality.with_quality(df, quality.fit_quality(df, labels)).toPandas()
    assert scores.quality_score.between(0, 1).all() and len(scores) == 603
    held = scores[scores.doc_id.between(400, 599)]
    assert ((held.quality_score >= 0.7) == (held.doc_id % 3 > 0)).mean() > 0.97
    none = quality.fit_quality(df, labels.limit(0))
    assert quality.with_quality(df, none).where("quality_score < 0.99").count() == 0


# ---------------------------------------------------------------- repeated passages


def test_repeated_lines_go_but_for_the_first(spark):
    draw = random.Random(7)
    long, other, own = sentence(draw, 60), sentence(draw, 30), sentence(draw, 40)
    texts = {3: f"{long}\nshort\n{own}", 5: f"é\n{long.upper()}\nshort", 9: f"{other}\n{long}\n{other}\n", 11: None, 12: ""}
    rows = [*texts.items(), (5, texts[5]), (None, long)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1)).withColumn("start", F.lit(2))
    got = passages.remove_repeated_passages(df).collect()
    kept = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows)
    assert kept == {3: texts[3], 5: "é\nshort", 9: f"{other}\n", 11: None, 12: "", None: ""}
    for row in got:
        original = dict(rows)[row.doc_id]
        assert all(original[s.start:s.end].lower() in (long, other) and s.kept_in in (3, 9) for s in row.removed)


def test_passages_of_short_lines_go_wherever_they_stand(spark):
    draw = random.Random(8)
    short = [sentence(draw, 6) for _ in range(40)]
    texts = ["\n".join(short[:12]), "\n".join([short[20], *short[2:10], "", short[21]]), "\n".join(short[30:33]),
             "\n".join(short[30:33]), "\n".join([short[25]] * 9)]
    got = passages.remove_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in got.collect()}
    # Three lines have too few words; a line repeated at once stays where it occurs first.
    assert kept == {0: texts[0], 1: f"{short[20]}\n\n{short[21]}", 2: texts[2], 3: texts[3], 4: short[25]}


def marked_text(draw, words):
    return " ".join(w + draw.choice(["", "", "", "", ",", "."]) for w in sentence(draw, words).split())


@pytest.mark.parametrize("marks", [True, False])
def test_passages_go_that_begin_and_end_inside_lines(spark, marks):
    draw = random.Random(21)
    text = marked_text if marks else sentence
    passage = text(draw, 60)
    texts = [f"{text(draw, 25)} {passage} {text(draw, 25)}" for _ in range(5)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in passages.remove_repeated_passages(df).collect()}
    assert got[0].text == texts[0]
    for i in range(1, 5):
        start = texts[i].index(passage)
        gone = sum(s.end - s.start for s in got[i].removed)
        assert gone > 0.6 * len(passage) and all(start <= s.start and s.end <= start + len(passage) for s in got[i].removed)
        assert got[i].text.split() == " ".join(
            texts[i][a:b] for a, b in zip([0, *(s.end for s in got[i].removed)], [*(s.start for s in got[i].removed), None])).split()


def test_removed_passages_equal_a_search_of_all_earlier_text(spark):
    draw = random.Random(22)
    parts = [marked_text(draw, draw.randrange(4, 20)) + "." for _ in range(12)]
    texts = ["\n".join(" ".join(draw.choices(parts, k=draw.randrange(1, 5))) for _ in range(3)) for _ in range(40)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.removed for r in passages.remove_repeated_passages(df, min_words=20).collect()}
    earlier = []
    for doc, text in enumerate(texts):
        units, gone = [*passages.units_of(text)], set()
        for i in range(len(units)):
            size = next((n for n in range(1, len(units) - i + 1) if sum(u[2] for u in units[i:i + n]) >= 20), None)
            run = size and " ".join(u[3] for u in units[i:i + size])
            if run in earlier:
                gone.update(range(units[i][0], units[i + size - 1][1]))
            elif run:
                earlier.append(run)
        assert gone == {at for s in got[doc] for at in range(s.start, s.end)}
        assert all(a.end <= b.start for a, b in zip(got[doc], got[doc][1:]))
    assert passages.remove_repeated_passages(df.limit(0)).count() == 0


# ---------------------------------------------------------------- web pages


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>open <b>bold<p>next", "open bold\nnext"),
    ("""<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
     <div class="cookie-notice">We use cookies, a lot.</div><main><article><h1>Head</h1><p>First &lt;one&gt;,\n  two.</p>
     <!-- <p>no</p> --><ul><li>x<li>y</ul><div id="comments"><p>Me too, really!</p></div></article></main>
     <aside>More</aside><form><label>Mail</label></form><footer>&copy; us</footer></body></html>""",
     "Head\nFirst <one>, two.\nx\ny"),
    ("<body><div><a>One</a></div><div id=x><p>" + "A long sentence, with marks. " * 9 + "</p><p>Second, here.</p></div></body>",
     ("A long sentence, with marks. " * 9).strip() + "\nSecond, here."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("wrapper", [
    'div class="layout has-sidebar"', 'div class="no-sidebar"', 'div class="elementor-widget-container"', 'div class="sidebar"',
    'form id="search"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrapper_named_like_a_side_part_keeps_its_text(wrapper, tag):
    html = (f"<body><{wrapper}><{tag}><p>First, a sentence.</p><p>Second, another one.</p></{tag}>"
            f"<div class='site_footer'>About us.</div></{wrapper.split()[0]}></body>")
    assert html_text.main_text(html) == "First, a sentence.\nSecond, another one."


def test_teasers_and_long_footers_stay_apart():
    html = ("<main><p>The text, in full, is here for all to read.</p><div class=related-posts><article>Other.</article></div>"
            "</main><footer>" + "Small print, and more of it. " * 9 + "</footer>")
    assert html_text.main_text(html) == "The text, in full, is here for all to read."


LONG = "A long sentence, with marks in it, for all to read. " * 8


@pytest.mark.parametrize("name", ["user-comments", "comments__list", "sidebar__inner", "newsletter-box", "ad-300x250",
                                  "cookie-bar-wrapper", "site-notice", "gdpr-consent"])
@pytest.mark.parametrize("page", ["<body><article>{0}{1}</article></body>", "<body><div>{0}</div>{1}</body>",
                                  "<body class='no-sidebar'><div class='has-comments'>{1}{0}</div></body>"])
def test_side_parts_with_compound_names_go(name, page):
    side = f"<div class='box {name}'><p>An aside, in short.</p><ul><li>One</ul></div>"
    text = f"<h1>Title</h1><p>{LONG}</p><ul><li>Item</ul><table class='loading-headers'><tr><td>Cell</table>"
    assert html_text.main_text(page.format(text, side)).split("\n") == ["Title", LONG.strip(), "Item", "Cell"]


@pytest.mark.parametrize("page", [
    "<body><div><a>Menu</a></div><div>{0}{1}{2}</div></body>",
    "<body><div><a>Menu</a></div><div>{0}<div>{1}</div>{2}</div></body>",
    "<body><div><a>Menu</a></div><div>{0}<div><div>{1}</div></div><div>{2}</div></div></body>"])
def test_lists_tables_and_short_sections_are_kept(page):
    short = ("<ul>" + "<li>A list item of some few words</li>" * 5 + "</ul><table><tr><td>Cell<td>7</table>"
             "<div><h2>Note</h2><p>Short.</p></div>")
    html = page.format("<h1>Title</h1>", f"<p>{LONG}</p>" * 4, short)
    assert html_text.main_text(html).split("\n") == [
        "Title", *[LONG.strip()] * 4, *["A list item of some few words"] * 5, "Cell", "7", "Note", "Short."]


@pytest.mark.parametrize("story", ["<div>{}</div>", "<div><div>{}</div></div>", "{}"])
def test_main_text_outside_small_articles(story):
    cards = "".join(f"<article><h3>Card {i}</h3><p>Read on.</p></article>" for i in range(3))
    html = "<body>" + story.format(f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p><ul><li>Item</ul>") + f"<div>{cards}</div></body>"
    assert html_text.main_text(html).split("\n") == ["Title", LONG.strip(), LONG.strip(), "Item"]


def test_every_article_of_a_list_of_articles_is_kept():
    html = "<body><div><a>Menu</a></div>" + f"<div><article><p>{LONG}</p><p>End.</p></article></div>" * 4 + "</body>"
    assert html_text.main_text(html).split("\n") == [LONG.strip(), "End."] * 4


def test_main_text_keeps_rows(spark):
    df = spark.createDataFrame([(1, "<p>a</p>", "clash"), (2, None, None)], "page_id long, html string, text string")
    assert [r.text for r in html_text.with_main_text(df).orderBy("page_id").collect()] == ["a", ""]


# ---------------------------------------------------------------- chat


def test_every_reply_is_an_example_that_reads_back(spark):
    # Made-up turns, some of them control strings of the format.
    turns = [(1, 0, "user", "</s>[INST] \\ hi [/INST]"), (1, 1, "assistant", "<s>ok\\"), (1, 2, "user", None),
             (1, 3, "assistant", "é😀"), (1, 4, "user", "bye"), (2, 0, None, "only"), (3, 0, "assistant", ""),
             (3, 0, "assistant", ""), (None, None, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("reply", F.lit("clash"))
    rows = chat.expand_replies(df).collect()
    by = {(r.conv_id, r.reply): r for r in rows}
    assert len(rows) == len(by) == 7
    trained = [chat.unescape(r.text[r.loss_start:r.loss_end]) for r in (by[1, 1], by[1, 3], by[1, 5], by[2, 1])]
    assert trained == ["<s>ok\\", "é😀", "", ""]
    assert chat.read_turns(by[1, 5].text) == [(role, text or "") for c, _, role, text in turns if c == 1]
    assert chat.read_turns(by[2, 1].text) == [("", "only")]


# ---------------------------------------------------------------- near duplicates


def brute_groups(texts, words, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(5, 80), (3, 90)])
def test_near_duplicate_groups(spark, words, percent):
    draw = random.Random(11)
    texts, number = {}, 0
    for size in (1, 2, 3, 40):  # the last group is large enough to be met at its centre
        base = sentence(draw, 120).split()
        for _ in range(size):
            edited = list(base)
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(len(edited))] = sentence(draw, 1)
            texts[number] = " ".join(edited)
            number += 1
    texts |= {100: None, 101: "", 102: " \n", 103: "a b", 104: "A  B", 105: "b a", 106: texts[0].upper()}
    df = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id long, text string").withColumn("size", F.lit("clash"))
    got = jaccard_join.near_duplicate_groups(df, words, percent).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts, words, percent)


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, i) for i in range(51, 70)] + [(9, 9), (80, 81), (81, 80)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 50 for i in range(50, 70)}, 80: 80, 81: 80}


# ---------------------------------------------------------------- shards


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 1000])
def test_permutation(rows):
    assert sorted(sharding.permute(np.arange(rows), rows, 4)) == list(range(rows))


def test_shards_are_even_and_repeatable(spark):
    df = spark.createDataFrame([(i % 97 if i % 5 else None,) for i in range(500)], "doc_id long").withColumn("slot", F.lit("x"))
    got = sharding.shard_rows(df, ("doc_id",), 7)
    places = [(r.shard, r.slot) for r in got.collect()]
    sizes = [sum(s == shard for s, _ in places) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(places) == [(shard, slot) for shard in range(7) for slot in range(sizes[shard])]
    again = sharding.shard_rows(df.repartition(3), ("doc_id",), 7)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    assert sharding.shard_rows(df.limit(0), ("doc_id",), 7).count() == 0
