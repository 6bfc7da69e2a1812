"""Boilerplate lines, benchmark leaks, main text, packing and chat formatting."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablelearn.llm import chat, lines, packing, pages, templates


def spark_hash(*values):
    """``xxhash64`` of Spark over strings."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode(), seed=seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_line_cut(rows, ratio, least):
    """Boilerplate removal with dictionaries; pages that share a passage share their weight."""
    sites, ends = defaultdict(list), {}
    for site, text in rows:
        if text is not None:
            words = text.split()
            found = [spark_hash(*words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
            ends[text] = {min(found, default=None), max(found, default=None)}
            sites[site].append(text)
    alike = {site: Counter(end for t in texts for end in ends[t]) for site, texts in sites.items()}
    out = []
    for site, text in rows:
        if text is None:
            out.append((site, None))
            continue
        weights = [(1 / max(alike[site][end] for end in ends[t]), {x.strip(" ") for x in t.split("\n")}) for t in sites[site]]
        total = sum(w for w, _ in weights)
        kept = []
        for line in text.split("\n"):
            n = round(sum(w for w, found in weights if line.strip(" ") in found), 6)
            if not line.strip(" ") or n < least or n <= ratio * total:
                kept.append(line)
        out.append((site, "\n".join(kept)))
    return out


def test_boilerplate_lines(spark):
    draw = random.Random(3)
    rows = []
    for site, count in (("a.org", 60), ("b.org", 20), (None, 12), ("small", 3)):
        for i in range(count):
            body = [f"line {draw.randint(0, 400)}" for _ in range(draw.randint(0, 5))]
            rows.append((site, "\n".join(["Menu  ", "", *body, draw.choice(["About us", "Imprint", ""])])))
    rows += [("a.org", "copied page\nwith its own lines")] * 40 + [("a.org", None), ("b.org", ""), ("a.org", "Menu")]
    docs = spark.createDataFrame(rows, "source string, text string").selectExpr("*", "1 as lines", "2 as boilerplate")
    for ratio in (0.05, 0.3):
        got = lines.drop_boilerplate(docs, ratio=ratio, min_pages=5).collect()
        assert sorted(((r["source"], r["text"]) for r in got), key=str) == sorted(plain_line_cut(rows, ratio, 5), key=str)
    assert sum(r["dropped_lines"] for r in got) > 90
    assert lines.drop_boilerplate(docs.where("false")).count() == 0


def made_up_text(draw, count):
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(count))


def test_footer_of_a_rare_language_goes(spark):
    draw = random.Random(5)
    feet = ["All rights reserved"] * 170 + ["Tous droits réservés"] * 6 + [made_up_text(draw, 3) for _ in range(124)]
    rows = [("big", f"{made_up_text(draw, 60)}\n{foot}") for foot in feet]
    rows += [("small", f"{made_up_text(draw, 60)}\n{foot}") for foot in ["Imprint"] * 3 + ["Once", "Twice", "Twice"] + [""] * 44]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    left = [r["text"].split("\n")[1:] for r in got]
    assert left.count([]) == 170 + 6 + 3
    assert ["Twice"] in left and ["Once"] in left


def test_edited_copies_keep_their_text(spark):
    draw = random.Random(6)
    article = [made_up_text(draw, 30) for _ in range(8)]
    rows = [(i, f"{made_up_text(draw, 60)}\nImprint") for i in range(200)]
    for i in range(200, 400):
        words = [line.split() for line in article]
        for line in draw.sample(words, 2):
            line[draw.randrange(30)] = f"edit{i}"
        rows.append((i, "\n".join([*map(" ".join, words), f"Copy {i}", "Imprint"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a.org"))
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(docs).collect()}
    assert got == {i: text.removesuffix("\nImprint") for i, text in rows}


# made up for these tests
QUESTION = "A train leaves Boston at 40 mph and another train leaves Denver toward Boston at 60 mph so when will they meet"
CHANGED = "A train leaves Madrid at 35 mph and another train leaves Paris toward Madrid at 75 mph so when will they meet"
MIXED = "A train leaves Madrid at 35 mph and another train leaves Paris toward Lisbon at 75 mph so when will they meet"


def test_leaks_in_long_texts(spark):
    # made up for the test: one question over and over, and one that lies across two parts of a text
    question = "how many green apples does a farmer carry home when every basket holds seven of them"
    texts = {1: f"{question}. " * 3000, 2: "so " * (templates.PART - 7) + question, 3: "so " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = templates.leaked_documents(docs, items).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1.0), (2, 1, 1.0)]
    assert [row["doc_id"] for row in templates.drop_leaks(docs, items).collect()] == [3]


def test_leaked_questions(spark):
    filler = " ".join(f"some{i} ordinary{i} words{i}" for i in range(40))
    texts = {1: QUESTION, 2: f"{filler}. {CHANGED}? {filler}", 3: filler, 4: None, 5: "", 6: " ".join(QUESTION.split()[:9]), 7: f"{filler}\n{QUESTION.upper()}", 8: MIXED, 9: QUESTION}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as leaked_hash")
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None), (1, QUESTION)], "item_id long, text string")
    got = templates.leaked_documents(docs, items, min_consistent=1.0).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 1), (2, 1), (7, 1), (9, 1)]
    kept = templates.drop_leaks(docs, items, min_consistent=1.0)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 8]
    assert kept.columns == docs.columns
    assert templates.drop_leaks(docs, items.where("false")).count() == len(texts)
    assert templates.leaked_documents(docs.where("false"), items).count() == 0


def test_short_items_and_items_of_numbers_or_names(spark):
    # made up for this test
    items = [(1, "What is the capital of France?"), (2, "12 15 18 21 24 27 30 33 36 39"), (3, "Ann Bob Cid Dan Eve Fay Gus Hal Ida"), (4, "Why?"), (5, "?!"), (6, "the"), (7, "Who was he?")]
    texts = ["so WHAT is the capital of france", "What is the capital of Spain?", "count 12, 15, 18, 21, 24, 27, 30, 33, 36, 39!", "12 15 18 21 24 27 30 33 36 40", "ann bob cid dan eve fay gus hal ida", "Why", "!", "The end. Who was he?\nNo one.", "The man who was he said."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = templates.leaked_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in got) == [(0, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0), (7, 7, 1.0)]


def test_every_pass_over_the_benchmark_counts(spark, monkeypatch):
    monkeypatch.setattr(templates, "WINDOWS_PER_PASS", 5)
    docs = spark.createDataFrame([(1, f"so {QUESTION}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert templates.leaked_documents(docs, items).first()["share"] == 1.0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
<article><h1>Title &amp; more</h1><p><b>First <i>part</i><br>goes  on.<p>Second&nbsp;one &#233;</p>
<div class="ad">Buy</div><ul><li>one<li>two</ul><form>Name <input></form><section id="comments"><p>Nice!</p></section></article>
<aside>Side</aside><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    rows = [("http://a.org/1", PAGE), (None, None), ("x", ""), ("http://a.org/2", "plain <b>text</b"), ("http://a.org/3", "<p>cut off <a href='")]
    frame = spark.createDataFrame(rows, "url string, html string").selectExpr("*", "1 as TEXT")
    got = [r["text"] for r in pages.main_text(frame).select("url", F.col("text")).collect()]
    article = "Title & more\n\nFirst part goes on.\n\nSecond one é\n\none\n\ntwo"
    assert got[:3] == [article, "", ""] and got[3].startswith("plain text") and got[4].startswith("cut off")
    assert pages.main_text(frame.where("false")).count() == 0


def test_classes_that_only_mention_a_menu_or_comments_keep_the_article(spark):
    page = """<body class="has-sidebar header"><article class="post comments-open comment"><div class="entry-header"><h1>Title</h1></div>
    <p>Text</p><div class="cookie-notice">Cookies</div><div class="box ad">Buy</div></article></body>"""
    frame = spark.createDataFrame([("http://a.org/1", page)], "url string, html string")
    assert pages.main_text(frame).first()["text"] == "Title\n\nText"


def test_repeated_branches_of_a_site_go(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=body><p>Story {0} is here</p><p>and more {0}</p></div><div class=end>All rights reserved</div>"
    rows = [(f"http://a.org/{i}", page.format(i)) for i in range(30)] + [("http://b.org/1", page.format(1))]
    rows += [("http://a.org/copy", page.format(1))] * 50
    got = {r["url"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got["http://a.org/7"] == "Story 7 is here\n\nand more 7"
    assert got["http://a.org/copy"] == "Story 1 is here\n\nand more 1"
    assert got["http://b.org/1"].startswith("Welcome")  # one page tells nothing about its site


def test_copies_of_an_article_under_other_adverts_keep_it(spark):
    page = "<body><nav>Menu {0}</nav><div class=ad>Buy {0}</div><div class=body><p>One story</p><p>told often</p></div></body>"
    marked = "<body><div>Offer {0}</div><article><p>One story</p><p>told often</p></article></body>"
    rows = [(f"http://{host}/{i}", html.format(i)) for host, html in (("a.org", page), ("b.org", marked)) for i in range(40)]
    got = pages.main_text(spark.createDataFrame(rows, "url string, html string")).select("text").distinct().collect()
    assert [r["text"] for r in got] == ["One story\n\ntold often"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_comments_teasers_and_ids():
    pages_and_texts = [
        ("<main><article><p>Story</p></article><article class=comment><p>I disagree</p></article></main>", "Story"),
        ("<article><p>Read next</p></article><div><p>The main story stands outside and is longer</p></div>", "Read next\n\nThe main story stands outside and is longer"),
        ("<article><section id=search><h2 id=related>Search</h2>Text</section><div id=comments>Me too</div></article>", "Search\n\nText"),
    ]
    for page, text in pages_and_texts:
        assert "\n\n".join(b.text for b in pages.article_blocks(pages.read_page(page)[0])) == text


def test_unclosed_and_nested_tags_take_little_time():
    start = time.process_time()
    for page in ("<a " * 100_000, "<div>x" * 100_000, "<!--" * 100_000):
        pages.read_page(page)
    assert time.process_time() - start < 5


def plain_tree(rows: list[str]) -> set[int]:
    """Low paths of one host by dictionaries, from the definition of importance."""
    texts, styles, with_path, above = defaultdict(Counter), defaultdict(Counter), Counter(), {}
    for page in rows:
        blocks, children = pages.read_page(page)
        for path in {b.path for b in blocks}:
            with_path[path] += 1
            texts[path].update({b.text for b in blocks if b.path == path})
        above |= {b.path: b.above for b in blocks}
        for path in {a for b in blocks for a in b.above}:
            styles[path][children[path]] += 1
    worth = {}
    for path, m in with_path.items():
        content = 1 - sum(math.log(n) for n in texts[path].values()) / len(texts[path]) / math.log(m)
        layouts = [-sum(n / s.total() * math.log(n / s.total()) for n in s.values()) / math.log(s.total()) for s in map(styles.get, above[path])]
        worth[path] = content, (content + max(layouts)) / 2
    most = max(w for _, w in worth.values())
    return {path for path, (content, w) in worth.items() if content < 0.3 or w < 0.7 * most}


def test_style_tree_finds_changing_adverts_without_marks(spark):
    # made-up pages: no element says what it is, and adverts and menus change from page to page
    rows = []
    for i in range(40):
        story = "".join(f"<p>Part {k} of story {i}</p>" for k in range(1 + i * 7 % 11))
        rows.append(f"<body><ul><li>Topic {i % 9}</li><li>Topic {i % 7}</li></ul><div class=b1>Buy {i % 13}</div><div class=b2><h1>Story {i}</h1>{story}</div><div class=b3>(c) {i}</div>")
    frame = spark.createDataFrame([("http://a.org/", r) for r in rows], "url string, html string")
    assert set(pages.template_paths(frame).first()["paths"]) == plain_tree(rows)
    got = {r["text"] for r in pages.main_text(frame).collect()}
    assert got == {"\n\n".join([f"Story {i}", *[f"Part {k} of story {i}" for k in range(1 + i * 7 % 11)]]) for i in range(40)}


def test_packed_documents_read_back(spark, ranks):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(300)
    extra = [(-1, None), (-2, ""), (-3, "a<|endoftext|>b  \n\n  it's 1234 　 x\r\n"), (None, "no id"), (-4, "word " * 9000), (-5, " " * 3000 + "é" * 3000)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string")).withColumn("TASK", F.lit(1))
    rows = docs.collect()
    got = packing.pack_documents(docs, ranks, special_tokens={"<|endoftext|>": 50256}).collect()
    want = sorted([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in rows)
    joined, sequences = [], defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"]
        if r["piece"] == 0:
            joined.append([])
            assert r["start"] == 0
        else:
            assert r["length"] == 2048
    parts = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        parts[r["doc_id"]] += np.frombuffer(r["tokens"], "<u4").tolist()
    assert len(joined) == len(rows) and sorted(x for p in parts.values() for x in p) == sorted(x for p in want for x in p)
    for own in ("-3", "-4", "-5"):
        text = next(t for i, t in extra if i == int(own))
        assert parts[int(own)] == [*plain.encode(text, add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(docs.where("false"), ranks).count() == 0


def test_local_search_empties_bins():
    draw = np.random.default_rng(1)
    for trial in range(30):
        sizes = draw.integers(1, 30 + trial, 400)  # small pieces can fill sequences almost whole
        bins = packing.pack(sizes, 100)
        assert sorted(p for b in bins for p in b) == list(range(400))
        assert all(sizes[b].sum() <= 100 for b in bins)
        assert len(bins) <= -(-sizes.sum() // 100) * 1.01 + 1
    # two bins that fit one another's gaps only after an exchange
    size_of, bins = [6, 3, 5, 4, 2], [[0, 1], [2, 3], [4]]
    packing.improve(bins, size_of, 10, 20)
    assert sum(map(bool, bins)) == 2


# made-up messages, one of them full of the template's own marks
MESSAGES = [
    ("t", 1, None, "user", "Hi <turn> \\l </turn>\n<text>", 0.0),
    ("t", 2, 1, "assistant", "\\### Assistant: </turn> ok\\", 1.0),
    ("t", 3, 1, "assistant", "worse", 0.1),
    ("t", 4, 2, "user", None, 1.0),
    ("t", 5, 4, "assistant", "fin é😀", 1.0),
    ("u", 1, 9, None, "orphan", None),
    ("v", 1, 2, "user", "loop", 0.0),
    ("v", 2, 1, "user", "loop", 0.0),
    (None, 1, None, "user", "no tree", 0.0),
]
SCHEMA = "tree string, node long, parent long, role string, text string, score double"


def test_best_branch_reads_back(spark):
    frame = spark.createDataFrame(MESSAGES + MESSAGES[:2], SCHEMA).withColumn("leaf", F.lit(1))
    done = chat.format_replies(frame, keep=2)
    got = done.select("tree", "leaf", "place", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {(r["tree"], r["place"]): r for r in got.collect()}
    text = {m[1]: (m[3], m[4] or "") for m in MESSAGES[:5]}
    assert set(got) == {("t", 1), ("t", 2), ("u", 1)}
    assert [tuple(t) for t in got["t", 1]["turns"]] == [text[i] for i in (1, 2, 4, 5)]
    assert [tuple(t) for t in got["t", 2]["turns"]] == [text[i] for i in (1, 3)]
    assert got["t", 1]["loss"] == text[2][1] + text[5][1]
    assert [tuple(t) for t in got["u", 1]["turns"]] == [("", "orphan")]
    assert chat.format_replies(frame.where("false")).count() == 0


def test_long_threads(spark):
    rows = [("t", i, i - 1 if i else None, "assistant" if i % 2 else "user", f"say {i}", 0.0) for i in range(300)]
    done = chat.format_replies(spark.createDataFrame(rows, SCHEMA))
    turns = done.select(chat.read_turns(F.col("formatted"))).first()[0]
    assert [t["text"] for t in turns] == [f"say {i}" for i in range(300)]


def test_very_long_white_space_is_encoded_like_any_other(ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = (("<|endoftext|>", 50256),)
    for space in ("\n" * 300_000, " " * 20_001, "\n \t" * 9_000):
        for after in ("", "word", "<|endoftext|>x", "\n."):
            text = f"one {space}{after} two{space}"
            got = packing.token_ids(ranks, special, text)
            assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_small_partitions_are_packed_together(spark, ranks):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randint(50, 900))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(64)
    got = packing.pack_documents(docs, ranks).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    least = -(-sum(r.n for r in got) // 2048)
    assert max(r.n for r in got) <= 2048 and len(got) <= 1.01 * least
