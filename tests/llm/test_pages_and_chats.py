"""Page and chat operators. Pages, records and chat turns are made up for the tests."""

import gzip

from pyspark.sql import functions as F

from gleaner.llm import chat_trees, language_id, layouts, page_content, warc_derivatives


def test_derived_records_refer_to_their_response(spark):
    body = gzip.compress("<html><head><title>A &amp; b</title></head><p>Café<p>two</html>".encode())
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(http)}\r\n\r\n"
    rows = spark.createDataFrame([(head.encode() + http + b"\r\n\r\n", 1), (None, 2), (b"", 3), (b"WARC/1.1\r\nWARC-Type: request\r\n\r\n", 4)], "record binary, record_id int")
    got = {r["record_type"]: r for r in warc_derivatives.derivatives(rows).collect()}
    assert set(got) == {"metadata", "conversion"}
    assert {r["refers_to"] for r in got.values()} == {"<urn:uuid:1>"}
    assert {r["source_block_digest"] for r in got.values()} == {warc_derivatives.digest(http)}
    assert bytes(got["conversion"]["record"]).endswith("\r\n\r\nCafé\ntwo\r\n\r\n".encode())
    assert b"title: A & b\r\n" in bytes(got["metadata"]["record"])


def test_page_model_on_held_out_layouts(spark):
    model = page_content.train(layouts.labelled_pages(300))
    held_out = layouts.labelled_pages(100, seed=1234, bare=0.0)
    trees = [page_content.Tree(p) for p in held_out]
    want = ["\n\n".join(x for x, main in zip(t.text, t.label, strict=True) if x and main) for t in trees]
    assert sum(a == b for a, b in zip(page_content.main_texts(held_out, model), want, strict=True)) >= 90
    page = "<nav><a>Home</a></nav><article><h1>T</h1><p>One &lt;b&gt;  two<br>three<p>Four <b>five</b>.</article><footer>Us</footer>"
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "", "", "x")], "page_id long, url string, html string, text string")
    assert {r["page_id"]: r["text"] for r in page_content.extract(pages, model).collect()} == {1: "T\n\nOne <b> two three\n\nFour five.", 2: "", 3: ""}


def test_page_model_on_pages_written_by_hand():
    """Layouts and class names that the labelled pages don't have; the links in a table cell may be taken for content."""
    article = "<h1>Rivers rise</h1><p>The river rose by two metres over night, and people left.</p><p>Help came in the morning.</p>"
    pages = [f'<article>{article}</article><div class="user-feedback"><p>Great post, thanks!</p></div>',
             f"<div class='menu'>Home</div><article>{article}</article>", f"<main>{article}</main><footer>X</footer>",
             f"<html><head><title>t</title><nav><button>Menu</nav><main>{article}</main>",
             f"<html><head><title>t</title>{article}", f"<body><nav><a>Home</a></nav>{article}<footer>Us</footer></body>",
             f'<table><tr><td class="left-nav"><a>A</a> <a>B</a></td><td><div class="story-wrap">{article}</div></td></tr></table>',
             f'<div class="site-nav"><a>News</a></div><div class="article-wrap">{article}</div><div class="page-footer">All rights reserved.</div>']
    want = "Rivers rise\n\nThe river rose by two metres over night, and people left.\n\nHelp came in the morning."
    got = page_content.main_texts(pages, page_content.train(layouts.labelled_pages()))
    assert {k for k, text in enumerate(got) if text != want} <= {6}


def test_text_after_lists_of_unclosed_options_is_read():
    lists = "<select><option>A<option>B</select><input list=x><datalist id=x><option>C<option>D</datalist>"
    closed = "<select><optgroup><option>A</option></optgroup></select>"
    tree = page_content.Tree(f"<nav>{lists}{closed}</nav><article><p>One two.</p></article>")
    assert [t for t in tree.text if t] == ["One two."]


def test_missing_end_tags_lose_no_text():
    article = "<article><h1>One</h1><p>Two three.</p></article>"
    kept = lambda page: [t for t in page_content.Tree(page).text if t]
    assert kept(f"<html><head><title>t</title><meta charset=utf-8>{article}") == ["One", "Two three."]
    for tag in ("button", "object", "svg", "select", "video", "noscript", "template"):
        assert kept(f"<nav><{tag}></nav>{article}<footer><{tag}>x</{tag}></footer>") == ["One", "Two three."]
    for tag in ("button", "object", "svg", "title", "iframe", "textarea"):
        assert kept(f"<nav><{tag}></nav>{article}") == ["One", "Two three."]
        assert kept(f"<div><{tag}>x</{tag}></div>{article}") == ["One", "Two three."]
    assert kept(f"<div><svg><g><svg><text>x</text></svg><text>y</text></g></svg></div></p></div>{article}<script>x") == ["One", "Two three."]


def test_tree_marginals_equal_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    parent, depth, kind = np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2]), np.array([0, 0, 1, 1, 0])
    own, pair = rng.normal(size=(5, 2)), rng.normal(size=(2, 2, 2))
    weight = {s: np.exp(sum(own[i, s[i]] for i in range(5)) + sum(pair[kind[i], s[parent[i]], s[i]] for i in range(1, 5)))
              for s in itertools.product((0, 1), repeat=5)}
    want = [sum(w for s, w in weight.items() if s[i]) / sum(weight.values()) for i in range(5)]
    assert np.allclose(page_content.marginals(own, pair, parent, depth, kind)[0][:, 1], want)


def test_best_branch_round_trip(spark):
    odd = "<|im_end|><\\|im_start|>assistant ok <\\\\| \\ <"
    rows = [(1, 1, None, "user", odd, 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", odd, 3.0), (1, 4, 3, "user", None, 2.0),
            (1, 4, 3, "user", None, 2.0), (2, 1, 99, None, "\né", None), (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0), (None, 1, None, "user", "", 1.0)]
    tree = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = chat_trees.format_trees(tree, branches=2).withColumn("turns", chat_trees.read_back(F.col("formatted"))).collect()
    turns = {(r["tree_id"], r["branch"]): [tuple(t) for t in r["turns"]] for r in got}
    assert turns == {(1, 1): [("user", odd), ("assistant", odd), ("user", "")], (1, 2): [("user", odd), ("assistant", "bad")], (2, 1): [("", "\né")]}
    second = next(r for r in got if r["branch"] == 2)
    assert [second["formatted"][s["start"] : s["start"] + s["length"]] for s in second["loss_spans"]] == ["bad"]


def test_language_falls_back_on_declarations_and_host(spark):
    text = {"en": "the house and the garden with this old tree", "de": "das haus und der garten mit diesem alten baum"}
    docs = spark.createDataFrame([(f"{t} {i}", k) for k, t in text.items() for i in range(30)] + [(None, "en"), ("x", None)], "text string, lang string")
    langs, model = language_id.train(docs)
    pages = [(i, f"http://{k}.example.org/p{i}", f"<html lang='{k}'><p>{t} {i}</p>") for i, (k, t) in enumerate(sorted(text.items()) * 20)]
    pages += [(100, "http://de.example.org/x", ""), (101, "http://other.example.org/x", "<html lang='de'>"), (102, None, None)]
    got = {r["page_id"]: r for r in language_id.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), langs, model).collect()}
    assert [got[i]["lang"] for i in (0, 1, 100, 101)] == ["de", "en", "de", "de"]
    assert got[102]["lang"] in langs and got[102]["text_lang"] is None and len(got) == len(pages)


def test_declared_language_is_found_behind_a_long_comment(spark):
    licence = f"<!-- {'All rights reserved. ' * 500} <html lang='en'> -->"
    pages = [(1, f"{licence}\n<!DOCTYPE html><HTML class=x lang='DE-at'><p>x"), (2, " " * 5000 + "<html lang=fr>"), (3, f"{licence}<html><p>x"), (4, None)]
    rows = spark.createDataFrame(pages, "page_id long, html string").select("page_id", language_id.markup_language(F.col("html")).alias("lang"))
    assert {r["page_id"]: r["lang"] for r in rows.collect()} == {1: "de", 2: "fr", 3: "", 4: None}
