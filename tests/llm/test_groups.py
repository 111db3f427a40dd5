"""Near copies, vectors, rankings, pages and the pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from platewatch.llm import page_text, quality_ranking, simhash, vector_search
from platewatch.session import read_table


def _components(codes, max_distance):
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(codes):
        for j in range(i):
            if (int(a) ^ int(codes[j])).bit_count() <= max_distance:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(codes))]


@pytest.mark.parametrize("max_bucket", [20_000, 30])
def test_close_codes_connect_every_close_pair(spark, max_bucket):
    draw = np.random.default_rng(3)
    codes = {0, 1, 3, 2 ** 64 - 1}
    for center in draw.integers(0, 2 ** 64, 12, dtype=np.uint64):
        for _ in range(40):
            code = int(center)
            for bit in draw.integers(0, 64, draw.integers(0, 5)):
                code ^= 1 << int(bit)
            codes.add(code)
    codes = np.array(sorted(codes), np.uint64)
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    links = simhash.close_codes(frame, 2, max_bucket).collect()
    place = {int(c): i for i, c in enumerate(codes)}
    assert all((link.a, link.b) != (link.b, link.a) for link in links)
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for link in links:
        low, high = sorted((find(place[link.a % 2 ** 64]), find(place[link.b % 2 ** 64])))
        root[high] = low
    assert [find(i) for i in range(len(codes))] == _components(codes, 2)


def test_fingerprint_by_its_definition():
    text = "The cat\tsat on THE mat and the cat sat on it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == expected
    assert simhash.fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(" \n", 3) == 0


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "same text of some words"), (2, "Same  text of some WORDS"), (2, "Same  text of some WORDS"), (9, None), (7, ""), (8, "other")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component_id int")
    found = simhash.near_duplicates(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(2, 2), (2, 2), (5, 2), (7, 7), (8, 8), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (300, 10)).astype(float)  # small whole numbers, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 5), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (904, []), (None, [1.0] * 10)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame.where("vec_id % 20 = 0 or vec_id >= 900"), frame, k=5, block_rows=70).collect()
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == query)
        assert own == [(k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert vector_search.top_k(frame.limit(0), frame).count() == 0
    # A repeated row is another row; one with the query's id but another vector is too.
    repeated = spark.createDataFrame([(0, [2.0]), (0, [2.0]), (0, [1.0]), (1, [1.5])], "vec_id long, embedding array<double>")
    ranked = vector_search.top_k(repeated.where("embedding[0] > 1.8"), repeated, k=2).collect()
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in ranked) == [(0, 1, 0, 4.0)] * 2 + [(0, 2, 1, 3.0)] * 2
    assert [r.rank for r in vector_search.top_k(frame.where("vec_id = 0"), frame.where("vec_id < 3")).collect()] == [1, 2]


def test_quality_ranking_learns_from_every_labelled_text(spark):
    # Made-up texts: shouting is bad, but for 3 in 100 labels.
    draw = np.random.default_rng(4)
    rows = []
    for i in range(1500):
        loud = draw.random() < 0.4
        words = ["".join(draw.choice(list("abcdefg. 1!"), 6)) for _ in range(int(draw.integers(3, 30)))]
        text = " ".join(w.upper() if loud and draw.random() < 0.7 else w for w in words)
        rows.append((i, text, int(loud == (draw.random() < 0.03))))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_ranking.train_ranking(table, table)
    features = np.array([quality_ranking.text_features(text) for _, text, _ in rows])
    good = np.array([quality == 1 for *_, quality in rows])
    # In memory each text is weighed against each; the groups may only cost the last digits.
    want = quality_ranking.fit_ranking(features, good)
    np.testing.assert_allclose(model.mean, features.mean(axis=0))
    np.testing.assert_allclose(model.score(features, 0.3), want.score(features, 0.3), atol=5e-4)
    np.testing.assert_allclose(model.cut, np.quantile(model.strength(features), np.mean(~good)), atol=1e-9)


def test_quality_ranking_on_held_out_labels(spark, sf_mid):
    docs, labels = (read_table(spark, sf_mid, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_ranking.train_ranking(docs, labels.where(~held_out))
    scored = quality_ranking.score_texts(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    assert ((scored["predicted"] == 1) == (scored["quality"] == 1)).mean() > 0.9
    good, bad = (scored.loc[scored["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_ranking.score_texts(odd, model).collect())


def test_ranking_without_both_labels():
    model = quality_ranking.fit_ranking(np.ones((3, len(quality_ranking.FEATURES))), np.array([True] * 3))
    assert model.score(np.zeros((1, len(quality_ranking.FEATURES))), 0.3).round(6).tolist() == [0.3]


PAGE = ("<html><head><title>t</title><script>var x='<p>no</p>'</script></head><body><nav><li>Home</ul></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<aside>Side</aside><div id=comments>Nice</div>"
        "<footer>&copy; us</footer></body>")


def test_page_text(spark):
    article = "<article><header>By me</header><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four<br>five<form>x</form></article>"
    pages = {"http://a.example/1": PAGE.format(article), "http://a.example/2": PAGE.format("<div><p>No article</div>"),
             "http://a.example/3": "", "http://a.example/4": None, "no host": "plain &lt;text&gt;", "http://a.example/5": "<p>cut <a hre"}
    for i in range(6):  # a host whose pages share one text outside any article
        pages[f"http://B.example/{i}"] = PAGE.format(f"<div><h4>Our little shop</h4><p>Story {i}</p></div>")
    docs = spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(pages.items())],
                                 "page_id long, url string, html string, text string")
    found = {r.url: r.text for r in page_text.extract_text(docs).collect()}
    assert found["http://a.example/1"] == "A & B One two three Four five"
    assert found["http://a.example/2"] == "No article"
    assert found["http://a.example/3"] == found["http://a.example/4"] == ""
    assert found["no host"] == "plain <text>" and found["http://a.example/5"] == "cut"
    assert found["http://B.example/3"] == "Story 3"


def test_scripts_end_at_their_own_end_tag():
    page = "<script>for(i=0;i<n;i++)f(i)</script><p>Story</p><STYLE>a<b</STYLE ><p>goes on</p><script>x='</scripts>'</script>.<script>a<b"
    assert [text for _, _, text in page_text.blocks(page)] == ["Story", "goes on", "."]


def test_copies_of_a_page_keep_their_text(spark):
    page = PAGE.format("<div><h4>A heading</h4><p>The only paragraph</div>")
    docs = spark.createDataFrame([(i, f"http://c.example/{i}", page) for i in range(6)], "page_id long, url string, html string")
    assert {r.text for r in page_text.extract_text(docs).collect()} == {"A heading The only paragraph"}


def _extracted(spark, pages):
    docs = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_text(docs).orderBy("page_id").collect()]


def test_names_of_page_wrappers_do_not_hide_the_article(spark):
    story = "<h1>Title</h1><p>The story is long enough to be most of the page.</p>"
    menu = "<div class=menu><ul><li>Home, sweet home, and many more places<li>Elsewhere, and still more of them to see</ul></div>"
    comments = "<div class=comments><p class=comment>So true</p><p class=comment>I don't think so</p></div>"
    card = "<div class=related><article>Read next</article></div>"
    pages = [f"<body class='has-sidebar'>{menu}<article>{story}</article>{comments}",
             f"<body><form id=aspnetForm>{menu}<div class=content>{story}</div>{comments}</form>",
             f"<div class='layout with-sidebar'>{menu}<div>{story}</div>{comments}{card}</div>",
             f"<div class=with-sidebar><article>{story}</article></div><div class=comments>{'<p class=comment>Well</p>' * 90}</div><div>Us</div>",
             f"<form><main>{story}</main></form>",
             f"<article>{story}</article><footer>{'<p>All rights reserved, and more of the kind</p>' * 9}</footer>"]
    found = _extracted(spark, [(f"http://{i}.example/", page) for i, page in enumerate(pages)])
    assert found == ["Title The story is long enough to be most of the page."] * len(pages)


def test_articles_lose_adverts_and_comments_but_nothing_else(spark):
    parts = [("<h2 class='section-header'>Background</h2>", "Background"), ("<p class=social>Social life</p>", "Social life"),
             ("<div class='related-work'>Others found</div>", "Others found"), ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
             ("<ul><li>First</li><li>Second</li></ul>", "First Second"), ("<div id=disqus_thread><p>Nice</p></div>", ""),
             ("<section class=feedback>So true</section>", ""), ("<span class=advert>Buy <b>now</b></span>", ""), ("<form>Your name</form>", "")]
    story = "A long enough story, told at some length"
    found = _extracted(spark, [(f"http://{i}.example/", PAGE.format(f"<article><p>{story}</p>{html}<p>The end</p></article>"))
                               for i, (html, _) in enumerate(parts)])
    assert found == [" ".join(filter(None, [story, text, "The end"])) for _, text in parts]


def test_template_of_a_host_finds_the_article_without_names(spark):
    # On the pages of one host only their common structure tells that the last box, longer on one page, isn't the article.
    pages = []
    for i in range(8):
        story = "".join(f"<p>Paragraph {n} of story {i} goes on for some time</p>" for n in range(1 + i % 4))
        box = f"<div class=x3><span>Offer {i}</span>{' and much more of it' * (20 if i == 0 else 0)}</div>"
        pages.append((f"http://h.example/{i}", f"<div class=x1>Us</div><div class=x2><h1>Story {i}</h1>{story}<p>Tell your friends</p></div>{box}"))
    texts = _extracted(spark, pages)
    for i, text in enumerate(texts):
        assert text == " ".join([f"Story {i}", *(f"Paragraph {n} of story {i} goes on for some time" for n in range(1 + i % 4))])


def test_no_pages_and_odd_columns(spark):
    assert _extracted(spark, []) == []
    odd = spark.createDataFrame([(1, None, "<p>a", 1, 2), (1, None, "<p>a", 1, 2), (None, None, None, 3, 4)],
                                "page_id long, url string, html string, host int, part int")
    assert sorted(r.text for r in page_text.extract_text(odd).collect()) == ["", "a", "a"]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(None, "a tale of one ship and its crew"), (5, "the second text about quite another thing"), (None, "copied words stand here twice or more"),
            (7, "copied words stand here twice or more"), (7, "copied words stand here twice or more"), (None, "nameless copies of a row without id"),
            (None, "nameless copies of a row without id"), (5, "same id but a text of its own, unlike all others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:2], rows[3], *rows[6:]], key=str)


def test_pipeline_stages_keep_the_documents_table(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf_small).toPandas(), docs.schema)
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() == before
    assert os.environ["TOKENIZER_DIR"] and packed.where("length > 4096").count() == 0
