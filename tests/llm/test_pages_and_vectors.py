"""Web pages, archives and vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trajframe.llm import extract, neighbours, warc


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; more", "no markup & more"),
        ("<nav><a href=x>menu</a></nav>", ""),
        ("<article><h1>T</h1><p><b>one<br>two.<p>\n three \n <form>f</form><aside>s</aside></article><footer>f</footer>", "T\none two.\nthree"),
        ("<script>var a='</p><p>x';</script><p>text<!-- <p>no -->", "text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<body><div><div class='side-menu'><a>a</a></div><div><p>A long first paragraph, it says.</p><p>b</p></div><div id=comments><p>nice</p></div></div>", "A long first paragraph, it says.\nb"),
    ],
)
def test_main_text(html, text):
    assert extract.main_text(html) == text


STORY = "<p>It was a long day at the harbour, and nobody had seen the ferry.</p>" * 3
TOLD = "\n".join(["It was a long day at the harbour, and nobody had seen the ferry."] * 3)


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='layout has-sidebar'><article>{STORY}</article><div class=sidebar>s</div></div>",
        f"<body class=has-header><form><div>{STORY}</div><div class=share>s</div></form>",
        f"<div class='row with-ads'>{STORY}</div><div class=ads>s</div>",
        f"<main><div class=has-sidebar><article>{STORY}</article><div id=comments>{'<p>I liked it, too.' * 30}</div></div></main>",
        f"<main><div>{STORY}</div><div class=related><article>Another story</article></div></main>",
    ],
)
def test_wrappers_named_like_clutter(html):
    assert extract.main_text(html) == TOLD


def test_names_of_headings_and_other_attributes_are_no_clutter():
    html = (
        "<body><header>Site</header><article><header class='article-header'><h1>Title</h1></header><h2 id='social-life'>Social life</h2>"
        "<p data-id='share-7'>Shared.</p><h2 id='search'>Search for survivors</h2><p>Found.</p><div id='share'>Share this</div></article></body>"
    )
    assert extract.main_text(html) == "Title\nSocial life\nShared.\nSearch for survivors\nFound."


@pytest.mark.parametrize("around", ["{}", "<nav><a href=x>menu</a> <a href=y>more</a></nav>{}<div><a href=z>About us</a></div><footer>f</footer>"])
def test_article_in_several_blocks(around):
    html = around.format(f"<div><div>{STORY}</div>Then <b>the ferry</b> came, <a href=f>late</a>.<div>{STORY}<p>It came at ten.</div><section>{STORY * 2}</section></div>")
    assert extract.main_text(html) == "\n".join([TOLD, "Then the ferry came, late.", TOLD, "It came at ten.", TOLD, TOLD])


def test_archive_round_trip(spark):
    rows = [(k, f"https://www.site{k % 5}.example.org/p/{k % 7}#top", f"<p>{k % 11}\r\n\r\n\xe9</p>") for k in range(300)]
    rows += [(300, None, None), (301, "not a url", ""), (301, "not a url", ""), (None, "http://[bad", "only here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages)
    read = warc.read_records(warc.find_records(archive, pages)).collect()
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    want = [(p, "response" if p is None or last[h or ""] == p else "revisit", len((h or "").encode()), warc.payload_digest((h or "").encode()), None if p is None or last[h or ""] == p else last[h or ""]) for p, _, h in rows]
    assert sorted(map(str, want)) == sorted(str((r.page, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to)) for r in read)
    assert {r.payload for r in read if r.record_type == "response"} == set(last)
    one = warc.read_records(warc.find_records(archive, pages.where("page_id = 17"))).collect()
    assert [(r.page, r.url) for r in one] == [(17, "https://www.site2.example.org/p/3#top")]
    assert warc.read_records(warc.find_records(warc.write_archive(pages.limit(0)), pages.limit(0))).count() == 0


def test_blocks_of_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 5)
    pages = spark.createDataFrame([(k, "http://a.example/same" if k % 2 else f"http://b.example/{k}", str(k)) for k in range(80)], "page_id long, url string, html string")
    archive = warc.write_archive(pages)
    assert len(archive.directory) >= 10
    assert sorted(r.page for r in warc.read_records(warc.find_records(archive, pages)).collect()) == list(range(80))


def test_neighbours_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 200)
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16))
    x = centres[random.integers(0, 20, 2000)] + 0.3 * random.normal(size=(2000, 16))
    x[100:400] = x[100]  # a large group of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (None, [1.0] * 16), (20, x[20].tolist())]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = x @ x[query]
        assert list(group["rank"]) == list(range(1, 11)) and np.allclose(scores[group.vec_id], group.score)
        assert sorted(zip(-group.score, group.vec_id)) == list(zip(-group.score, group.vec_id))
        best = [k for k in np.lexsort((np.arange(2000), -scores.round(9))) if k != query][:10]
        hits += len(set(best) & set(group.vec_id))
    assert found.query_id.nunique() == 100 and hits >= 0.9 * 1000


def test_parts_of_near_copies_are_cut_into_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "PART_ROWS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20, raising=False)
    whole, log = neighbours.whole_groups, str(tmp_path / "sizes")

    def watched(batches, keys):
        for table in whole(batches, keys):
            if "asks" in table.column_names:
                with open(log, "a") as file:
                    file.writelines(f"{n}\n" for n in table.group_by(keys).aggregate([([], "count_all")])["count_all"].to_pylist())
            yield table

    monkeypatch.setattr(neighbours, "whole_groups", watched)
    random = np.random.default_rng(2)
    x = random.normal(size=(1500, 16))
    x[:700] = x[0] + 1e-3 * random.normal(size=(700, 16))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=5).toPandas()
    with open(log) as file:
        assert max(map(int, file)) < 2 * (100 + 20)
    for query, group in found[found.query_id < 700].groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        assert list(group.sort_values("rank").vec_id) == list(np.argsort(-scores)[:5])


def test_search_goes_on_where_parts_hold_too_few(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 10)
    monkeypatch.setattr(neighbours, "WANTED_RECALL", 0.05)
    x = np.random.default_rng(3).normal(size=(600, 8))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 60


def test_neighbours_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
