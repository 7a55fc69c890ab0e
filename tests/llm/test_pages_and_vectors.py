"""Page and vector operators against brute force, on small rows that include odd ones."""

import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm.pivots import near_duplicate_vectors
from emporia.llm.templates import main_text, main_texts, slots, uses_of
from emporia.llm.topk import top_matches
from emporia.llm.warc import archive_files, read_archives, write_archives

VECTORS = "vec_id long, embedding array<float>, label int, n_links string, rank string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 16)) / 5
    values[250:280] = values[3] * np.linspace(1, 2, 30)[:, None] + rng.normal(size=(30, 16)) / 200
    rows = [(i, [float(np.float32(x)) for x in v], 0, "x", "x") for i, v in enumerate(values)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0]]
    return rows + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]


def sound(rows):
    return [(i, np.array(v)) for i, v, *_ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()]


def test_near_duplicate_vectors(spark, vectors):
    vectors = [*vectors, *((2000 + i, vectors[i % 2 + 3][1], None, None, None) for i in range(40))]
    known = [(i, v / np.linalg.norm(v)) for i, v in sound(vectors) if v.any()]
    links = {i: [j for j, w in known if i != j and v @ w >= 0.95] for i, v in known}
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(vectors, VECTORS)).collect()}
    assert got.keys() == {r[0] for r in vectors}
    assert all(r.n_links <= len(links.get(i, ())) for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(map(len, links.values())) > 0
    assert {got[i].component_id for i in range(250, 280)} == {3}
    assert got[4].n_links == 20 and {got[i].component_id for i in range(2001, 2040, 2)} == {4}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    repeated = [(1, [1.0, 0.0], 0, "", ""), (1, [1.0, 0.0], 0, "", ""), (1, None, 0, "", ""), (None, [1.0, 0.0], 0, "", ""), (2, [0.0, 3.0], 0, "", "")]
    again = near_duplicate_vectors(spark.createDataFrame(repeated, VECTORS)).collect()
    assert sorted(map(str, again)) == sorted(f"Row(vec_id={i}, n_links={n}, component_id={i}, kept={k})" for i, n, k in [(1, 1, True), (1, 1, True), (1, 0, True), (None, 0, None), (2, 0, True)])
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_top_matches_are_exact(spark, vectors):
    table = spark.createDataFrame([*vectors, vectors[7]], VECTORS)
    known = [(i, np.floor(256 * v).astype(int)) for i, v in sound([*vectors, vectors[7]])]
    got = {}
    for r in top_matches(table, F.col("vec_id") % 10 == 0, block_rows=60, block_queries=9).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for i, v in known:
        if i % 10 == 0:
            best = sorted(((-int(v @ w), j) for j, w in known if j != i))[:5]
            assert got[i] == {n + 1: (j, -s) for n, (s, j) in enumerate(best)}
    assert top_matches(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


PAGE = (
    '<html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">menu</a></ul></nav>'
    '<div class="ad-3">buy</div>{open}<h1>Title {n}</h1><p><b>First&amp;  last<br><p>Second\n{n}</p><form>mail</form>'
    '<div class="comments"><p>reader</p></div>{close}<aside>more</aside><footer>&copy; host</footer>'
)


@pytest.fixture(scope="module")
def pages():
    kinds = [("<article>", "</article>"), ("<div id=story>", "</div>")]
    rows = [(10 * k + n, f"http://host{k}.example/{n}", PAGE.format(n=n, open=a, close=b), 1) for k, (a, b) in enumerate(kinds) for n in range(8)]
    long = "<p>" + "word &lt; " * 30_000
    return rows + [(90, None, None, 2), (91, "http://h.example/\n%", "", 3), (92, "", "plain &amp; simple", None), (93, "x", long, None), (None, "u", rows[0][2], None), rows[2]]


def test_main_text_leaves_out_what_surrounds_the_article(spark, pages):
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text int")).collect()
    assert len(got) == len(pages)
    texts = {r.page_id: r.text for r in got}
    for page in range(18):
        if page % 10 < 8:
            assert texts[page] == f"Title {page % 10}\nFirst& last\nSecond {page % 10}"
    assert (texts[90], texts[91], texts[92]) == ("", "", "plain & simple")
    assert texts[93] == " ".join(["word <"] * 30_000)


@pytest.mark.parametrize("start, end", [
    ('<body class="single has-sidebar">', ""),
    ('<body class="no-comments search share">', ""),
    ('<body><form id="page">', "</form>"),
    ('<body><div class="content-sidebar-wrap">', "</div>"),
])
@pytest.mark.parametrize("slot", [("<article>", "</article>"), ("<div id=story>", "</div>"), ('<article><div class="share-text">', "</div></article>")])
def test_wrappers_named_like_menus_keep_the_article(start, end, slot):
    story = "A long story about the sea and its ships. " * 9
    page = f'<html>{start}<nav><a href="/x">menu</a></nav>{slot[0]}<h1>Title</h1><p>{story}</p><p>End</p>{slot[1]}<div class="comments"><p>reader</p></div><footer>host</footer>{end}</body></html>'
    main = slots(uses_of(page, 1))
    assert main_text(page, main) == main_text(page, []) == f"Title\n{story.strip()}\nEnd"


def test_texts_that_all_pages_of_a_host_share_are_template(spark):
    page = "<html><body><article><h1>Title {n}</h1><p>Read us daily.</p>{story}<div>Printed in town.</div></article></body></html>"
    rows = [(n, "http://a.example/", page.format(n=n, story=f"<p>Story {n}</p>" * (1 + n % 3))) for n in range(30)]
    copied = page.format(n=0, story="<p>One story, copied.</p>")
    rows += [(100 + n, "http://copies.example/", copied) for n in range(12)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[n] == "\n".join([f"Title {n}"] + [f"Story {n}"] * (1 + n % 3)) for n in range(30))
    assert {got[100 + n] for n in range(12)} == {"Title 0\nRead us daily.\nOne story, copied.\nPrinted in town."}


def test_archives_round_trip(spark, pages):
    big = "<p>" + "same " * 300
    rows = [*pages, (200, "a", big, 1), (201, "b", big, 1), (202, "c", big, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), folder)
    assert {r.path.rpartition("/")[2] for r in archive_files(spark, folder).collect()} == {r.path.rpartition("/")[2] for r in files.collect()}
    for split in (700, 1 << 25):
        got = read_archives(files, split).collect()
        want = sorted((str(i), len(b := (h or "").encode()), hashlib.sha1(b).hexdigest()) for i, _, h, _ in rows)
        assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in got) == want
        later = {r.page_id: (r.record_type, r.refers_to) for r in got if r.page_id and r.page_id >= 200}
        assert later == {200: ("revisit", 202), 201: ("revisit", 202), 202: ("response", None)}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(empty, folder + "-none")).collect() == []
    assert main_texts(empty).collect() == []


RECIPE = (
    "<html><body><nav><a href=/>Home</a></nav><article><h1>Cake {n}</h1><p>Why cake {n} is good.</p><h2>Ingredients</h2><ul><li>Salt</li><li>{n} eggs</li></ul>"
    '<div class="social-history"><p>First baked in {n}.</p></div><blockquote class="comment"><p>Cook {n} liked it.</p></blockquote><h2>Method</h2><p>Bake for {n} minutes.</p>'
    '<p>Get our letter every week.</p><div class="comment-list"><p>Reader {n}</p></div></article><footer>The host</footer></body></html>'
)


@pytest.mark.parametrize("n_pages", [9, 12, 1000])
def test_what_articles_share_stays_and_notices_go(spark, n_pages):
    rows = [(n, f"http://cakes.example/{n}", RECIPE.format(n=n)) for n in range(n_pages)]
    for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        n = r.page_id
        expected = f"Cake {n}|Why cake {n} is good.|Ingredients|Salt|{n} eggs|First baked in {n}.|Cook {n} liked it.|Method|Bake for {n} minutes."
        notice = ["Get our letter every week."] if n_pages < 10 else []  # too few pages to tell it from the article
        assert r.text.split("\n") == expected.split("|") + notice
