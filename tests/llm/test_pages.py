"""Main text of pages: what the markup says, and what the comparison of pages decides."""

import random

import pytest

from postpulse.llm import pages

SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(("html", "lines"), [
    ('<p>see <a href="/find?id=search">the results</a> here', ["see the results here"]),
    ('<h2 id="related-work">Related work</h2><p>x', ["Related work", "x"]),
    ('<p class="notice">Note<p>first<p>second', ["first", "second"]),
    ('<p>a <svg class="i"/> b<p>c', ["a b", "c"]),
    ('<ul><li class=ad>Buy<ul><li>this</ul><li>real</ul><p>end', ["real", "end"]),
    ('<div class="site-footer">Imprint</div><div class="cookie-talk">Baking</div>', ["Baking"]),
    ("<p>a<script>if (x) '</p><p>'</script>b", ["ab"]),
])
def test_lines_of_an_article(html, lines):
    assert pages.page_lines(f"<nav>Home</nav><article>{html}</article>") == (lines, [])


def test_longest_common_subsequence():
    def length(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        places = pages.shared_places(a, b)
        left = iter(b)
        assert places == sorted(set(places)) and len(places) == length(a, b) and all(a[i] in left for i in places)


def test_template_goes_however_the_table_is_partitioned(spark):
    def story(i):
        return f"Story number {i} tells of {i * i} things"

    rows = [(i, f"http://a.org/{i:03}", f"<div>The best site</div><p>{story(i)}</p><div>All rights reserved</div>") for i in range(40)]
    copied = "A long story that several addresses of this site show, word for word and line for line"  # only copies as next neighbours
    rows += [(100 + i, f"http://b.org/{i}", f"<div>Top</div><p>{copied}</p><p>{i}</p>") for i in range(8)]
    rows += [(200, "http://b.org/z", "<div>Top</div><p>Something else</p>"), (300, "http://c.org/", "<p>Alone</p>"), (301, None, None), (301, None, None)]
    wanted = {i: story(i) for i in range(40)} | {100 + i: f"{copied}\n{i}" for i in range(8)} | {200: "Something else", 300: "Alone", 301: ""}
    table = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 40):
        found = pages.main_text(table.repartition(parts)).collect()
        assert len(found) == len(rows) and {r["page_id"]: r["text"] for r in found} == wanted


def test_articles_are_compared_too(spark):
    def page(i, rest=""):
        return f"<article><p><a href='/series'>All parts of the series</a></p><p>Part {i} tells of {i * i} things</p><p>Free to copy</p>{rest}</article>"

    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(5)]
    rows += [(5, "http://a.org/5", page(5, "<p>See <a href='/6'>the next part</a></p>")), (6, "http://b.org/", page(6))]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = {i: f"Part {i} tells of {i * i} things\nFree to copy" for i in range(6)}
    wanted[5] += "\nSee the next part"
    assert found == wanted | {6: "All parts of the series\nPart 6 tells of 36 things\nFree to copy"}  # nothing to compare with


def test_no_pages(spark):
    assert pages.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
