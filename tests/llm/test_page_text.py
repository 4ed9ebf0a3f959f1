"""Main text of small pages made up for the tests."""

from __future__ import annotations

import pytest

from cohortkit.llm.page_text import extract, main_text, parse, subtree_hashes


def text_of(page: str, template=()) -> str:
    pieces, elements = parse(page)
    return main_text(pieces, elements, subtree_hashes(pieces, elements), set(template))


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a\n  b<br>c</p><p>d", "a b c\nd"),
    ("<title>T</title><body><nav>menu</nav><article><h1>Head</h1><p>One <b>two</b>three.<p>x &lt; y &copy</article>tail", "Head\nOne twothree.\nx < y ©"),
    ("<article><p>In<div class='comments'><p>reader</div><aside>side</aside><p>end</article><footer>f</footer>", "In\nend"),
    ("<script>if (a</b) {}</script><style>p{}</style><p>kept<!-- no <p> --></p><div class=\"x ad\">buy</div>", "kept"),
    ("<p><b>Head<br><p>Text</p><p>cut off <a href=\"x", "Head\nText\ncut off"),
    ("<main>m</main><div>other</div>", "m"), ("<p title='a > b'>q</p></div></p>", "q"), ("<!-- open", ""), ("a<b>c</b>", "ac"),
])
def test_text(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("page", [
    '<main class="with-sidebar"><p>t</main>', '<div id="page" class="no-sidebar"><p>t</div>', '<article class="social-science">t</article>',
    '<div class="share-price">t</div>', '<article class="notice">t</article>', '<div class="widget"><section><main>t</main></section></div>',
    '<p>t</p><div class="site_footer">f</div><div class="x Share-Buttons">s</div>'])
def test_names_delete_only_what_they_name(page):
    assert text_of(page) == "t"


def test_long_and_deep_pages_take_linear_time():
    assert text_of("<div>" * 20_000 + "x") == "x"
    assert text_of("<p>y" * 50_000).count("y") == 50_000
    assert text_of('<a b="' * 20_000) == ""


def test_subtrees_that_recur_on_a_host_go(spark):
    shared = "<div>Read our <b>terms</b></div>"
    rows = [(i, f"https://Site.example/{i}", f"<p>same</p>{shared}<div>own {i}</div>", 0) for i in range(5)]
    rows += [(9, "https://other.example/", f"<p>same</p>{shared}", 0), (10, None, None, 0), (None, "https://site.example/n", shared, 0),
             (4, "https://Site.example/4", f"<p>same</p>{shared}<div>own 4</div>", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id is None, r.page_id or 0, r.text) for r in extract(df).collect())
    assert got == sorted([(False, i, f"same\nown {i}") for i in (0, 1, 2, 3, 4, 4)] + [
        (False, 9, "same\nRead our terms"), (False, 10, ""), (True, 0, "Read our terms")])
    assert extract(df.where("false")).count() == 0


def test_chance_repeats_and_copied_articles_stay(spark):
    menu = "<div>Our shops</div>"
    rows = [(i, "http://large.example/", f"{menu}<article><p>own {i}</p>{'<ul><li>yes</ul>' if i < 6 else ''}</article>") for i in range(200)]
    rows += [(200 + i, "http://small.example/", f"{menu}<div><p>A text published</p></div><div><p>more than once</p></div>") for i in range(6)]
    rows += [(300 + i, "http://marked.example/", f"{menu}<article><h1>Head</h1><section>One body</section></article>") for i in range(6)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"own {i}\nyes" if i < 6 else f"own {i}" for i in range(200)}
                   | {200 + i: "A text published\nmore than once" for i in range(6)}
                   | {300 + i: "Head\nOne body" for i in range(6)})


def test_comments_and_teasers_marked_as_articles(spark):
    post = "<article class='post'><h1>Title</h1><p>The post.</p></article>"
    comment = "<article class='comment-body'><p>First comment, longer than the post itself.</p></article>"
    assert text_of(f"<main>{post}<div class='comments-area'><ol><li>{comment}</li></ol></div></main>") == "Title\nThe post."
    assert text_of(f"{post}{comment}<article class='teaser'><h2>Read on</h2></article>") == "Title\nThe post."
    # The only article is the page's own, whatever stands around it.
    assert text_of("<div class='related'><article class='comment'><p>All there is.</p></article></div>") == "All there is."


def test_page_wrapped_in_a_form(spark):
    search = "<form action='/find'><label>Search the site</label></form>"
    body = "<div><p>Long text of the page.</p><p>More of it.</p></div>"
    assert text_of(f"<body><form id='page'><nav>Menu</nav>{body}</form></body>") == "Long text of the page.\nMore of it."
    assert text_of(f"<body><form><nav>Menu</nav><article>{body}</article></form></body>") == "Long text of the page.\nMore of it."
    assert text_of(f"<body>{search}{body}<form class='newsletter'>Subscribe to our letter, which comes each week</form></body>") == "Long text of the page.\nMore of it."
