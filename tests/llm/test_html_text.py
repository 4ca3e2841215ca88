import pytest

from cardledger.llm import html_text

LONG = "This paragraph is long enough to belong to an article, as its words go on and on. "


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("   \n ", ""),
        ("<p>Only this", "Only this"),
        ("a &lt; b &amp;amp; c&nbsp;&eacute;", "a < b &amp; c é"),
        ("<html><head><title>T</title><style>p{}</style></head><body><article><h1>H</h1><p>One\n <b>t</b>wo<br>three<p>Four</article><footer>F</footer>", "H\nOne two three\nFour"),
        ("<script>var t='</p>';</script><!-- <p>no</p> --><p>yes</p><script>unclosed", "yes"),
        ("<nav><ul><li>menu</ul></nav><header>top</header><aside><div>side</div></aside><form><p>sign up</p></form><p>text</p>", "text"),
        ("<main><p>a</p><div class='ad-box'><div>buy</div> now</div><p>b</p><section id=comments><p>c</p></section></main>", "a\nb"),
        ("<article><p class=notice>cookies<p>text</p></article>", "text"),
        ('<p title="a > b">quoted</p><p title="open>unbalanced</p>', "quoted\nunbalanced"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ],
)
def test_pages(page, text):
    assert html_text.main_text(page) == text


def test_surge_and_dive_without_an_article_element():
    menu = "".join(f"<div><a href=/{i}>Section {i}</a></div>" for i in range(30))
    page = f"<body>{menu}<h2>Headline</h2><p>{LONG}</p><p>Short.</p><p>{LONG * 3}</p>{menu}<div>&copy; us</div></body>"
    assert html_text.main_text(page) == "\n".join(["Headline", LONG.strip(), "Short.", (LONG * 3).strip()])


@pytest.mark.parametrize(
    "wrapped",
    [
        "<div class=content-sidebar-wrap><main>{}</main><div class=sidebar>side</div></div>",
        "<div class='page no-sidebar'><div>{}</div></div>",
        "<form action=/page.aspx><div class=menu-open><article>{}</article></div></form>",
        "<div id=has-comments><article>{}</article><div id=comments><div>" + LONG * 4 + "</div></div></div>",
    ],
)
def test_wrappers_named_after_something_else_keep_the_article(wrapped):
    assert html_text.main_text(wrapped.format(f"<p>{LONG}</p><p>{LONG}</p>")) == f"{LONG.strip()}\n{LONG.strip()}"


@pytest.mark.parametrize("article", ["<article><p>{}</p></article>", "<div class=post><p>{}</p></div>"])
@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><div class=has-sidebar>{}</div></body>"])
def test_comments_longer_than_the_article_are_left_out(article, around):
    comments = f"<div id=comments><article class=comment-body><p>{LONG * 20}</p></article><div><p>{LONG * 20}</p></div></div>"
    assert html_text.main_text(around.format(article.format(LONG * 2) + comments)) == (LONG * 2).strip()


def test_teasers_in_article_elements_do_not_replace_the_text():
    cards = "".join(f"<article><a href=/{i}>Story {i}</a><p>Read on.</p></article>" for i in range(5))
    page = f"<body><div class=text><p>{LONG * 5}</p><p>{LONG}</p></div><div class=more>{cards}</div></body>"
    assert html_text.main_text(page) == f"{(LONG * 5).strip()}\n{LONG.strip()}"


@pytest.mark.parametrize("part", ["{}", "<p>{}</p>", "<section><p>{}</p></section>", "<div class=part><p>{}</p><p>End.</p></div>"])
def test_lists_of_links_do_not_end_the_article(part):
    links = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(5))
    page = f"<body><div>{part.format(LONG * 12)}<ul>{links}</ul>{part.format(LONG * 2)}</div><ul>{links}</ul></body>"
    text = html_text.main_text(page).split("\n")
    assert [x for x in text if x != "End."] == [(LONG * 12).strip(), *(f"Link {i}" for i in range(5)), (LONG * 2).strip()]


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_ids_made_from_headings_do_not_hide_text(article):
    body = (
        f"<p>{LONG}</p><h2 id=search>Search</h2><p>{LONG}</p><section id='related-work'><h2>Related work</h2><p>{LONG}</p></section>"
        f"<section id=comments><h2>Comments</h2><p>{LONG * 9}</p></section><section id=related><h3>Related</h3><a href=/>{LONG}</a></section>"
    )
    assert html_text.main_text(article.format(body)).split("\n") == [LONG.strip(), "Search", LONG.strip(), "Related work", LONG.strip()]


def test_table(spark):
    rows = [(1, "u", "<article><p>Añb 😀</p></article>", "x"), (1, "u", "<article><p>Añb 😀</p></article>", "x"), (None, None, None, None), (2, "v", f"<p>{LONG * 3000}</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    out = html_text.with_main_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    assert [tuple(r) for r in out.collect()] == [(1, "u", "Añb 😀", 5)] * 2 + [(None, None, "", 0), (2, "v", (LONG * 3000).strip(), len(LONG) * 3000 - 1)]
    assert html_text.with_main_text(pages.limit(0)).collect() == []
