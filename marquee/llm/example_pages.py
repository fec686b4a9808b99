"""Labelled example pages, invented for fitting the weights of main text extraction.

Every page sets an article among the things that surround articles on the web,
in the forms in which pages usually mark them up.
"""

from __future__ import annotations

from collections.abc import Iterator

ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div>{}</div>", "{}",
    '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post-body">{}</div>',
    '<div class="entry-content">{}</div>', '<section class="article-text">{}</section>', '<div class="story">{}</div>',
    '<div id="page"><div class="row"><section>{}</section></div></div>', '<div class="wrapper container">{}</div>',
)
OTHERS = (
    "<nav>{}</nav>", "<header>{}</header>", "<footer>{}</footer>", "<aside>{}</aside>", "<form>{}</form>", "<menu>{}</menu>",
    "<dialog>{}</dialog>", "<ul><li><a href='/a'>{}</a></li></ul>",
)
#: Words in the class, id or role of elements that are no part of an article.
OTHER_NAMES = (
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "author-box", "banner", "breadcrumb",
    "breadcrumbs", "byline", "comment", "comments", "commentlist", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright",
    "disclaimer", "discussion", "disqus", "dropdown", "feedback", "footer", "gdpr", "header", "legal", "login", "masthead",
    "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "outbrain",
    "overlay", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "reply",
    "respond", "responses", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored",
    "subscribe", "subscription", "taboola", "tags", "teaser", "toolbar", "topbar", "warning", "widget", "widgets",
)


def labelled_pages() -> Iterator[tuple[str, str]]:
    """Pairs of a page and its main text."""
    first, second = "A first paragraph tells what happened", "A second one tells why"
    others = [*OTHERS, *(f'<div class="{name}">{{}}</div>' for name in OTHER_NAMES)]
    for number, other in enumerate(others):
        for article in ARTICLES[number % 2::2]:
            noise = other.format("Something else entirely")
            body = f"<h1>Title {number}</h1><p>{first}</p>{{}}<ul><li>A point</li></ul><table><tr><td>9</td></tr></table><p>{second}</p>"
            text = f"Title {number}\n{first}\nA point\n9\n{second}"
            yield f"<body>{noise}{article.format(body.format(''))}{noise}</body>", text
            if "<li><a" not in noise or not article.startswith(("<article", "<main")):  # an article may list its sources
                yield f"<body>{article.format(body.format(noise))}</body>", text
    for article in ARTICLES[:3]:
        yield f"<body><div>Something else entirely</div>{article.format(f'<p>{first}</p>')}<p>Something else entirely</p></body>", first
