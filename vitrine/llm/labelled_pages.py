"""Labelled web pages, built by rule, that the page model is trained on.

Their text is made up. ``data-main`` marks the element that holds the article;
``data-other`` marks elements inside it that are not part of it.
"""

from __future__ import annotations

from itertools import cycle

_LONG = ("The council met on Tuesday to settle the plans for the old harbour, and after three hours of debate "
         "it agreed to keep the warehouses, to widen the quay and to open a market there by next summer.")
_SHORT = cycle(["It rained.", "Nobody objected to that.", "Why now?", "The vote was close: nine to eight.", "Yes."])

#: Ways in which pages open the element that holds their article.
ARTICLE_ROOTS = [
    '<article data-main>', '<article class="post" data-main>', '<article id="story" class="entry" data-main>',
    '<main data-main>', '<div class="article-body" data-main>', '<div id="content" data-main>', '<div id="main" data-main>',
    '<div class="post-content" data-main>', '<section class="story text" data-main>', '<div class="entry" data-main>',
    '<div role="article" data-main>', '<div itemprop="articleBody" class="body" data-main>',
    '<div data-main>', '<section data-main>', '<div data-main>', '<div class="column" data-main>',
]
#: What the article's element hangs in.
WRAPPERS = ['<div class="wrapper">', "<div>", '<div class="content wrapper">', '<div id="page">', "<section>"]

#: Elements and class names of what stands around or inside an article without belonging to it.
OTHER_TAGS = ["nav", "header", "footer", "aside", "form"]
OTHER_NAMES = [
    "nav", "menu", "navbar", "breadcrumb", "header", "masthead", "footer", "sidebar", "widget", "ad", "ads",
    "advert", "advertisement", "banner", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup",
    "newsletter", "subscribe", "login", "signup", "search", "form", "comments", "comment", "reply", "disqus",
    "related", "recommended", "share", "social", "pagination", "tags", "copyright", "legal", "modal",
]


def _links(n: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(n)) + "</ul>"


def _paragraphs(n: int, seed: int) -> str:
    return "".join(f"<p>{_LONG if (seed + k) % 3 else next(_SHORT)}</p>" for k in range(n))


def _other(seed: int) -> str:
    """What menus, notices, comments and the like hold: links, headings, texts of any length."""
    level = 1 + seed % 3
    title = f"<h{level}>{next(_SHORT)}</h{level}>" if seed % 4 else ""
    listed = "<ul><li>Sign in to answer.</li><li>Prices may change.</li></ul>" if seed % 5 == 1 else ""
    return title + listed + (_links(3) if seed % 5 == 0 else _paragraphs(2 + seed % 4, seed))


def labelled_pages() -> list[str]:
    """A page for each name, with every kind of article and of surroundings in turn; some bare pages."""
    roots, wrappers, tags, pages = cycle(ARTICLE_ROOTS), cycle(WRAPPERS), cycle(OTHER_TAGS), []
    for i, name in enumerate(OTHER_NAMES):
        tag, inner, inner_tag = next(tags), OTHER_NAMES[(i * 7 + 3) % len(OTHER_NAMES)], OTHER_TAGS[2 + i % 3]
        text = _paragraphs(2 + i % 4, i) + f"<h{2 + i % 3}>{next(_SHORT)}</h{2 + i % 3}>" + _paragraphs(2, i + 1)
        if i % 3 == 0:
            text += "<ul><li>Bread, cheese and fish will be sold.</li><li>Entry is free.</li></ul>"
        title = "<h1>Harbour plans agreed</h1>"
        title = f"<header>{title}</header>" if i % 8 == 5 else title
        kind, opening = "id" if i % 4 == 1 else "class", next(roots)
        wrapper = next(wrappers)
        closing, wrapped = (f"</{x[1:].split()[0].rstrip('>')}>" for x in (opening, wrapper))
        pages.append(
            f"<body><{tag}>{_links(5) if i % 2 else _other(i)}</{tag}><div {kind}=\"{name}\">{_other(i + 1)}</div>"
            f'{wrapper}{opening}{title}{text}<div {kind}="{inner}" data-other>{_other(i + 2)}</div>'
            f"<{inner_tag} data-other>{_other(i + 3)}</{inner_tag}>"
            f'<div {kind}="{OTHER_NAMES[i * 11 % len(OTHER_NAMES)]}" data-other>{_other(i + 7)}</div>{closing}{wrapped}'
            f'<section class="{name}"><div class="{name}-item">{_other(i + 4)}</div><div>{_other(i + 6)}</div></section>'
            f"<footer><p>&copy; Harbour News</p></footer></body>")
        pages.append(f"<body data-main>{title if i % 3 else ''}{text if i % 2 else _paragraphs(1 + i % 3, i)}</body>")
    pages += [f"<body data-main>{text}</body>" for text in (next(_SHORT), _LONG[:100], _LONG * 3)]  # no elements at all
    return pages
