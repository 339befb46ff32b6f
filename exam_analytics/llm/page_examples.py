"""Labelled example pages that the main-text model is trained on by default.

The pages are invented. Each puts an article between menus, notices, adverts, forms,
reader comments and other parts around it, in layouts drawn from the lists below, and
comes with the text that an extractor should return.
"""

from __future__ import annotations

import random

#: Elements that hold an article, outermost first.
ARTICLES = (
    ["article"], ["main", "article"], ["main"], ["div content", "article"], ["div main-content"],
    ["div post", "div entry-content"], ["section article", "div article-body"], ["div story"],
    ["div container", "div post-content"], ["div wrapper", "main", "div text"],
)
#: Parts around an article or inside it, each with the kind of its content.
AROUND = (
    ("nav", "links"), ("nav menu", "links"), ("div navbar", "links"), ("ul menu", "items"),
    ("div breadcrumbs", "links"), ("div pagination", "links"), ("header", "short"),
    ("header site-header", "links"), ("div header", "short"), ("div top-bar", "links"),
    ("footer", "short"), ("footer site-footer", "links"), ("div footer", "short"),
    ("div copyright", "short"), ("aside", "prose"), ("aside sidebar", "links"),
    ("div sidebar", "prose"), ("div widget", "links"), ("div related", "links"),
    ("section related-posts", "links"), ("div recommended", "links"), ("div ad", "short"),
    ("div ads", "short"), ("div advert", "short"), ("div advertisement", "prose"),
    ("div sponsored", "prose"), ("div promo", "short"), ("div banner", "short"),
    ("div cookie-notice", "prose"), ("div cookie-banner", "form"), ("div notice", "prose"),
    ("div consent", "form"), ("div alert", "short"), ("div popup", "form"), ("div modal", "form"),
    ("form", "form"), ("form search", "form"), ("div newsletter", "form"),
    ("div subscribe", "form"), ("div login", "form"), ("div share", "links"),
    ("div social", "links"), ("div tags", "links"),
)
COMMENTS = ("section comments", "div comments", "div comment-list", "ol commentlist",
            "div discussion", "div replies", "div disqus-thread", "section responses", "ul comment")

PAGES = 600


def example_pages(seed: int = 1) -> list[tuple[str, str]]:
    """Pages as pairs of HTML and main text."""
    rng = random.Random(seed)
    return [_page(rng) for _ in range(PAGES)]


def _element(name: str, content: str) -> str:
    tag, _, names = name.partition(" ")
    kind = ("id", "class")[len(content) % 3 > 0]
    return f'<{tag} {kind}="{names}">{content}</{tag}>' if names else f"<{tag}>{content}</{tag}>"


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
             for _ in range(rng.randrange(least, most))]
    return " ".join(words).capitalize() + rng.choice(["", ".", ".", "."])


def _part(rng: random.Random, kind: str) -> str:
    if kind == "prose":
        return "".join(f"<p>{_words(rng, 3, 60)}</p>" for _ in range(rng.randrange(1, 4)))
    if kind == "short":
        return rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>"]).format(
            _words(rng, 1, 14))
    if kind == "form":
        return f"<label>{_words(rng, 1, 5)}</label><input><button>{_words(rng, 1, 3)}</button>"
    links = [f'<a href="/">{_words(rng, 1, 5)}</a>' for _ in range(rng.randrange(2, 8))]
    if kind == "items" or rng.random() < 0.5:
        items = "".join(f"<li>{link}</li>" for link in links)
        return items if kind == "items" else f"<ul>{items}</ul>"
    return " ".join(links)


def _page(rng: random.Random) -> tuple[str, str]:
    blocks, kept = [], []
    for i in range(rng.randrange(2, 14)):
        text = _words(rng, 1, rng.choice([4, 20, 90]))
        kept.append(text)
        blocks.append(rng.choices(
            ["<p>{}</p>", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>",
             "<div>{}</div>", "<pre>{}</pre>", "<td>{}</td>", '<p><a href="/">{}</a></p>'],
            [30, 5, 10, 2, 3, 1, 2, 4])[0].format(text) if i else f"<h1>{text}</h1>")
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        name, kind = rng.choice(AROUND)
        blocks.insert(rng.randrange(1, len(blocks) + 1), _element(name, _part(rng, kind)))
    comments = "".join(_element(rng.choice(["div comment", "li comment", "p", "article comment"]),
                                f"<p>{_words(rng, 2, 50)}</p>") for _ in range(rng.randrange(1, 6)))
    comments = _element(rng.choice(COMMENTS), comments) if rng.random() < 0.5 else ""
    inside = rng.random() < 0.4
    article = "".join(blocks) + comments * inside
    for name in reversed(rng.choice(ARTICLES)):
        article = _element(name, article)
    around = [_element(name, _part(rng, kind)) for name, kind in
              rng.sample(AROUND, rng.randrange(1, 8))]
    place = rng.randrange(len(around) + 1)
    body = "".join(around[:place]) + article + comments * (not inside) + "".join(around[place:])
    return f"<html><body>{body}</body></html>", "\n".join(kept)
