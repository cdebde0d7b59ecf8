"""Made-up web pages with known main text, to train the extraction model on.

Each page wraps an article of invented words in one of many layouts: with and
without semantic elements, with menus, side columns, notices, adverts, forms
and reader comments around and inside the article. The attribute data-main
says what belongs to the main text.
"""

from __future__ import annotations

import random

_SYLLABLES = "ka lo mi ren tu sha ver din os pel qua tri an ber ul ni sto fa gre wen".split()
_MAIN = ("article", "main", "section", "div")
_MAIN_NAMES = ("article", "post", "entry content", "story body", "article body", "main content", "post content", "text", "content", "")
_PARTS = {
    "nav": (("nav", "ul", "div"), ("menu", "nav", "navbar", "breadcrumb", "navigation", "toc links", "")),
    "header": (("header", "div"), ("header", "masthead", "top bar", "site header", "banner")),
    "footer": (("footer", "div"), ("footer", "site footer", "copyright", "bottom")),
    "aside": (("aside", "div"), ("sidebar", "related", "widget", "side column", "popular posts", "recommended")),
    "advert": (("div", "aside", "ins"), ("ad", "ads", "advert", "sponsored", "promo", "banner ad")),
    "notice": (("div", "section"), ("cookie notice", "consent", "alert", "newsletter", "popup", "modal", "notice")),
    "form": (("form", "div"), ("search", "signup form", "login", "subscribe", "")),
    "comments": (("section", "div", "ol"), ("comments", "comment list", "responses", "discussion", "reader comments")),
    "share": (("div", "ul"), ("share", "social", "tags", "meta", "byline")),
}


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choice(_SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(r.randint(low, high))]
    return " ".join(w + r.choice(("", "", "", "", ",", ".")) for w in words).capitalize()


def _open(r: random.Random, tag: str, names: str, main: int) -> str:
    name = f' {r.choice(("class", "class", "id"))}="{names}"' if names else ""
    return f'<{tag}{name} data-main="{main}">'


def _part(r: random.Random, kind: str) -> str:
    tags, names = _PARTS[kind]
    tag = r.choice(tags)
    name = r.choice(names) or ("" if tag not in ("div", "section", "ul") else names[0])
    link = lambda: f'<a href="/{r.randint(1, 999)}">{_words(r, 1, 4)}</a>'
    if kind in ("nav", "share"):
        item = "li" if tag == "ul" or r.random() < 0.6 else "span"
        body = "".join(f"<{item}>{link()}</{item}>" for _ in range(r.randint(2, 10)))
        body = f"<ul>{body}</ul>" if item == "li" and tag != "ul" else body
    elif kind == "form":
        body = f"<label>{_words(r, 1, 4)}</label><input name=q><button>{_words(r, 1, 2)}</button>"
    elif kind == "comments":
        item = "li" if tag == "ol" else "div"
        body = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(f'<{item} class="comment"><b>{_words(r, 1, 2)}</b><p>{_words(r, 4, 60)}</p></{item}>' for _ in range(r.randint(1, 6)))
    elif kind == "aside":
        body = f"<h3>{_words(r, 1, 4)}</h3>" + "".join(f"<p>{link()} {_words(r, 0, 12)}</p>" for _ in range(r.randint(1, 6)))
    else:
        body = r.choice(("", f"<h1>{_words(r, 1, 5)}</h1>" if kind == "header" else "")) + _words(r, 2, 45) + (link() if r.random() < 0.4 else "")
        body = f"<p>{body}</p>" if r.random() < 0.4 else body
    return f"{_open(r, tag, name, 0)}{body}</{tag}>"


def _article(r: random.Random) -> str:
    tag, name = r.choice(_MAIN), r.choice(_MAIN_NAMES)
    name = name or ("content" if tag in ("div", "section") else "")
    blocks = [f"<h1>{_words(r, 2, 9)}</h1>"] if r.random() < 0.7 else []
    for _ in range(r.choice((1, 1, 2, 3, 5, 8, 14))):
        kind = r.random()
        text = _words(r, 1, r.choice((6, 30, 120)))
        if kind < 0.7:
            blocks.append(f"<p>{text}</p>" if r.random() < 0.7 else f"<p><b>{text}<br>")
        elif kind < 0.78:
            blocks.append(f"<h2>{_words(r, 1, 7)}</h2>")
        elif kind < 0.86:
            blocks.append("<ul>" + "".join(f"<li>{_words(r, 1, 14)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            blocks.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.96:
            blocks.append(f"<table><tr><td>{_words(r, 1, 4)}</td><td>{_words(r, 1, 4)}</td></tr></table>")
        else:
            blocks.append(f'<p>{text} <a href="/x">{_words(r, 1, 4)}</a> {_words(r, 1, 20)}</p>')
    for kind in ("advert", "share", "comments", "form", "aside", "nav"):
        if r.random() < 0.15:
            blocks.insert(r.randint(0, len(blocks)), _part(r, kind))
    return f"{_open(r, tag, name, 1)}{''.join(blocks)}</{tag}>"


def made_up_page(seed: int) -> str:
    r = random.Random(seed)
    around = [k for k in _PARTS if r.random() < 0.55]
    before = [_part(r, k) for k in around if k not in ("footer", "comments") and r.random() < 0.7]
    after = [_part(r, k) for k in around if k in ("footer", "comments") or r.random() < 0.4]
    body = "".join(before) + _article(r) + "".join(after)
    for _ in range(r.randint(0, 3)):
        body = f'<div{r.choice(("", " class=wrapper", " id=page", " class=container"))}>{body}</div>'
    return f"<html><head><title>{_words(r, 2, 8)}</title></head><body>{body}</body></html>"
