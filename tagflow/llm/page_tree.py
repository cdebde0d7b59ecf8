"""A small tolerant HTML reader: the element tree of a page and its text in page order."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|aria-label|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+|[01]")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Skipped up to their closing tag. Of these only svg can close itself; HTML ignores the slash in the others.
RAW = frozenset("script style template noscript svg iframe".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl select div article section main aside td".split())


@dataclass
class Page:
    """Elements by index, the root first; text as (block, element, characters) in page order."""

    tags: list[str] = field(default_factory=lambda: ["#root"])
    parents: list[int] = field(default_factory=lambda: [-1])
    tokens: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    marks: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """Parse a page. Unclosed, crossed and stray tags never fail; a null page is empty."""
    page, stack, block, at = Page(), [0], 0, 0
    source = source or ""
    while True:
        token = _TOKEN.search(source, at)
        piece = source[at:token.start()] if token else source[at:]
        if piece:
            page.texts.append((block, stack[-1], html.unescape(piece)))
        if not token:
            return page
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag == "br":
            page.texts.append((block, stack[-1], "\n"))
            continue
        if tag not in INLINE:
            block += 1
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if page.tags[stack[i]] == tag:
                    del stack[i:]
                    break
            continue
        closes = ENDS.get(tag, () if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if page.tags[stack[i]] in closes:
                del stack[i:]
                break
            if page.tags[stack[i]] in SCOPES:
                break
        words, mark = (), ""
        if token[3]:
            found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(token[3])}
            mark = found.pop("data-main", "")
            words = tuple(dict.fromkeys(_WORD.findall(" ".join(found.values()).lower())))
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.tokens.append(words)
        page.marks.append(mark)
        closed = token[3].endswith("/")
        if tag in RAW and not (closed and tag == "svg"):
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID and not closed:
            stack.append(len(page.tags) - 1)


def joined_blocks(texts: list[tuple[int, str]]) -> str:
    """Text of each block with single spaces, blocks parted by an empty line."""
    blocks: dict[int, list[str]] = {}
    for block, piece in texts:
        blocks.setdefault(block, []).append(piece)
    lines = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n\n".join(line for line in lines if line)
