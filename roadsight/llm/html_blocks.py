"""Cut an HTML page into text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"']++)*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ENDED = re.compile(r"(?:-->|</(?:script|style|noscript|template)\s*>)\Z|^<(?!!--)[!?/]", re.I)
_BEGUN = re.compile(r"<[a-z/!?]", re.I)
#: Elements that stand within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track".split())


class Block(NamedTuple):
    text: str
    #: Names of the enclosing elements, each followed by its classes, id and role.
    path: tuple[str, ...]
    #: Share of the text that lies in links.
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The page's texts in order, one for each run without a block element's tag.

    Scripts, styles and comments have no text.  Character references are decoded,
    white space counts as one space, and blocks without text are left out.  Tags
    may lack their end: what is open at an outer end tag ends there too.  A tag that
    the page's end cuts off has no text, any other ``<`` is text.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    inside, linked, at = 0, 0, 0
    page = page or ""

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, tuple(n for _, names in stack for n in names), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    # No tag ends after the last ">", so none is looked for there.
    last, cut = page.rfind(">") + 1, False
    for token in _TOKEN.finditer(page, 0, last):
        if token.start() > at:
            piece = unescape(page[at:token.start()])
            parts.append(piece)
            linked += len(piece) * inside
        at = token.end()
        if not token[3]:
            cut = at == last and not _ENDED.search(token[0])
            continue
        name = token[3].lower()
        if name == "a":
            inside = int(not token[2])
        if name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        if name in VOID:
            continue
        if token[2]:
            depth = max((n for n, (tag, _) in enumerate(stack) if tag == name), default=None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and name == stack[-1][0] and name in ("p", "li", "option", "dt", "dd", "tr", "td", "th"):
            stack.pop()
        elif stack and stack[-1][0] == "p":
            stack.pop()
        named = [word.lower() for groups in _NAMES.findall(token[4]) for text in groups for word in text.split()] if token[4] else []
        stack.append((name, (name, *("." + word for word in named))))
    # A comment or script without an end takes the rest of the page.
    rest = "" if cut else page[at:]
    begun = _BEGUN.search(rest, rest.rfind(">") + 1)
    parts.append(unescape(rest[:begun.start()] if begun else rest))
    close()
    return found
