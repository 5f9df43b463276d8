"""Web pages as trees of blocks and the text between them."""

from __future__ import annotations

import re
from html import unescape

# What is read as one token: a comment, a tag with its attributes, or a declaration.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*+>""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup, elements without content, and elements that don't interrupt a line of text.
RAW = frozenset("script style title textarea iframe noembed noframes".split())
VOID = frozenset("area base col embed img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span
    strike strong sub sup time tt u var""".split())
# Elements that end when another of their kind begins, and those that such an end doesn't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
DEPTH = 60


def block_name(tag: str, attributes: str) -> str:
    """A block's tag and the words of its class, id and role, without numbers."""
    words = set()
    for value in NAMES.findall(attributes) if "=" in attributes else ():
        words.update(w.lower() for w in WORD.findall(value)[:12])
    return " ".join([tag, *sorted(words)])


def read_blocks(html: str) -> list:
    """A page's blocks in order: ``[name, blocks]``, or ``["#", text, linked]`` for text.

    Text has its character references decoded and white space reduced to single
    spaces; ``linked`` tells how many of its characters are in links.  Elements
    left open end where their kind must.  Blocks more than ``DEPTH`` deep stand
    beside each other.
    """
    root: list = []
    open_: list[tuple[str, list]] = [("", root)]
    line: list[str] = []
    links: list[str] = []
    in_link = False

    def end_line() -> None:
        text = " ".join("".join(line).split())
        if text:
            open_[-1][1].append(["#", text, min(len(text), len(" ".join("".join(links).split())))])
        line.clear()
        links.clear()

    def close(kinds: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] in kinds:
                del open_[i:]
                return
            if open_[i][0] in within:
                return

    at = 0
    while at < len(html):
        token = TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            line.append(text)
            if in_link:
                links.append(text)
        if not token:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag == "a":
            in_link = not token[1]
        if tag == "br":
            line.append(" ")
        if tag in INLINE or tag in VOID or tag == "br":
            continue
        end_line()
        if token[1]:
            close({tag})
            continue
        if tag == "hr":
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        if open_[-1][0] == "p" or open_[-1][0] == "head" and tag != "noscript":
            open_.pop()
        if tag in ENDS:
            close(*ENDS[tag])
        block = [block_name(tag, token[3]), []]
        open_[-1][1].append(block)
        if len(open_) <= DEPTH:
            open_.append((tag, block[1]))
    end_line()
    return root
