"""Parse HTML into nested blocks, text runs and a sequence of tokens representing them.

A token is a 63-bit hash with its kind in the lowest two bits. A tag's token includes the path of
its ancestors' tags and class names, so the same tag gets different tokens under different paths.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

OPENING, CLOSING, TEXT = range(3)
N_KINDS = 4
# Emitted at the start of every page, so its frequency is the host's page count.
PAGE_TOKEN = 0

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags used for page layout rather than text structure.
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
# Tags whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)
_TEXT_BLOCK_TAGS = """address blockquote caption dd details dl dt fieldset figcaption figure hgroup
    legend li ol p pre summary tfoot th thead ul"""
_BLOCK_TAGS = (
    HEADINGS | CONTAINERS | BOILERPLATE_TAGS | frozenset(_TEXT_BLOCK_TAGS.split())
)
_PHRASING_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "dd": (("dd", "dt"), ("dl", "table")),
    "dt": (("dd", "dt"), ("dl", "table")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|iframe|noscript)(?=[\s/>]) (?:[^<]++|<(?!/\1[\s/>]))*+
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Extracts words from a class, id or role, skipping hashes and state classes like "has-sidebar".
_NAME_WORD = re.compile(
    r"(?<!\S)(?:has|no|with|category|tag)[-_]\S*|[a-z]*+(?<!\d)\d++[a-z]\w*|([A-Z]?[a-z]+|[A-Z]+)"
)
_SERIAL_NUMBER = re.compile(r"\d{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(\d{100,})")


@dataclass(slots=True, eq=False)
class Block:
    """An HTML element spanning the text runs from ``start`` to ``end`` (exclusive).

    ``is_furniture`` is true if its tag or attributes mark it as boilerplate.
    """

    tag: str
    token: int
    is_named: bool
    is_furniture: bool
    start: int
    end: int = 0
    children: list[Block] = field(default_factory=list)


@dataclass(slots=True)
class Run:
    """Decoded, whitespace-normalized text between two block tags or line breaks.

    ``tag`` and ``block_token`` identify the enclosing block. ``n_plain`` is the number of
    characters outside links.
    """

    text: str
    token: int
    tag: str
    block_token: int
    n_plain: int


class Page:
    """A page parsed leniently as HTML from arbitrary text.

    As in a browser, unclosed elements are closed implicitly and unmatched end tags are ignored.

    Attributes:
        root: The block enclosing the whole page.
        runs: All text except scripts, styles and comments, in document order.
        tokens: One token per block start, block end and text run, in document order.
    """

    def __init__(self, html: str):
        self.root = Block("body", PAGE_TOKEN, False, False, 0)
        self.runs: list[Run] = []
        self.tokens = [PAGE_TOKEN]
        self._open, self._n_open = [self.root], Counter()
        self._pieces: list[str] = []
        self._n_linked = self._link_depth = 0

        parts = iter(_MARKUP.split(html))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_run()
            return
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        if tag not in _BLOCK_TAGS and (
            tag not in ("span", "ins") or self._n_open["pre"]
        ):
            return
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate and self._open[-1].tag != tag:
            return
        if tag in _BLOCK_TAGS and tag not in _PHRASING_TAGS:
            self._make_way_for(tag)
        self._end_run()

        parent = self._open[-1]
        token = _hash_token(f"{tag} {name}", parent.token, OPENING)
        is_boilerplate = is_boilerplate or tag in BOILERPLATE_TAGS or tag == "form"
        block = Block(tag, token, bool(name), is_boilerplate, len(self.runs))
        parent.children.append(block)
        self._open.append(block)
        self._n_open[tag] += 1
        self.tokens.append(token)
        if tag in _PHRASING_TAGS and attributes.endswith("/"):
            self._close()

    def _make_way_for(self, tag: str) -> None:
        if self._open[-1].tag == "p":
            self._close()
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self._n_open.get, tags_to_close)):
            nearest = next(
                block.tag
                for block in reversed(self._open)
                if block.tag in tags_to_close + scope_tags
            )
            if nearest in tags_to_close:
                self._end_tag(nearest)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._n_open[tag] > 0:
            while self._close().tag != tag:
                continue
        elif tag in ("p", "br"):
            self._end_run()

    def _close(self) -> Block:
        self._end_run()
        block = self._open.pop()
        block.end = len(self.runs)
        self._n_open[block.tag] -= 1
        self.tokens.append(block.token + CLOSING)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return block

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # int() rejects thousands of digits. Truncate to eight, which is still out of range.
            text = _OVERLONG_CHAR_REF.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
            )
            text = unescape(text)
        self._pieces.append(text)
        if self._link_depth:
            self._n_linked += len(text)

    def _end_run(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1]
            n_plain = max(len(text) - self._n_linked, 0)
            token = _hash_token(text, block.token, TEXT)
            self.runs.append(Run(text, token, block.tag, block.token, n_plain))
            self.tokens.append(token)
        self._pieces, self._n_linked = [], 0


def _hash_token(text: str, parent_token: int, kind: int) -> int:
    return (xxh3_64_intdigest(text.encode(), parent_token) >> 3) * N_KINDS + kind


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role, and whether it is hidden or boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(names))
    )
    return (
        _SERIAL_NUMBER.sub("", "".join(names.split()[:1])),
        is_hidden or is_boilerplate,
    )
