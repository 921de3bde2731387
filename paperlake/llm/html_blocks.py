"""Parse HTML into text blocks annotated with markup features.

Parsing takes one linear pass and accepts any input: unclosed, unmatched and truncated tags are handled much as
in a browser.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer discussion disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|main|post|story)[-_]*(?:body|content|text)|article|main|story"
)
_STATE_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``furniture`` flags boilerplate, and ``doubtful`` marks that flag as tentative.

    A tentatively flagged element, such as a ``form`` or ``div.sidebar-layout``, may turn out to wrap the whole page.
    """

    tag: str
    parent: Element | None = None
    block: Element | None = None
    furniture: bool = False
    doubtful: bool = False
    article: bool = False
    link: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    element: Element
    in_furniture: bool
    in_article: bool


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    state, position = _PageState(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            state.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            state.close(markup["tag"].lower())
        elif markup["tag"]:
            state.open(markup["tag"].lower(), markup["attributes"])
    state.add_text(html[position:])
    return state.blocks()


class _PageState:
    """Parser state that tracks the open elements and the text runs between block boundaries."""

    def __init__(self) -> None:
        self._current = Element("")
        self._current.block = self._current
        self._elements: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._runs: list[list[tuple[str, Element]]] = [[]]
        self._after_line_break = False
        self._landmarks_to_come = {"main", "article", "h1"}

    def add_text(self, text: str) -> None:
        self._runs[-1].append((unescape(text), self._current))
        self._after_line_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self._runs.append([])
            self.add_text(" ")
            self._after_line_break = True
        elif tag == "a":
            self.close(tag)
        elif tag in _BLOCK_TAGS:
            self._runs.append([])
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        ):
            return

        element = Element(
            tag, self._current, self._current.block, *_classify_element(tag, attributes)
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if tag in self._landmarks_to_come and not element.furniture:
            self._landmarks_to_come.remove(tag)
            self._clear_wrappers(only_forms=tag == "h1")
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._runs.append([])
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def blocks(self) -> list[Block]:
        for element in self._elements:
            parent = element.parent
            is_article_title = parent.article and element.tag in (
                HEADINGS if parent.tag == "header" else {"h1"}
            )
            element.furniture |= (
                parent.parent if is_article_title else parent
            ).furniture
            element.article |= parent.article
            element.link |= parent.link
        return [block for run in self._runs if run and (block := _build_block(run))]

    def _clear_wrappers(self, only_forms: bool) -> None:
        ancestor = self._current
        while ancestor:
            if ancestor.doubtful and (ancestor.tag == "form" or not only_forms):
                ancestor.furniture = False
            ancestor = ancestor.parent


def _build_block(run: list[tuple[str, Element]]) -> Block | None:
    """Build a block, removing inline boilerplate such as buttons. An all-boilerplate run is kept and flagged."""
    for spans, is_boilerplate in (
        ([span for span in run if not span[1].furniture], False),
        (run, True),
    ):
        if text := " ".join("".join([part for part, _ in spans]).split()):
            link_chars = len(
                " ".join(
                    " ".join([part for part, element in spans if element.link]).split()
                )
            )
            return Block(
                text,
                link_chars / len(text),
                spans[0][1].block,
                is_boilerplate,
                spans[0][1].article,
            )
    return None


@lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> tuple[bool, bool, bool, bool]:
    """Return an element's flags in order: boilerplate, tentative boilerplate, article container and link."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    names = (
        []
        if tag in ("html", "body", "main")
        else f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    )
    names = [name for name in names if not _STATE_NAME.search(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}

    is_definite = (
        (tag in _BOILERPLATE_TAGS and tag != "form")
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        or any(name.lower() in _BOILERPLATE_WORDS for name in names)
        or not words.isdisjoint(("comment", "comments"))
    )
    is_boilerplate = (
        is_definite
        or tag == "form"
        or (tag != "h1" and not words.isdisjoint(_BOILERPLATE_WORDS))
    )
    is_article = (
        tag in ("article", "main")
        or role in ("article", "main")
        or attrs.get("itemprop") == "articleBody"
        or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names)
    )
    return (
        is_boilerplate,
        is_boilerplate and not is_definite,
        is_article,
        tag == "a" and "href" in attrs,
    )
