"""Parse an HTML page into a tree of block-level elements and their text paragraphs.

The parser tolerates malformed markup as a browser does. It runs in a single pass without recursion,
so broken or deeply nested pages cannot fail a task.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by category.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strong tt u".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
} | dict.fromkeys(HEADINGS, HEADINGS)

# Boilerplate indicators: tags, roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle alert alertdialog complementary consent contentinfo copyright dialog"
    " disclaimer discussion disqus foot gdpr masthead modal nav notice pager pagination popup promo"
    " recommended related replies reply respond search share sharing side signup social subscribe"
    " toolbar topbar topnav widget".split()
)
# These also match as substrings of longer words.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ar)|cookie|footer|header|menu|navbar|navigation|newsletter"
    "|sidebar|sponsor"
)
# Ads are the only boilerplate that appears mid-sentence.
_ADVERT_NAME_PATTERN = re.compile(r"\b(?:ads?\b|adsbygoogle|advert|promo|sponsor)")
# Main content indicators.
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed|enabled|disabled))"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with content hints derived from its tag and attributes.

    ``named_article`` is stricter than ``like_article``: one of its names must indicate an article
    without also indicating boilerplate. ``post`` qualifies, but ``comment-content`` does not.
    """

    tag: str
    parent: Element | None
    classes: str = ""
    hidden: bool = False
    like_furniture: bool = False
    like_advert: bool = False
    like_sidebar: bool = False
    like_article: bool = False
    named_article: bool = False
    has_children: bool = False


class Paragraph(NamedTuple):
    """Text between block boundaries, with a count of the characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    block: Element
    in_link: bool
    muted: bool


class PageTree:
    """A parsed page: ``elements`` (parents before children) and ``paragraphs`` in document order.

    Text in scripts, styles, controls and hidden elements is skipped. Character references are
    decoded and whitespace is collapsed. One ``<br>`` becomes a space; two in a row end a paragraph.
    """

    def __init__(self, page: str) -> None:
        self.elements = [Element("body", None)]
        self.paragraphs: list[Paragraph] = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._in_sentence = False

        pos = int(page.startswith("\ufeff"))
        while match := _MARKUP_PATTERN.search(page, pos):
            self._add_text(page[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if not tag or tag in _DOCUMENT_TAGS:
                continue
            if match[1]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing(match[3]):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
            else:
                self._start_tag(tag, match[3])
        self._add_text(page[pos:])
        self._end_paragraph()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_paragraph()
        if tag in _BLOCK_TAGS:
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (open_tag := self._open[-1].block.tag) in tags_to_close:
                self._close(open_tag)
        elif tag == "a":
            self._end_tag(tag)
        elif tag == "br":
            self._parts.append(" ")
            self._after_break, self._in_sentence = True, False
        if tag in _VOID_TAGS or tag != "a" and _is_self_closing(attributes):
            return

        parent = self._open[-1]
        element = _build_element(tag, attributes, parent.block)
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            parent.block.has_children = True
            block, skip_text = element, element.hidden
        else:
            # Within a sentence or code block, a name such as "comment" is only used for styling.
            in_sentence_or_code = (
                self._in_sentence or self._depths["pre"] or self._depths["code"]
            )
            is_boilerplate = (
                element.like_advert if in_sentence_or_code else element.like_furniture
            )
            block = parent.block
            skip_text = element.hidden or is_boilerplate
        self._depths[tag].append(len(self._open))
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        self._open.append(_OpenTag(tag, block, in_link, parent.muted or skip_text))

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        if depths := self._depths[tag]:
            in_same_block = self._open[depths[-1]].block is self._open[-1].block
            if tag not in _FORMATTING_TAGS or in_same_block:
                self._close(tag)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if self._open[depth - 1].block is not self._open[-1].block:
            self._end_paragraph()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].muted:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            self._parts.append(text)
            self._link_chars += len(text.strip()) * self._open[-1].in_link
            if stripped := text.rstrip():
                self._after_break = False
                self._in_sentence = stripped[-1].isalnum() or stripped[-1] in ",;:("

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.paragraphs.append(Paragraph(self._open[-1].block, text, link_chars))
        self._parts, self._link_chars = [], 0
        self._after_break = self._in_sentence = False


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that isn't part of an unquoted value, such as a URL."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    element = Element(tag, parent, hidden=tag in _NON_PROSE_TAGS)
    element.like_furniture, element.like_article = (
        tag in _BOILERPLATE_TAGS,
        tag in _ARTICLE_TAGS,
    )
    element.like_sidebar, element.named_article = tag == "aside", tag == "main"
    if raw_attributes:
        pairs = (
            (name.lower(), "".join(value))
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        )
        attributes = defaultdict(str, pairs)
        element.hidden |= "hidden" in attributes or attributes["aria-hidden"] == "true"
        element.hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        element.classes = attributes["class"]
        # A heading's id or class reflects its text or styling, not its role on the page.
        hint_attributes = () if tag in HEADINGS else ("class", "id", "role", "itemprop")
        names = " ".join(attributes[name] for name in hint_attributes)
        for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
            _apply_name_hints(
                element, " ".join(_NAME_TOKEN_PATTERN.findall(name)).lower()
            )
    return element


def _apply_name_hints(element: Element, name: str) -> None:
    """Update the element's hints from one class, id or role, given as lowercase words."""
    words = set(name.split())
    is_boilerplate = bool(
        words & _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(name)
    )
    is_article = bool(words & _ARTICLE_WORDS)
    element.like_furniture |= is_boilerplate
    element.like_advert |= is_boilerplate and bool(_ADVERT_NAME_PATTERN.search(name))
    element.like_sidebar |= "sidebar" in name
    element.like_article |= is_article
    element.named_article |= is_article and not is_boilerplate
