"""Extract the main text of web pages by scoring the containers in each page's DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors with
decaying weights. Each container's total is discounted by its link density. The top-scoring
container is kept, along with any siblings that continue its text. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import batches, corpus
from stockstrata.llm.page_tree import HEADINGS, Element, PageTree, Paragraph

# Weights applied to a paragraph's score for its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
TITLE_FACTOR = 2
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10

_TEXT_TAGS = HEADINGS | {"p", "pre", "blockquote", "li", "dd", "dt", "figcaption"}
_TABLE_CELL_TAGS = frozenset({"td", "th"})
_TEXT_STRUCTURE_TAGS = frozenset({"blockquote", "dl", "figure", "li", "ol", "ul"})
# Labels shown above adverts, in English, German, French and Spanish.
_ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
_HIGH_LINK_DENSITY = 0.5
_LOW_LINK_DENSITY = 0.25
_LONG_PARAGRAPH_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Paragraphs stay in page order, separated by blank lines.

    All rows are returned, including duplicates. The text is empty if the page is null or has no
    article. If containers tie on score, the first in the page is selected.
    """
    extract_udf = batches.batch_udf(_extract_main_text_batch, "string")
    extracted = pages.withColumn("text", extract_udf(corpus.sanitize_utf8("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page."""
    pages = corpus.read_table(spark, corpus_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def main_text(page: str) -> str:
    """Extract the article text from one HTML page."""
    tree = PageTree(page)
    boilerplate = _find_boilerplate(tree)
    paragraphs = [p for p in tree.paragraphs if p.element not in boilerplate]
    if not paragraphs:
        return ""
    scores = _ElementScores(tree, paragraphs)
    best = scores.best_container()
    content = _collect_subtrees(
        tree, lambda element: element is best or scores.continues(element, best)
    )
    content -= _collect_subtrees(
        tree, lambda element: element in content and scores.is_link_list(element)
    )
    content -= {
        element
        for element in boilerplate
        if (element.tag, best.tag) != ("h1", "article")
    }
    parent = None if best.like_article else best.parent
    selected = (
        p
        for p in tree.paragraphs
        if p.element in content or p.element is parent and _is_prose(p)
    )
    return "\n\n".join(p.text for p in selected if not _is_advert_label(p))


class _ElementScores:
    """Content score and link density of each element."""

    def __init__(self, tree: PageTree, paragraphs: list[Paragraph]) -> None:
        self._elements = tree.elements
        self._chars = _sum_by_subtree(
            tree, ((p.element, len(p.text)) for p in paragraphs)
        )
        self._link_chars = _sum_by_subtree(
            tree, ((p.element, p.link_chars) for p in paragraphs)
        )
        self._prose = _sum_by_subtree(
            tree, ((p.element, 1) for p in paragraphs if _is_prose(p))
        )
        self._points: Counter[Element] = Counter()
        self._own_points: Counter[Element] = Counter()
        self._titled = {p.element.parent for p in paragraphs if p.element.tag == "h1"}
        list_items = (p for p in paragraphs if p.element.tag == "li")
        self._prose_lists = {
            item.element.parent for item in list_items if _is_prose(item)
        }
        for (_, text, _), container in zip(paragraphs, _find_containers(paragraphs)):
            n_commas = text.count(",") + text.count("，")
            score = min(len(text) / 25, 1) + min(len(text) / 100, 3) + n_commas
            self._own_points[container] += score
            for weight in ANCESTOR_WEIGHTS:
                self._points[container] += score * weight
                if not (container := container.parent):
                    break
        for element in reversed(tree.elements[1:]):
            if self._is_wrapped(element):
                self._own_points[element.parent] += self._own_points[element]

    def best_container(self) -> Element:
        """Return the top-scoring element, or the enclosing article or container it belongs to."""
        candidates = (element for element in self._elements if element in self._points)
        best = ancestor = max(candidates, key=self._score)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.tag in _TEXT_STRUCTURE_TAGS
            or best.tag != "main"
            and self._is_wrapped(best)
        ):
            best = best.parent
        return best

    def continues(self, element: Element, best: Element) -> bool:
        """Return whether an element is a sibling of ``best`` that belongs to the same article.

        If the article is split across matching wrappers, their children also count as siblings.
        """
        is_sibling = element.parent is best.parent
        if not (is_sibling or _have_matching_parents(element, best)):
            return False
        if self._link_density(element) > _LOW_LINK_DENSITY:
            return False
        matches_best = _have_same_tag_and_classes(element, best)
        # Count only direct paragraphs: comment and teaser lists nest theirs in many containers.
        threshold = max(SIBLING_SCORE_RATIO * self._own_points[best], MIN_SIBLING_SCORE)
        meets_threshold = self._own_points[element] >= threshold
        if best.tag in ("article", "main") or not is_sibling:
            return matches_best and meets_threshold
        is_specific_match = matches_best and (
            best.classes != "" or best.tag == "section"
        )
        return meets_threshold or is_specific_match or self._is_running_text(element)

    def is_link_list(self, element: Element) -> bool:
        """Return whether an element is a link-only paragraph or a link-heavy container with no prose."""
        if element.tag in _TEXT_TAGS | _TABLE_CELL_TAGS:
            return element.tag == "p" and self._link_density(element) == 1
        return (
            self._link_density(element) > _HIGH_LINK_DENSITY
            and element not in self._prose
        )

    def _is_running_text(self, element: Element) -> bool:
        """Return whether an element is a heading, a code block, or prose without its own wrapper."""
        if element.tag in ("p", "blockquote"):
            return element in self._prose
        return (
            element.tag in HEADINGS
            or element.tag == "pre"
            or element in self._prose_lists
        )

    def _score(self, element: Element) -> float:
        score = self._points[element] * (TITLE_FACTOR if element in self._titled else 1)
        return (score + ARTICLE_BONUS * element.like_article) * (
            1 - self._link_density(element)
        )

    def _is_wrapped(self, element: Element) -> bool:
        """Return whether an element is non-empty and contains all of its parent's text."""
        return 0 < self._chars[element] == self._chars[element.parent]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)


def _find_containers(paragraphs: list[Paragraph]) -> list[Element]:
    """Return the container of each paragraph.

    A leaf element with a single paragraph is its own container, unless it is a text tag or one of
    several consecutive matching siblings. Those are treated as paragraphs of their parent.
    """
    paragraph_counts = Counter(p.element for p in paragraphs)

    def group_key(element: Element) -> tuple:
        is_leaf = (
            paragraph_counts[element] == 1
            and not element.has_children
            and element.parent is not None
        )
        return is_leaf, element.parent, element.tag, element.classes

    containers = []
    for (is_leaf, parent, tag, _), group in groupby(
        (p.element for p in paragraphs), group_key
    ):
        group = list(group)
        containers += (
            [parent] * len(group)
            if is_leaf and (tag in _TEXT_TAGS or group[1:])
            else group
        )
    return containers


def _have_same_tag_and_classes(left: Element, right: Element) -> bool:
    return (left.tag, left.classes) == (right.tag, right.classes)


def _have_matching_parents(left: Element, right: Element) -> bool:
    """Return whether the elements' parents are siblings with the same tag and non-empty classes."""
    left_parent = left.parent
    right_parent = right.parent
    if not (left_parent and right_parent and left_parent.classes):
        return False
    return left_parent.parent is right_parent.parent and _have_same_tag_and_classes(
        left_parent, right_parent
    )


def _is_advert_label(paragraph: Paragraph) -> bool:
    return (
        paragraph.element.tag in ("div", "p")
        and paragraph.text.lower() in _ADVERT_LABELS
    )


def _is_prose(paragraph: Paragraph) -> bool:
    _, text, link_chars = paragraph
    if len(text) >= _LONG_PARAGRAPH_CHARS:
        return link_chars <= _LOW_LINK_DENSITY * len(text)
    return not link_chars and text.endswith((".", "!", "?"))


def _find_boilerplate(tree: PageTree) -> set[Element]:
    """Return the boilerplate elements of a page.

    False positives are excluded, such as a form around the whole page, a layout named after its
    sidebar, or a post named after its topic. These contain most of the page's text, plus either
    its title or main element, or its only prose.
    """
    non_link_chars = _sum_by_subtree(
        tree, ((p.element, len(p.text) - p.link_chars) for p in tree.paragraphs)
    )
    landmark_counts = _sum_by_subtree(
        tree, ((e, 1) for e in tree.elements if e.tag in ("h1", "main"))
    )
    article_counts = _sum_by_subtree(
        tree, ((e, 1) for e in tree.elements if e.like_article)
    )
    sidebar_parents = {
        element.parent for element in tree.elements if element.like_sidebar
    }
    candidates = _collect_subtrees(tree, lambda element: element.like_furniture)
    prose_elements = [p.element for p in tree.paragraphs if _is_prose(p)]
    prose_counts = _sum_by_subtree(tree, ((element, 1) for element in prose_elements))
    has_other_prose = not candidates.issuperset(prose_elements)

    def wraps_main_content(element: Element) -> bool:
        if 2 * non_link_chars[element] <= non_link_chars[tree.elements[0]]:
            return False
        if landmark_counts[element] and (
            article_counts[element] or element.tag == "form"
        ):
            return True
        is_layout = (
            element.tag == "div" and element.like_sidebar and element in sidebar_parents
        )
        wraps_prose = (is_layout or element.tag == "form") and prose_counts[element] > 1
        return not has_other_prose and (element.named_article or wraps_prose)

    return _collect_subtrees(
        tree, lambda element: element.like_furniture and not wraps_main_content(element)
    )


def _sum_by_subtree(
    tree: PageTree, values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    """Sum the values over each element's subtree."""
    totals: Counter[Element] = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(tree.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _collect_subtrees(
    tree: PageTree, is_root: Callable[[Element], bool]
) -> set[Element]:
    collected: set[Element] = set()
    for element in tree.elements:
        if element.parent in collected or is_root(element):
            collected.add(element)
    return collected


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())
