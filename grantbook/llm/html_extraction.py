"""Extract the main text of web pages with a two-pass, rule-based block classifier.

See Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). The first pass
classifies each block independently: prose is long, with high stop word density and low link density.
Short blocks stay undecided until the second pass labels them from their nearest decided neighbours.

These rules cannot distinguish comments and notices from article text, so anything the markup
identifies as boilerplate, or as outside the article, is filtered out first. When the article
element is only inferred, both passes also classify the surrounding blocks, from the headline to
the heading of the comments section.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from grantbook.llm.arrays import chunked_udf
from grantbook.llm.documents import text_or_empty
from grantbook.llm.html_blocks import HEADING_TAGS, TextBlock, Element, ParsedPage
from grantbook.llm.lexicon import STOP_WORDS

# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav noscript object
    select svg template video""".split()
)

# Class, id and role tokens that identify menus, headers, footers, sidebars, notices, ads,
# forms and comments.
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar
    header masthead topbar banner
    footer contentinfo copyright
    aside side sidebar complementary widget related recommended share sharing social
    notice notification cookie cookies consent gdpr alert disclaimer popup modal dialog overlay
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    form login signup subscribe newsletter search
    comment comments commentlist reply replies respond discussion
    """.split())

# Tag, class, id and role tokens that identify the main content.
CONTENT_NAMES = frozenset("article content entry main post story".split())

# A class such as "has-sidebar" or "tag-social" describes an element's contents, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]*"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"""(?:\d[\d,.]*|no|one)\ (?:comments?|thoughts?|responses?|reply|replies)
        (?:\W*$|\ (?:on|to)\ ["“„«‘'])
      | (?:comments|responses|replies|leave\ a\ (?:comment|reply))[\W\d]*$""",
    re.IGNORECASE | re.VERBOSE,
)


class BlockLabel(Enum):
    """The label assigned to a block by the first pass."""

    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    OPEN = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for a block's length in characters, stop word density and link density."""

    short_length: int = 70
    long_length: int = 200
    min_stop_word_density: float = 0.15
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: TextBlock, in_article: bool) -> BlockLabel:
        """Classify a block independently of its neighbours (first pass).

        Text without stop words is not always rejected: it may be a table, code or another language.
        """
        if block.element.block_tag == "h1" and in_article:
            return BlockLabel.OPEN
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_threshold or (
            block.text.startswith("©") and not in_article
        ):
            return BlockLabel.BAD
        if (
            len(block.text) < self.short_length
            or block.link_density > self.max_link_density
        ):
            return BlockLabel.OPEN
        if self.stop_word_density(block.text) < self.min_stop_word_density:
            return (
                BlockLabel.OPEN
                if in_article or block.element.block_tag == "p"
                else BlockLabel.BAD
            )
        return (
            BlockLabel.GOOD
            if len(block.text) >= self.long_length
            else BlockLabel.NEARLY_GOOD
        )

    def stop_word_density(self, text: str) -> float:
        """Return the fraction of words that are stop words."""
        words = text.lower().split()
        return sum(map(self.stop_words.__contains__, words)) / max(1, len(words))


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to each row's full ``html``.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed much as
    in a browser. Duplicate rows and all other columns are preserved. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(markup, rules) for markup in html_batch.to_pylist()], pa.string()
        )

    extract_udf = chunked_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def main_text(markup: str, rules: BlockRules = BlockRules()) -> str:
    """Return the content blocks, one per line, with entities decoded and whitespace collapsed."""
    page = ParsedPage(markup, _is_marked_boilerplate)
    structure = _PageStructure(page)
    article = structure.article()
    content_elements = _with_descendants(page.elements, {article or page.elements[0]})
    blocks = [
        block for block in structure.candidates if block.element in content_elements
    ]

    labels = [rules.label(block, article is not None) for block in blocks]
    has_long_prose = BlockLabel.GOOD in labels
    # Label propagation needs a GOOD seed block, even for short texts and unsupported languages.
    if not has_long_prose:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label
            for label in labels
        ]
    if BlockLabel.GOOD not in labels:
        lengths = [
            len(block.text) * (label is BlockLabel.OPEN)
            for block, label in zip(blocks, labels)
        ]
        if max(lengths, default=0) >= (1 if article else rules.short_length):
            labels[lengths.index(max(lengths))] = BlockLabel.GOOD
    keep_mask = _reclassify_by_neighbours(blocks, labels, article)
    text = "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)
    if article is None or article.tag in ("article", "main"):
        return text
    return _extend_article_text(
        text, *structure.around(content_elements), rules, has_long_prose
    )


def _extend_article_text(
    text: str,
    before: list[TextBlock],
    after: list[TextBlock],
    rules: BlockRules,
    has_long_prose: bool,
) -> str:
    """Extend an inferred article by running both passes over the surrounding blocks.

    The article's text is treated as a single block, labelled GOOD unless it is empty.
    """

    def classify(block: TextBlock) -> BlockLabel:
        initial_label = rules.label(block, in_article=False)
        # If the article has short paragraphs or an unsupported language, expect the same around it.
        is_paragraph = (
            initial_label is not BlockLabel.BAD
            and len(block.text) >= rules.short_length
        )
        return BlockLabel.GOOD if is_paragraph and not has_long_prose else initial_label

    blocks = [*before, TextBlock(text, 0.0, Element("")), *after]
    labels = [
        *map(classify, before),
        BlockLabel.GOOD if text else BlockLabel.BAD,
        *map(classify, after),
    ]
    keep_mask = _reclassify_by_neighbours(blocks, labels, None)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


class _Neighbour(NamedTuple):
    is_good: bool
    container: Element | None


def _reclassify_by_neighbours(
    blocks: Sequence[TextBlock], labels: Sequence[BlockLabel], article: Element | None
) -> list[bool]:
    """Resolve undecided blocks from their neighbours and return a keep mask (second pass).

    Article boundaries count as good neighbours, and page boundaries as bad ones. If the neighbours
    disagree, a block is kept only with supporting evidence, such as sharing a container with the
    good neighbour.
    """
    boundary = _Neighbour(article is not None, article and article.container)
    is_explicit_article = article is not None and article.tag in ("article", "main")

    def find_decided_neighbours(
        labelled: Iterable[tuple[TextBlock, BlockLabel]],
    ) -> list[_Neighbour]:
        neighbours = [boundary]
        for block, label in labelled:
            is_decided = label in (BlockLabel.GOOD, BlockLabel.BAD)
            current = _Neighbour(label is BlockLabel.GOOD, block.element.container)
            neighbours.append(current if is_decided else neighbours[-1])
        return neighbours[:-1]

    def should_keep(
        block: TextBlock, label: BlockLabel, before: _Neighbour, after: _Neighbour
    ) -> bool:
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            return label is BlockLabel.GOOD
        if (
            before.is_good == after.is_good
            and before is not boundary
            and after is not boundary
        ):
            return before.is_good
        is_content_heading = after.is_good and block.element.block_tag in HEADING_TAGS
        is_likely_content = (
            is_explicit_article or is_content_heading or label is BlockLabel.NEARLY_GOOD
        )
        return any(
            neighbour.is_good
            and (is_likely_content or neighbour.container is block.element.container)
            for neighbour in (before, after)
        )

    labelled = list(zip(blocks, labels))
    before = find_decided_neighbours(labelled)
    after = find_decided_neighbours(reversed(labelled))[::-1]
    return list(map(should_keep, blocks, labels, before, after))


class _PageStructure:
    """Page structure derived from markup. ``candidates`` are blocks not marked as boilerplate."""

    def __init__(self, page: ParsedPage):
        self._elements = elements = page.elements
        self._measure(page.blocks)
        # A form or an unclosed menu may wrap the whole page, so wrappers are not boilerplate.
        wrappers = _with_ancestors(filter(self._is_declared_main, elements))
        wrappers |= {elem for elem in self._with_headline if self._share(elem) > 0.5}
        boilerplate = set(filter(_is_marked_boilerplate, elements)) - wrappers

        # Keep only the headings from the article's own header.
        content = filter(_is_marked_content, self._with_headline - boilerplate)
        article_headers = (
            boilerplate
            & self._with_headline
            & _with_descendants(elements, set(content))
        )
        header_elements = _with_descendants(elements, article_headers)
        excluded = _with_descendants(elements, boilerplate - article_headers)
        self.candidates = [
            block
            for block in page.blocks
            if block.element not in excluded
            and (
                block.element not in header_elements
                or block.element.block_tag in HEADING_TAGS
            )
        ]
        self._allowed = [elem for elem in elements if elem not in excluded]
        self._measure(self.candidates)

    def article(self) -> Element | None:
        """Return the element containing the article, or None if the markup does not identify it."""
        by_text_share = sorted(self._allowed, key=self._share, reverse=True)
        articles = [elem for elem in by_text_share if elem.tag == "article"]
        innermost_first = [
            elem for elem in self._allowed[::-1] if elem.tag in ("div", "section", "td")
        ]
        large_elements = [elem for elem in innermost_first if self._share(elem) > 1 / 3]
        matches_by_priority = (
            (elem for elem in articles if elem in self._with_headline),
            (elem for elem in articles if self._share(elem) > 0.5),
            filter(self._is_declared_main, by_text_share),
            (elem for elem in large_elements if elem in self._with_headline),
            (
                elem
                for elem in large_elements
                if _is_marked_content(elem) and self._share(elem) > 2 / 3
            ),
        )
        return next(itertools.chain(*matches_by_priority), None)

    def around(
        self, article_elements: set[Element]
    ) -> tuple[list[TextBlock], list[TextBlock]]:
        """Return the candidate blocks from headline to article, and from article to comments."""
        blocks = self.candidates
        article_indices = [
            i for i, block in enumerate(blocks) if block.element in article_elements
        ]
        start = article_indices[0]
        stop = article_indices[-1] + 1
        headline_indices = (
            i for i in range(stop) if blocks[i].element.block_tag == "h1"
        )
        after = itertools.takewhile(
            lambda block: not _is_comments_heading(block), blocks[stop:]
        )
        return blocks[max(headline_indices, default=0) : start], list(after)

    def _measure(self, blocks: Sequence[TextBlock]) -> None:
        """Record each element's non-link text length in ``blocks``, and whether it has a headline."""
        self._sizes: Counter[Element] = Counter()
        for block in blocks:
            if block.element.block_tag != "h1":
                self._sizes[block.element] += len(block.text) * (1 - block.link_density)
        for element in reversed(self._elements[1:]):
            if element in self._sizes:
                self._sizes[element.parent] += self._sizes[element]
        self._with_headline = _with_ancestors(
            block.element for block in blocks if block.element.block_tag == "h1"
        )

    def _share(self, element: Element) -> float:
        return self._sizes.get(element, 0) / (self._sizes.get(self._elements[0]) or 1)

    def _is_declared_main(self, element: Element) -> bool:
        has_headline = element in self._with_headline
        return element.tag == "main" or (element.tag == "article" and has_headline)


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _with_descendants(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements if roots else ():
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _is_marked_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    should_check_attributes = element.attributes and element.tag not in (
        "html",
        "body",
        *HEADING_TAGS,
    )
    return bool(should_check_attributes) and _has_boilerplate_attributes(
        element.attributes
    )


def _is_comments_heading(block: TextBlock) -> bool:
    return (
        block.element.block_tag in HEADING_TAGS
        and _COMMENTS_HEADING_PATTERN.match(block.text) is not None
    )


def _is_marked_content(element: Element) -> bool:
    return not CONTENT_NAMES.isdisjoint(
        [element.tag, *_extract_name_tokens(element.attributes)]
    )


@functools.lru_cache(maxsize=1 << 10)
def _has_boilerplate_attributes(attributes: str) -> bool:
    return (
        not BOILERPLATE_NAMES.isdisjoint(_extract_name_tokens(attributes))
        or _HIDDEN_STYLE_PATTERN.search(attributes) is not None
        or "hidden"
        in _QUOTED_VALUE_PATTERN.sub("", attributes).replace("=", " ").split()
    )


def _extract_name_tokens(attributes: str) -> list[str]:
    """Return the lowercase tokens in an element's class, id and role attributes."""
    values = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return [token.lower() for token in _NAME_TOKEN_PATTERN.findall(values)]
