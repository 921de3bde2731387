"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass labels clear cases by block length, link density and stop-word density: prose tends to be
long, with few links and many function words. The second pass labels short or ambiguous blocks
from their nearest good or bad neighbours.

Notices and comments also contain prose, and an article can be a table or a poem, so the rules use markup
hints where available: a block inside a boilerplate element is labelled bad, and inside an article container
a low stop-word density leaves a block undecided instead of labelling it bad.
"""

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum, auto
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame

from paperlake.llm.batches import apply_text_udf
from paperlake.llm.html_blocks import HEADINGS, Block, parse_blocks

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
    more not of on one or our she so than that the their there they this to was we were when which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind um und von war werden wie wir wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa se
    ses son sont sur un une vous
    al como con del el ella este fue ha las lo los más no o para pero por sin sobre su sus una y""".split()
)

_TEXT_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Densities are fractions of a block's characters (links) or words (stop words).
    """

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.35
    max_article_link_density: float = 0.6
    stop_words: Collection[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = parse_blocks(html)
        labels = [self._classify(block) for block in blocks]
        has_article = _has_article_container(blocks, labels)
        if has_article:
            article_indices = [
                i
                for i, block in enumerate(blocks)
                if block.in_article and not block.in_furniture
            ]
            blocks, labels = [blocks[i] for i in article_indices], [
                labels[i] for i in article_indices
            ]
        else:
            _mark_content_start(blocks, labels)
        content_mask = _classify_by_context(blocks, labels, has_article)
        return "\n\n".join(
            block.text for block, is_content in zip(blocks, content_mask) if is_content
        )

    def _classify(self, block: Block) -> _Label:
        link_threshold = (
            self.max_article_link_density if block.in_article else self.max_link_density
        )
        if block.in_furniture or block.link_density > link_threshold:
            return _Label.BAD
        if (
            not block.in_article
            and "©" in block.text
            and len(block.text) < self.long_length
        ):
            return _Label.BAD
        if len(block.text) < self.short_length:
            return _Label.SHORT

        words = block.text.lower().split()
        stop_density = sum(
            [word.strip(punctuation) in self.stop_words for word in words]
        ) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return _Label.GOOD
        if stop_density >= self.low_stop_density:
            return _Label.NEAR_GOOD
        may_be_content = (
            block.in_article
            or block.element.tag in _TEXT_TAGS
            or block.text.endswith(_SENTENCE_ENDS)
        )
        return _Label.SHORT if may_be_content else _Label.BAD


DEFAULT_RULES = BlockRules()


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = DEFAULT_RULES,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Extract the main text of each full page into ``output_column``, adding or replacing that column.

    Character references are decoded, whitespace within a block (including a single ``<br>``) collapses to one space,
    and blocks are joined in document order with a blank line. The article title is included. Null, empty and
    boilerplate-only pages yield an empty string, and malformed HTML is tolerated. Pages are processed independently,
    in linear time and without a shuffle, so duplicate rows are preserved and an empty input gives an empty output.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(rules.main_text, batch.to_pylist()), pa.string())

    return apply_text_udf(pages, html_column, output_column, extract, pa.string())


def _has_article_container(blocks: list[Block], labels: list[_Label]) -> bool:
    """Return whether article containers hold more than a teaser: a title and body, or over 25% of candidate text."""
    candidates = [
        block for block, label in zip(blocks, labels) if label is not _Label.BAD
    ]
    in_article = [block for block in candidates if block.in_article]
    has_enough_text = 4 * sum(len(block.text) for block in in_article) > sum(
        len(block.text) for block in candidates
    )
    return has_enough_text or (
        len(in_article) > 1 and any(block.element.tag == "h1" for block in in_article)
    )


def _mark_content_start(blocks: list[Block], labels: list[_Label]) -> None:
    """Update ``labels`` in place to mark where content starts on a page with no article container.

    If no block is good, the longest undecided block is labelled good, with ties going to the first. Blocks
    above the first good block's title are labelled bad so that they cannot inherit its label.
    """
    if candidates := [i for i, label in enumerate(labels) if label is not _Label.BAD]:
        if _Label.GOOD not in labels:
            labels[max(candidates, key=lambda i: len(blocks[i].text))] = _Label.GOOD
        first_good = labels.index(_Label.GOOD)
        title_index = max(
            (i for i in range(first_good) if blocks[i].element.tag == "h1"), default=0
        )
        labels[:title_index] = [_Label.BAD] * title_index


def _classify_by_context(
    blocks: list[Block], labels: list[_Label], within_article: bool
) -> list[bool]:
    """Run the second pass and return a content mask. Article boundaries count as good, page boundaries as bad.

    An undecided block takes its neighbours' label if they agree. Otherwise it is kept if it is near-good, is inside
    an article container, is a heading before good text, or continues good text in a non-div sibling with the same tag.
    """
    neighbour_pairs = _find_labeled_neighbours(labels)

    def is_good(index: int | None) -> bool:
        return within_article if index is None else labels[index] is _Label.GOOD

    labels = [
        (
            (_Label.GOOD if any(map(is_good, neighbours)) else _Label.BAD)
            if label is _Label.NEAR_GOOD
            else label
        )
        for label, neighbours in zip(labels, neighbour_pairs)
    ]

    def inherits_good_label(
        block: Block, prev_index: int | None, next_index: int | None
    ) -> bool:
        good_neighbours = [i for i in (prev_index, next_index) if is_good(i)]
        if len(good_neighbours) != 1 or within_article:
            return bool(good_neighbours)
        element = block.element
        neighbour = blocks[good_neighbours[0]].element
        is_continuation = (
            element.tag == neighbour.tag != "div" and element.parent is neighbour.parent
        )
        return is_continuation or (element.tag in HEADINGS and is_good(next_index))

    return [
        (
            inherits_good_label(block, *neighbours)
            if label is _Label.SHORT
            else label is _Label.GOOD
        )
        for block, label, neighbours in zip(
            blocks, labels, _find_labeled_neighbours(labels)
        )
    ]


def _find_labeled_neighbours(
    labels: list[_Label],
) -> list[tuple[int | None, int | None]]:
    """Return the index of the nearest good or bad block before and after each block, or None if there is none."""

    def find_nearest(indices: range) -> list[int | None]:
        nearest = [None] * len(labels)
        last_labelled = None
        for i in indices:
            nearest[i], last_labelled = last_labelled, (
                i if labels[i] in (_Label.GOOD, _Label.BAD) else last_labelled
            )
        return nearest

    return list(
        zip(find_nearest(range(len(labels))), find_nearest(range(len(labels))[::-1]))
    )
