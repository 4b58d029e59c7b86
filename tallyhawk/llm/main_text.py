"""Extract the main text of web pages with two-pass, rule-based block classification, after Pomikálek (2011).

The first pass classifies each block by its length, stop-word density and link density. Short blocks
remain unresolved, since a heading or a one-line paragraph looks much like a UI label. The second
pass assigns them the label of their nearest resolved neighbours.

Markup provides context. Menus, footers, adverts and similar elements are boilerplate regardless of their text.
If a page marks up its article, extraction is limited to that element, and its boundaries count as content.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhawk.llm.batches import map_texts
from tallyhawk.llm.html_blocks import Block, split_blocks

# The most frequent function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that "
    "the their there they this to was we were which who will with would you "
    "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se "
    "son sont sur un une vous "
    "als auch auf aus bei das dem den der die ein eine er es für ich im ist mit nach nicht sich sie sind und von "
    "war wie wir zu "
    "al como con del el ha las lo los más no para pero por su sus una y".split()
)

_WORD = re.compile(r"\w+")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|responses|commentaires|kommentare|comentarios)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


class Label(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Stop-word density is a fraction of a block's words, link density of its characters.
    """

    short_length: int = 70
    long_length: int = 160
    min_stop_density: float = 0.08
    prose_stop_density: float = 0.16
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> Label:
        """Return the first-pass label. In an article, low stop-word density alone never rejects a list or table."""
        if block.link_density > (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            return (
                Label.SHORT
                if in_article and block.setting.heading
                else Label.BOILERPLATE
            )
        if block.text.startswith(("©", "Copyright ©")) and not in_article:
            return Label.BOILERPLATE
        if len(block.text) < self.short_length:
            return Label.LIKELY if in_article or block.setting.heading else Label.SHORT
        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density >= self.prose_stop_density and (
            in_article or len(block.text) >= self.long_length
        ):
            return Label.CONTENT
        return (
            Label.LIKELY
            if in_article or stop_density >= self.min_stop_density
            else Label.BOILERPLATE
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row, with one line per content block.

    Requires no shuffle. Null or empty ``html``, or a boilerplate-only page, produces empty text. Long pages
    are not truncated. Null ids, null URLs and duplicate rows pass through, other columns are ignored, and
    empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [extract_page_text(html, rules) for html in html_batch.to_pylist()]
        }

    return map_texts(
        pages, ["page_id", "url"], extract_batch, "text string", text="html"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = [
        block
        for block in split_blocks(html)
        if not (block.setting.furniture or block.setting.form)
    ]
    article = [block for block in blocks if block.setting.article] or [
        block for block in blocks if block.setting.main
    ]
    candidates = list(
        takewhile(lambda block: not _is_comments_heading(block), article or blocks)
    )
    initial_labels = [
        rules.classify(block, in_article=bool(article)) for block in candidates
    ]
    labels = propagate_labels(initial_labels, edge=Label.CONTENT if article else None)
    return "\n".join(
        block.text for block, label in zip(candidates, labels) if label is Label.CONTENT
    )


def propagate_labels(labels: Sequence[Label], edge: Label | None) -> Iterator[Label]:
    """Resolve labels from their neighbours (second pass). ``edge``, if set, is the label assumed beyond both ends.

    A ``LIKELY`` block becomes content unless all its resolved neighbours are boilerplate. A ``SHORT`` block
    then becomes content if all its resolved neighbours are content.
    """
    resolved = [
        (
            (Label.BOILERPLATE if neighbours == {Label.BOILERPLATE} else Label.CONTENT)
            if label is Label.LIKELY
            else label
        )
        for label, neighbours in zip(labels, _get_neighbour_labels(labels, edge))
    ]
    for label, neighbours in zip(resolved, _get_neighbour_labels(resolved, edge)):
        yield (
            (Label.CONTENT if neighbours == {Label.CONTENT} else Label.BOILERPLATE)
            if label is Label.SHORT
            else label
        )


def _is_comments_heading(block: Block) -> bool:
    return (
        block.setting.heading
        and not block.setting.article
        and bool(_COMMENTS_HEADING.fullmatch(block.text))
    )


def _get_neighbour_labels(
    labels: Sequence[Label], edge: Label | None
) -> list[set[Label]]:
    """Return the labels of the nearest resolved blocks before and after each block."""
    before = _forward_fill_labels(labels, edge)
    after = _forward_fill_labels(reversed(labels), edge)[::-1]
    return [
        {prev_label, next_label} - {None}
        for prev_label, next_label in zip(before, after)
    ]


def _forward_fill_labels(
    labels: Iterable[Label], last_resolved: Label | None
) -> list[Label | None]:
    filled = []
    for label in labels:
        filled.append(last_resolved)
        if label in (Label.CONTENT, Label.BOILERPLATE):
            last_resolved = label
    return filled
