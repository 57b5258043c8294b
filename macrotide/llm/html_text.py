"""Extract the main text of web pages using two-pass, rule-based boilerplate removal.

The first pass classifies each block by length, stop word density and link density. The second
resolves ambiguous blocks from their nearest good or bad neighbours (Pomikálek, "Removing
Boilerplate and Duplicate Content from Web Corpora", 2011). Both passes cover the whole page. If
the markup identifies an article element, it acts as a prior: its blocks are classified leniently
and its boundaries count as good neighbours, while blocks outside it get no such allowance.
"""

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import iter_chunks, map_batches
from macrotide.llm.html_blocks import Block, Page

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they
    this to was we were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    """.split())

# Terms typical of legal and cookie consent notices.
_NOTICE_PATTERN = re.compile(
    r"©|\bcookies\b|all rights reserved|privacy policy", re.IGNORECASE
)

_CHUNK_BYTES = 4 << 20


class Label(Enum):
    GOOD = "good"
    LIKELY = "likely"
    SHORT = "short"
    BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; the rest are per-block densities."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    many_links: float = 0.33
    only_links: float = 0.8
    stop_words: Set[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block in isolation. In the article, only boilerplate and link blocks are bad."""
        fallback = Label.SHORT if in_article else Label.BAD
        link_density = block.link_chars / len(block.text)
        if block.is_furniture or (
            link_density > self.only_links and not block.is_heading
        ):
            return Label.BAD
        is_notice = len(block.text) < self.long_length and _NOTICE_PATTERN.search(
            block.text
        )
        if link_density > self.many_links or is_notice:
            return fallback
        if block.is_heading:
            return Label.LIKELY
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        return Label.LIKELY if stop_word_density >= self.few_stop_words else fallback


def _forward_fill_is_good(labels: Iterable[Label], boundary: Label) -> list[bool]:
    """Forward-fill the last ``GOOD`` or ``BAD`` label and return whether each result is good."""

    def fill(previous: Label, label: Label) -> Label:
        return label if label in (Label.GOOD, Label.BAD) else previous

    return [
        label is Label.GOOD for label in accumulate(labels, fill, initial=boundary)
    ][1:]


def _get_neighbour_flags(
    labels: list[Label], boundary: Label
) -> list[tuple[bool, bool]]:
    """Return, per block, whether the nearest ``GOOD`` or ``BAD`` label on each side is good."""
    return list(
        zip(
            _forward_fill_is_good(labels, boundary),
            reversed(_forward_fill_is_good(reversed(labels), boundary)),
        )
    )


def _classify_blocks(
    blocks: list[Block], rules: BlockRules, article: range
) -> list[Label]:
    labels = [
        rules.label(block, index in article) for index, block in enumerate(blocks)
    ]
    if not article:
        if Label.GOOD in labels:
            return labels
        # No block qualifies as good, so promote those with the next best label.
        best_label = Label.LIKELY if Label.LIKELY in labels else Label.SHORT
        return [Label.GOOD if label is best_label else label for label in labels]

    candidates = [
        index
        for index, label in enumerate(labels)
        if label in (Label.GOOD, Label.LIKELY)
    ]
    paragraphs = [index for index in candidates if not blocks[index].is_heading]
    outside_article = [index for index in paragraphs if index not in article]
    if len(outside_article) == 1 and len(paragraphs) > 2:
        # A single paragraph outside a multi-paragraph article is a side note, not body text.
        labels[outside_article[0]] = Label.SHORT
    for index in filter(article.__contains__, candidates):
        labels[index] = Label.GOOD
    return labels


def _iter_good_blocks(
    blocks: list[Block], rules: BlockRules, article: range
) -> Iterator[Block]:
    labels = _classify_blocks(blocks, rules, article)
    page_flags = _get_neighbour_flags(
        labels, Label.BAD if article or Label.BAD in labels else Label.GOOD
    )
    # Skip boilerplate in the article so ads and share bars don't separate neighbouring blocks.
    article_indices = [index for index in article if not blocks[index].is_furniture]
    article_flags = dict(
        zip(
            article_indices,
            _get_neighbour_flags(
                [labels[index] for index in article_indices], Label.GOOD
            ),
        )
    )
    for index, (block, label) in enumerate(zip(blocks, labels)):
        good_before, good_after = page_flags[index]
        if index in article_flags:
            is_good = any(article_flags[index])
        elif label is Label.SHORT:
            is_good = good_before and good_after
        elif article and block.is_heading:
            is_good = good_after
        else:
            is_good = good_before or good_after
        if is_good:
            yield block


def extract_page_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single page, one block per line."""
    page = Page(html or "")
    good_blocks = _iter_good_blocks(page.blocks, rules, page.article() or range(0))
    return "\n".join(block.text for block in good_blocks)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments.
    Character references are decoded and whitespace within a block is collapsed. Returns one row
    per input row, including duplicates; null, empty and textless pages yield an empty string.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            texts = [
                extract_page_text(html, rules) for html in chunk["text"].to_pylist()
            ]
            yield chunk.set_column(2, "text", pa.array(texts, chunk["text"].type))

    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    extracted_df = map_batches(html_df, extract_batches, html_df.schema)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
