"""Extracts the main text of web pages using text-to-tag ratios.

Prose has many characters per tag, while menus and other boilerplate have few. Per-line ratios are
smoothed with a Gaussian kernel, which boosts short lines next to long ones, and then thresholded
into two clusters (Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010). The
high-density lines determine the content region, which is aligned to its element's boundaries so
that headings and short trailing paragraphs are retained. Content that spans several article
elements gets one region per article.

Ratios are weighted by markup: text in links or boilerplate elements has zero weight, and text
marked as article content or under a headline has a higher weight.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from stallwise.llm.batches import map_texts
from stallwise.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, parse_lines

# Tags and class, id or role keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Text length multiplier, applied once for being in an article and once for being under a headline.
_EMPHASIS_WEIGHT = 5


@dataclass(slots=True)
class _BlockContext:
    """A block's nearest multi-line container (``holder``) and which ``branch`` of it holds the block."""

    holder: Block
    branch: Block
    article: Block | None = None
    declared_as: frozenset[str] = frozenset()
    in_article_header: bool = False
    is_furniture: bool = False


def _get_attribute_words(block: Block) -> set[str]:
    """Return a block's class, id and role words, skipping likely generated names with inner digits."""
    names = " ".join(
        block.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    parts = [part.rstrip("0123456789") for part in re.split(r"[\s_-]+", names)]
    return {
        word.lower()
        for part in parts
        if part.isalpha()
        for word in _NAME_WORD_PATTERN.findall(part)
    }


def _find_content_wrappers(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Find blocks that wrap the content. These aren't boilerplate even if named "with-sidebar"."""
    cum_chars, cum_headlines, cum_paragraphs = (
        [0, *accumulate(counts)]
        for counts in zip(
            *[
                (len(line.text), line.is_headline, line.block.tag == "p")
                for line in lines
            ]
        )
    )
    wrappers = set()
    for block in blocks:
        has_headline = cum_headlines[block.end] > cum_headlines[block.first]
        has_most_text = (
            2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
        )
        is_main_content = (
            has_most_text
            and cum_paragraphs[block.end] - cum_paragraphs[block.first] > 1
        )
        if (
            block.tag in ("body", "main")
            or has_headline
            and (block.tag == "article" or is_main_content)
        ):
            while block and block not in wrappers:
                wrappers.add(block)
                block = block.parent
    return wrappers


def _get_line_contexts(lines: list[Line], blocks: list[Block]) -> list[_BlockContext]:
    """Return the block context of each line."""
    wrappers = _find_content_wrappers(lines, blocks)
    contexts = {blocks[0]: _BlockContext(blocks[0], blocks[0])}
    for block in blocks[1:]:
        parent_context = contexts[block.parent]
        attribute_words = _get_attribute_words(block) if block.attributes else set()
        boilerplate_hints = attribute_words & _BOILERPLATE_WORDS
        # Treat a nested article as a user comment on the outer article.
        if (
            block.tag in _BOILERPLATE_TAGS
            or block.tag == "article"
            and parent_context.article
        ):
            boilerplate_hints.add(block.tag)
        content_hints = parent_context.declared_as | _CONTENT_WORDS & {
            block.tag,
            *attribute_words,
        }
        in_article = block.parent.tag == "main" or not content_hints.isdisjoint(
            _ARTICLE_WORDS
        )
        is_article_header = boilerplate_hints == {"header"} and in_article
        is_container = block.end - block.first > 1 and (
            block.tag not in PROSE_TAGS or block.tag == "td"
        )
        container = (
            block if is_container or block.tag == "article" else parent_context.holder
        )
        contexts[block] = _BlockContext(
            container,
            block if container in (block, block.parent) else parent_context.branch,
            block if block.tag == "article" else parent_context.article,
            content_hints,
            parent_context.in_article_header
            or is_article_header
            and block not in wrappers,
            parent_context.is_furniture
            or bool(boilerplate_hints)
            and not is_article_header
            and block not in wrappers,
        )
    return [contexts[line.block] for line in lines]


def _is_mostly_link(line: Line) -> bool:
    return line.link_chars > 0.7 * len(line.text)


def _is_content_candidate(line: Line, context: _BlockContext) -> bool:
    if context.is_furniture:
        return False
    is_link = line.block.tag != "p" and _is_mostly_link(line)
    return line.block.tag in HEADING_TAGS or not (is_link or context.in_article_header)


def _weighted_text_lengths(
    lines: list[Line], contexts: list[_BlockContext], candidates: list[int]
) -> np.ndarray:
    """Return each line's weighted character count, the numerator of its text-to-tag ratio."""
    headline_positions = [
        pos for pos, i in enumerate(candidates) if lines[i].is_headline
    ]
    headline_containers = {
        contexts[i].holder
        for pos in headline_positions
        for i in candidates[pos : pos + 2]
    }
    lengths = np.zeros(len(lines))
    for i in candidates:
        num_hints = bool(contexts[i].declared_as) + (
            contexts[i].holder in headline_containers
        )
        lengths[i] = (
            len(lines[i].text) - lines[i].link_chars
        ) * _EMPHASIS_WEIGHT**num_hints
    return lengths


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, renormalizing the weights at the edges."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    crop = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Cluster ``values`` with exact 2-means and return the minimum of the upper cluster."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _find_content_sections(
    best: Block, lines: list[Line], contexts: list[_BlockContext]
) -> set[Block]:
    """Return ``best`` and its related containers: same-kind siblings and the headline container."""
    headline_containers = {
        context.holder for line, context in zip(lines, contexts) if line.is_headline
    }
    wrapper = best
    while wrapper not in headline_containers and wrapper.parent:
        wrapper = wrapper.parent
    has_wrapper = wrapper is not best and wrapper.end - wrapper.first < len(lines)
    if not (has_wrapper or best.tag == "section" or "class" in best.attributes):
        return {best}
    siblings = {
        context.holder for context in contexts if context.holder.parent is best.parent
    }
    matching_siblings = {
        container for container in siblings if container.kind == best.kind
    }
    return matching_siblings | {wrapper} if has_wrapper else matching_siblings


def _are_sibling_blocks(left: Block, right: Block) -> bool:
    """Return whether two blocks are siblings, directly or through wrappers of the same kind."""
    left, right = left.parent, right.parent
    while left is not right and left and right and left.kind == right.kind:
        left, right = left.parent, right.parent
    return left is right


def _parts(
    best: Block,
    lines: list[Line],
    contexts: list[_BlockContext],
    dense_lines: dict[int, float],
) -> set[Block]:
    """Return ``best`` and the dense or same-kind sibling articles that continue its content."""
    articles = {best}
    for article in {context.article for context in contexts} - {best, None}:
        span = range(article.first, article.end)
        link_lines = [lines[i] for i in span if lines[i].link_chars]
        # A linked heading, or any link line in low-density text, marks a teaser for another story.
        if any(i in dense_lines for i in span):
            is_continuation = not any(
                line.block.tag in HEADING_TAGS and _is_mostly_link(line)
                for line in link_lines
            )
        else:
            is_continuation = article.kind == best.kind and not any(
                map(_is_mostly_link, link_lines)
            )
        if is_continuation and _are_sibling_blocks(article, best):
            articles.add(article)
    return articles


def _find_content_regions(
    lines: list[Line], contexts: list[_BlockContext], dense_lines: dict[int, float]
) -> list[range]:
    """Return the content line ranges around the container with the most high-density text.

    ``dense_lines`` maps the index of each high-density line to its weighted text length.
    """
    scores: Counter[Block] = Counter()
    for i, length in dense_lines.items():
        scores[contexts[i].holder] += length
    best = max(scores, key=scores.get)
    peak_index = max(
        (i for i in dense_lines if contexts[i].holder is best), key=dense_lines.get
    )
    if article := contexts[peak_index].article:
        return [
            range(part.first, part.end)
            for part in _parts(article, lines, contexts, dense_lines)
        ]

    # With no article element, bound the region by the container's prose blocks and the branches of
    # the peak branch's kind. If that kind covers only one line, use dense branches with its tag.
    sections = _find_content_sections(best, lines, contexts)
    peak_branch = contexts[peak_index].branch
    branch_by_line = {
        i: context.branch
        for i, context in enumerate(contexts)
        if context.holder in sections
    }
    matching_indices = [
        i for i, branch in branch_by_line.items() if branch.kind == peak_branch.kind
    ]
    if len(matching_indices) == 1:
        matching_indices = [
            i
            for i, branch in branch_by_line.items()
            if branch.tag == peak_branch.tag and i in dense_lines
        ]
    content_indices = [
        *matching_indices,
        *(i for i, branch in branch_by_line.items() if branch.tag in PROSE_TAGS),
    ]
    first = min(content_indices)
    last = max(content_indices)
    headline_indices = [
        i for i in range(max(first - 3, 0), first + 1) if lines[i].is_headline
    ]
    return [range(headline_indices[-1] if headline_indices else first, last + 1)]


def parse_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text of a page's content regions, one block per line in document order."""
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    contexts = _get_line_contexts(lines, blocks)
    candidates = [
        i for i, line in enumerate(lines) if _is_content_candidate(line, contexts[i])
    ]
    lengths = _weighted_text_lengths(lines, contexts, candidates)
    if not lengths.any():
        return ""
    # Log scaling prevents a single very long paragraph from forming its own cluster.
    density = gaussian_smooth(
        np.log1p(lengths / [max(line.tags, 1) for line in lines]), sigma
    ) * (lengths > 0)
    dense_indices = np.flatnonzero(density >= cluster_threshold(density))
    content_indices = set().union(
        *_find_content_regions(
            lines,
            contexts,
            dict(zip(dense_indices.tolist(), lengths[dense_indices].tolist())),
        )
    )
    return "\n".join(lines[i].text for i in candidates if i in content_indices)


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``sigma`` is the smoothing width, in lines. Malformed HTML is parsed on a
    best-effort basis. Null, empty and boilerplate-only pages produce an empty string. Ties between
    equally dense, unrelated regions go to the first. Does not shuffle.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_texts(html_docs):
        return [[parse_main_text(html, sigma) for html in html_docs.to_pylist()]]

    return map_texts(
        pages, ["page_id", "url"], extract_texts, "text string", text="html"
    )
