"""Main text extraction using tag-path ratios (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013).

An article's paragraphs share a root-to-leaf tag path whose text is long and heavily punctuated. Text length and
punctuation counts are aggregated per path, converted to ratios and combined into a score, which is weighted by priors
from the markup. Smoothing then propagates paragraph scores to the article's headings, lists and quotes, and blocks
above a threshold are kept as content. Pages are processed independently, so extraction needs no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from stayfill.llm import arrays
from stayfill.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from stayfill.llm.tables import to_valid_utf8
from stayfill.runtime import spread

# Tags, and keywords in class names, ids and roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus foot footer gdpr legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar
    topbar trending widget widgets""".split()
)
# Modifier classes such as "has-sidebar" and "tag-social" describe a property of an element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*-)?(?:has|with|no|tag|category)-\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Tags that structure text. A block's layout container is its nearest enclosing element outside this set.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre table td th tr ul".split()
)
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。、，；：！？،؛؟।]")

# Minimum fractions of the top score for a path to count as story body: alone (_STRONG) or with other blocks (_FAIR).
_STRONG, _FAIR = 0.8, 0.35
_OUTSIDE_ARTICLE_WEIGHT = 1e-6
_OUTSIDE_STORY_WEIGHT = 0.2
_SCORE_DECAY = 0.75
_LINK_DENSITY_THRESHOLD = 0.7


def extract_main_text(pages_df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Extract the blocks of each page whose smoothed score is at least ``threshold`` times the page's top score.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars`` (length in code points). Character
    references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are joined by
    newlines. The text is empty for null or empty HTML and for pages without content. Duplicate rows are preserved,
    nulls in ``page_id`` and ``url`` pass through, and extra columns are ignored.
    """
    html_df = pages_df.select("page_id", "url", to_valid_utf8("html").alias("text"))
    extracted_df = spread(html_df).mapInArrow(
        partial(_extract_batches, threshold=threshold), html_df.schema
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _extract_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        texts = [
            extract_page_text(html, threshold) for html in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "text", pa.array(texts, batch["text"].type)
        )


def extract_page_text(html: str, threshold: float = 0.6) -> str:
    """Return the content blocks of a single page, joined by newlines."""
    elements, blocks, title = parse_blocks(html)
    is_boilerplate = _flag_boilerplate(elements, blocks)
    blocks = [block for block in blocks if not is_boilerplate[block.element]]
    if not blocks:
        return ""
    containers = _find_layout_containers(elements)
    headline = _find_headline(elements, blocks, title)
    scores = _score_tag_paths(elements, blocks, containers)
    scores *= _compute_prior_weights(elements, blocks, scores, headline)
    smoothed = _smooth_scores(elements, blocks, containers, scores, headline)
    selected = (smoothed >= threshold * scores.max()) & (smoothed > 0)
    return "\n".join(
        block.text for block, is_content in zip(blocks, selected) if is_content
    )


def _subtree_sums(
    elements: list[Element], blocks: list[Block], values: Iterable[float]
) -> list[float]:
    sums = [0.0] * len(elements)
    for block, value in zip(blocks, values):
        sums[block.element] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    for index, element in enumerate(elements):
        flags[index] = flags[index] or flags[element.parent]
    return flags


def _is_article(element: Element) -> bool:
    return element.tag == "article" or "articleBody" in element.names


def _is_main(element: Element) -> bool:
    return element.tag == "main" or "main" in element.names.split()


def _flag_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag elements in menus, ads, comments and similar boilerplate. Wrappers around the whole story are exempt."""
    lengths = _subtree_sums(elements, blocks, [len(block.text) for block in blocks])
    block_counts = _subtree_sums(elements, blocks, [1] * len(blocks))
    h1_counts = _subtree_sums(
        elements, blocks, [elements[block.element].tag == "h1" for block in blocks]
    )
    in_story = _propagate_to_descendants(
        elements, [_is_article(element) or _is_main(element) for element in elements]
    )
    flags = []
    for index, element in enumerate(elements):
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", element.names)
            )
        }
        is_header = (element.tag == "header" or "header" in words) and not words & {
            "article",
            "entry",
            "post",
            "story",
        }
        # Some frameworks wrap the whole page in a single form.
        is_form = element.tag == "form" and (
            block_counts[index] < 5 or lengths[index] < 0.8 * lengths[0]
        )
        is_candidate = (
            is_form
            or bool(words & _BOILERPLATE_WORDS)
            or is_header
            and not in_story[index]
        )
        wraps_story = h1_counts[index] and (
            element.tag in ("article", "main") or 2 * lengths[index] > lengths[0]
        )
        flags.append(
            element.tag in _BOILERPLATE_TAGS
            or is_candidate
            and not (wraps_story and element.tag != "header")
        )
    return _propagate_to_descendants(elements, flags)


def _find_layout_containers(elements: list[Element]) -> list[int]:
    """Return the index of each element's nearest layout container. Table cells with paragraphs count as containers."""
    cells = {
        element.parent
        for element in elements
        if element.tag == "p" and elements[element.parent].tag == "td"
    }
    containers: list[int] = []
    for index, element in enumerate(elements):
        is_section = element.tag == "section" and _is_article(
            elements[containers[element.parent]]
        )
        is_text = (element.tag in _TEXT_TAGS or is_section) and index not in cells
        containers.append(containers[element.parent] if is_text else index)
    return containers


def _score_tag_paths(
    elements: list[Element], blocks: list[Block], containers: list[int]
) -> np.ndarray:
    """Score each block by combining its tag path's text and punctuation ratios per node, container and record.

    A path starts a new record when it reappears in another container after a different path, as user comments do.
    """
    path_ids: dict[tuple, int] = {}
    element_paths = [-1]
    for element in elements[1:]:
        classes = (
            "" if element.tag in _TEXT_TAGS else element.classes.rstrip("0123456789")
        )
        element_paths.append(
            path_ids.setdefault(
                (element_paths[element.parent], element.tag, classes), len(path_ids)
            )
        )
    paths = np.array([element_paths[block.element] + 1 for block in blocks])
    non_link_share = np.array([1 - block.link_share for block in blocks])
    node_counts = np.bincount(paths)[paths]
    path_container_keys = paths * len(elements) + [
        containers[block.element] for block in blocks
    ]
    is_first_in_container = np.isin(
        np.arange(len(blocks)), np.unique(path_container_keys, return_index=True)[1]
    )
    container_counts = np.bincount(paths, is_first_in_container)[paths]
    record_counts = np.bincount(
        paths, is_first_in_container & (np.diff(paths, prepend=-1) != 0)
    )[paths]
    text_lengths = np.bincount(
        paths, non_link_share * [len(block.text) for block in blocks]
    )[paths]
    punct_counts = np.bincount(
        paths,
        non_link_share
        * [1 + len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks],
    )[paths]
    return np.sqrt(
        text_lengths * punct_counts / (node_counts * container_counts * record_counts)
    )


def _find_headline(
    elements: list[Element], blocks: list[Block], title: str
) -> Block | None:
    """Return the first heading that makes up most of the page title, falling back to the last ``h1``."""
    headings = [
        block for block in blocks if elements[block.element].tag in HEADING_TAGS
    ]
    title_matches = [
        block
        for block in headings
        if 2 * len(block.text) > len(title) and block.text in title
    ]
    h1_headings = [block for block in headings if elements[block.element].tag == "h1"]
    return next(iter(title_matches + h1_headings[::-1]), None)


def _find_story_element(
    elements: list[Element],
    blocks: list[Block],
    scores: np.ndarray,
    headline: Block | None,
) -> int:
    """Return the index of the headline's nearest ancestor that is an article or has substantial text, else the root."""
    ancestor = headline.element if headline else 0
    is_body = np.array(
        [elements[block.element].tag not in HEADING_TAGS for block in blocks]
    )
    strong_counts = _subtree_sums(
        elements, blocks, is_body & (scores >= _STRONG * scores.max())
    )
    fair_counts = _subtree_sums(
        elements, blocks, is_body & (scores >= _FAIR * scores.max())
    )
    while ancestor and not (
        _is_article(elements[ancestor])
        or strong_counts[ancestor]
        or fair_counts[ancestor] >= 3
    ):
        ancestor = elements[ancestor].parent
    return ancestor


def _compute_prior_weights(
    elements: list[Element],
    blocks: list[Block],
    scores: np.ndarray,
    headline: Block | None,
) -> np.ndarray:
    """Compute weights that penalize blocks outside the headline's story or outside main and article elements.

    The main and article penalties apply only if those elements contain the headline or text that scores high enough.
    """
    parents = [block.element for block in blocks]
    story = _find_story_element(elements, blocks, scores, headline)
    in_story = np.array(
        _propagate_to_descendants(
            elements, [index == story for index in range(len(elements))]
        )
    )[parents]
    weights = np.where(in_story, 1, _OUTSIDE_STORY_WEIGHT)
    for predicate in (_is_main, _is_article):
        element_mask = np.array(
            _propagate_to_descendants(
                elements, [predicate(element) for element in elements]
            )
        )
        block_mask = element_mask[parents]
        weighted = weights * scores
        if (
            headline
            and element_mask[headline.element]
            or (weighted[block_mask] >= _FAIR * weighted.max()).any()
        ):
            weights[~block_mask] *= _OUTSIDE_ARTICLE_WEIGHT
    return weights


def _smooth_scores(
    elements: list[Element],
    blocks: list[Block],
    containers: list[int],
    scores: np.ndarray,
    headline: Block | None,
) -> np.ndarray:
    """Propagate each score across its container and article, and back to the preceding headings.

    A score decays with each nested container, unless that container lies between top-scoring blocks, as a table or
    listing does. It also decays for bare text placed directly in its own container, as is typical of ads and notices.
    """
    container_scores = _score_containers(elements, blocks, containers, scores)
    decayed = container_scores.copy()
    undecayed = container_scores.copy()
    for index, element in enumerate(elements[1:], 1):
        decay = (
            1 if containers[index] != index else _SCORE_DECAY if element.parent else 0
        )
        decayed[index] = max(container_scores[index], decay * decayed[element.parent])
        undecayed[index] = max(container_scores[index], undecayed[element.parent])
    best = np.flatnonzero(scores == scores.max())
    smoothed = scores.copy()
    for index, block in reversed(list(enumerate(blocks))):
        tag = elements[block.element].tag
        is_bare_text = containers[block.element] == block.element
        if block.link_share < _LINK_DENSITY_THRESHOLD or block is headline:
            inherited = (
                undecayed
                if best[0] < index < best[-1] and not is_bare_text
                else decayed
            )[block.element]
            smoothed[index] = max(
                container_scores[block.element],
                _SCORE_DECAY * inherited if is_bare_text else inherited,
            )
            if tag in HEADING_TAGS:
                lookahead = 3 if block is headline and not block.link_share else 1
                smoothed[index] = smoothed[index : index + lookahead + 1].max()
    return smoothed


def _score_containers(
    elements: list[Element],
    blocks: list[Block],
    containers: list[int],
    scores: np.ndarray,
) -> list[float]:
    """Score each container and article with the maximum score of its own blocks."""
    max_scores = [0.0] * len(elements)
    articles = [0]
    for index, element in enumerate(elements[1:], 1):
        articles.append(index if _is_article(element) else articles[element.parent])
    scored_containers = set(
        zip((containers[block.element] for block in blocks), scores.tolist())
    )
    sibling_counts = Counter(
        (elements[container].parent, score) for container, score in scored_containers
    )
    for container, score in scored_containers:
        # Some pages wrap every paragraph or section in its own container.
        parent = elements[container].parent
        for target in (
            container,
            articles[container] or container,
            parent if sibling_counts[parent, score] > 1 else container,
        ):
            max_scores[target] = max(max_scores[target], score)
    return max_scores
