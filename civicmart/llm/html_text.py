"""Extract the main text of web pages using text-to-tag ratios.

Content tends to be contiguous and have a high ratio. Each line's ratio is smoothed with its
neighbours', and a threshold splits the lines into two clusters (Weninger et al. 2010, "CETR: Content
Extraction via Tag Ratios"). The dense cluster locates the content region, which is then extended to
the boundaries of its element so that short titles and closing lines are not dropped.
"""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame

from civicmart.llm.html_lines import Container, Line, parse_lines
from civicmart.llm.rows import batch_measure, with_text_metrics

SIGMA = 1.0

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_MAX_LINK_DENSITY = 0.7
_MIN_ARTICLE_SHARE = 0.2
# Score multiplier for the text directly below the title, so a short article outranks a long comment section.
_TITLE_BONUS = 4


def with_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add a ``text`` column extracted from each page's ``html``, without a shuffle.

    Pages with no content, including null or empty ones, get an empty string. Malformed HTML never raises.
    """
    return with_text_metrics(
        pages,
        "html",
        batch_measure(lambda html: {"text": extract_main_text(html, sigma)}),
        "text string",
    )


def extract_main_text(html: str, sigma: float = SIGMA) -> str:
    """Return a page's content blocks, separated by blank lines. ``sigma`` is measured in lines."""
    lines = _correct_markup_hints(parse_lines(html))
    ratios = compute_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, sigma)
    threshold = find_cluster_threshold(smoothed[ratios > 0])
    dense_mask = (smoothed >= threshold) & (ratios > 0)
    return "\n\n".join(
        line.text
        for line in _select_content_region(lines, dense_mask, ratios >= threshold)
    )


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return the number of text characters per tag for each line.

    Link text is excluded. Boilerplate lines get a ratio of 0, as do lines outside the page's article
    elements if those elements contain any text.
    """
    ratios = np.array(
        [
            0 if line.furniture else _count_non_link_chars(line) / max(1, line.tags)
            for line in lines
        ]
    )
    article_ratios = np.where([line.article for line in lines], ratios, 0)
    return article_ratios if article_ratios.any() else ratios


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the array boundaries."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def find_cluster_threshold(values: np.ndarray) -> float:
    """Find the k-means boundary between two clusters, with one centroid fixed at 0 and one starting at the maximum.

    Fixing the sparse centroid at 0 avoids splitting a page that consists entirely of content.
    """
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _correct_markup_hints(lines: list[Line]) -> list[Line]:
    """Clear boilerplate and article markers that conflict with the page's text distribution.

    An element with the title, several paragraphs and most of the text is not boilerplate, even if it is a
    form or named "sidebar-layout". Articles with no title and a small share of the text are teasers.
    """
    total_chars = sum(map(_count_non_link_chars, lines))
    lines_by_boilerplate_id = defaultdict(list)
    for line in lines:
        lines_by_boilerplate_id[line.furniture].append(line)
    for boilerplate_id, group in lines_by_boilerplate_id.items():
        tag_counts = Counter(line.tag for line in group)
        if (
            boilerplate_id
            and tag_counts["h1"]
            and tag_counts["p"] > 1
            and 2 * sum(map(_count_non_link_chars, group)) > total_chars
        ):
            lines = [
                line._replace(furniture=0) if line.furniture == boilerplate_id else line
                for line in lines
            ]

    content_lines = [line for line in lines if not line.furniture]
    article_lines = [line for line in content_lines if line.article]
    below_min_share = sum(
        map(_count_non_link_chars, article_lines)
    ) < _MIN_ARTICLE_SHARE * sum(map(_count_non_link_chars, content_lines))
    if below_min_share and all(line.tag != "h1" for line in article_lines):
        return [line._replace(article=0) for line in lines]
    return lines


def _select_content_region(
    lines: list[Line], dense_mask: np.ndarray, raw_dense_mask: np.ndarray
) -> list[Line]:
    """Return the lines of the container with the most dense text (first on ties), plus any title just before it.

    The region never extends to the whole body. There it spans only prose and lines that are dense before smoothing.
    """
    containers = _assign_containers(lines)
    scores = Counter()
    for i in np.flatnonzero(dense_mask):
        scores[containers[i]] += len(lines[i].text)
    title_indices = [
        i
        for i, line in enumerate(lines[:-1])
        if line.tag == "h1" and not line.furniture
    ]
    for container_below_title in {
        containers[i + 1] for i in title_indices
    } & scores.keys():
        scores[container_below_title] *= _TITLE_BONUS
    [(best_container, _)] = scores.most_common(1)

    # An article may continue in sibling containers, provided they have dense text and contain only prose.
    mixed_containers = {
        container
        for line, container in zip(lines, containers, strict=True)
        if line.tag not in _PROSE_TAGS
    }
    paragraph_counts = Counter(containers[i] for i in np.flatnonzero(raw_dense_mask))
    region = {best_container} | {
        c
        for c in scores.keys() - mixed_containers
        if c.parent == best_container.parent != 0 and paragraph_counts[c] > 1
    }
    candidates = [
        (
            line,
            container in region
            and (container.number > 0 or is_dense or line.tag in _PROSE_TAGS),
        )
        for line, container, is_dense in zip(
            lines, containers, raw_dense_mask, strict=True
        )
        if _is_content_line(line)
    ]
    region_indices = [i for i, (_, in_region) in enumerate(candidates) if in_region]
    if not region_indices:
        return []
    start = (
        region_indices[0] - 1
        if region_indices[0] and candidates[region_indices[0] - 1][0].tag == "h1"
        else region_indices[0]
    )
    return [line for line, _ in candidates[start : region_indices[-1] + 1]]


def _assign_containers(lines: list[Line]) -> list[Container]:
    """Return each line's container, merging siblings that share a class or contain a single line each."""
    line_counts = Counter(line.box for line in lines)

    def resolve_container(line: Line) -> Container:
        if line.article:
            return Container(line.article)
        should_merge = line.box.kind or line_counts[line.box] == 1
        return (
            Container(line.box.parent, kind=line.box.kind or "paragraph")
            if should_merge
            else line.box
        )

    return list(map(resolve_container, lines))


def _is_content_line(line: Line) -> bool:
    """Return whether a line is neither boilerplate nor an entry in a link list."""
    return not line.furniture and (
        line.tag in _PROSE_TAGS or line.link_chars <= _MAX_LINK_DENSITY * len(line.text)
    )


def _count_non_link_chars(line: Line) -> int:
    return max(0, len(line.text) - line.link_chars)
