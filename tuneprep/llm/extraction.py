"""Extract the main text of web pages using content extraction via tag ratios (Weninger et al., 2010).

1. Split the page into lines on parser events and count the tags preceding each line; see ``html_lines``.
2. Compute each line's text-to-tag ratio. Link text and explicitly marked boilerplate do not count as text, and an
   element name that only suggests boilerplate lowers the ratio.
3. Smooth the ratios with a Gaussian kernel and find the content threshold with two-means clustering.
4. Score each region by the length of its content lines only, with a boost for a title or an ``<article>``. Keep the
   top-scoring region, including short lines such as headings and one-word paragraphs, along with regions of the same
   kind that are separated from it only by boilerplate.
5. Unless that region is an ``<article>``, which has explicit boundaries, also keep neighbouring regions that contain
   content lines and are not user comments.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate, groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tuneprep.llm.html_lines import Element, Line, is_boilerplate_heading, parse_lines
from tuneprep.llm.texts import map_texts
from tuneprep.settings import require_positive

# The standard deviation of the smoothing kernel, in lines.
SMOOTHING = 1.0

# Score multiplier for a region that contains the page title or is marked as an article.
TITLE_WEIGHT = 4

# Scales a line's text length, for both its ratio and its score, inside an element whose name suggests boilerplate.
DOUBTED_SHARE = 0.5


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING, html: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main content, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Pages are never truncated, and malformed markup is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages produce an empty string; if all lines tie, all count as content. All rows, including
    duplicates, and all other columns are preserved, and empty input returns no rows.
    """
    require_positive(smoothing=smoothing)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, smoothing) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(extract_batch, html, "string"))


def main_text(page: str, smoothing: float = SMOOTHING) -> str:
    lines, regions = parse_lines(page)
    is_readable = [not (line.is_furniture or line.is_menu) for line in lines]
    if not any(is_readable):
        return ""
    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 1) for line in lines])
        * is_readable
    )
    char_counts = np.where(
        [line.element.doubted for line in lines],
        DOUBTED_SHARE * char_counts,
        char_counts,
    )
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    is_content = content_line_mask(ratios, smoothing) & is_readable
    if not is_content.any():
        return ""
    article_indices = _PageLayout(
        lines, regions, char_counts.tolist(), ratios.tolist()
    ).article(is_content.tolist())
    return "\n\n".join(lines[idx].text for idx in article_indices)


def content_line_mask(ratios: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Flag the upper cluster of the smoothed ratios. Log scaling stops a single paragraph from forming it alone."""
    log_ratios = np.log1p(gaussian_smooth(ratios, smoothing))
    return log_ratios >= two_means_threshold(log_ratios)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalizing the weights at the array boundaries."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split, computed exactly in one dimension."""
    sorted_values, n = np.sort(values), len(values)
    if math.isclose(sorted_values[0], sorted_values[-1]):
        return sorted_values[0]
    lower_sizes = np.arange(1, n)
    prefix_sums = np.cumsum(sorted_values)
    separation = (prefix_sums[-1] * lower_sizes - prefix_sums[:-1] * n) ** 2 / (
        lower_sizes * (n - lower_sizes)
    )
    return sorted_values[np.argmax(separation) + 1]


class _PageLayout:
    """A page's lines, their readable character counts, and region adjacency with boilerplate excluded."""

    def __init__(
        self,
        lines: list[Line],
        regions: list[Element],
        chars: list[float],
        ratios: list[float],
    ):
        self.lines = lines
        self.chars = chars
        self.ratios = ratios
        self._places = offsets = list(accumulate(map(bool, chars), initial=0))
        self._filled = [
            region for region in regions if offsets[region.end] > offsets[region.first]
        ]
        self._starting = {
            (region.kind, offsets[region.first]): region for region in self._filled
        }
        self._ending = {
            (region.kind, offsets[region.end]): region for region in self._filled
        }
        self.owners = [self._owner(line.element.region) for line in lines]

    def article(self, is_content: list[bool]) -> list[int]:
        """Return the line indices of the top-scoring region and its neighbouring content."""
        titled_regions = self._titled()
        scores = Counter()
        lengths = Counter()
        for owner, n_chars, is_content_line in zip(self.owners, self.chars, is_content):
            is_boosted = owner in titled_regions or owner.article is not None
            scores[owner] += (
                n_chars * is_content_line * (TITLE_WEIGHT if is_boosted else 1)
            )
            lengths[owner] += n_chars
        best_region = max(scores, key=lambda owner: (scores[owner], lengths[owner]))
        if best_region.article:
            return self._marked_up(best_region.article)

        start, end = self._continued(best_region, *self._own_span(best_region, lengths))
        start = self._from_title(best_region, start, end)
        indices = sorted(
            self._readable(start, end)
            + self._beside(best_region, start, end, is_content)
        )
        if indices[0] < start:
            return (
                self._readable(
                    self._from_title(best_region, indices[0], end), indices[0]
                )
                + indices
            )
        return indices

    def _marked_up(self, article: Element) -> list[int]:
        """Return the line indices of an ``<article>`` and its same-kind siblings, plus a preceding title if untitled."""
        parts = (part for part in self._filled if part.kind == article.kind)
        indices = [
            idx for part in parts for idx in self._readable(part.first, part.end)
        ]
        preceding = (
            []
            if any(self.lines[idx].is_title for idx in indices)
            else self._readable(0, indices[0])[-1:]
        )
        return [idx for idx in preceding if self.lines[idx].is_title] + indices

    def _beside(
        self, region: Element, start: int, end: int, is_content: list[bool]
    ) -> list[int]:
        """Return content line indices outside ``[start, end)`` in the nearest enclosing region with additional text.

        Fine print next to menus gets classified as content, so a line qualifies only if it is a paragraph in a separate
        region without a menu, or if its ratio is at least the span's maximum. The rest of its passage in that region is
        included too. For an untitled article, the passage with the nearest preceding title is included as its lead.
        """
        offsets, container = self._places, region
        while (
            container.parent
            and offsets[start] <= offsets[container.first]
            and offsets[container.end] <= offsets[end]
        ):
            container = container.parent.region
        menu_regions = (
            owner
            for owner, line in zip(self.owners, self.lines)
            if line.is_menu and not line.is_furniture
        )
        excluded_regions = {container, *menu_regions}
        max_ratio = max(self.ratios[start:end])

        def is_eligible(idx: int) -> bool:
            line = self.lines[idx]
            is_paragraph = (
                line.element is not self.owners[idx]
                and self.owners[idx] not in excluded_regions
            )
            is_body_text = not (line.is_heading or line.element.doubted)
            return (
                is_content[idx]
                and is_body_text
                and (is_paragraph or self.ratios[idx] >= max_ratio)
            )

        def continues_article(idx: int) -> bool:
            return not (
                self.lines[idx].is_heading
                and is_boilerplate_heading(self.lines[idx].text)
            )

        sides = self._readable(container.first, start), takewhile(
            continues_article, self._readable(end, container.end)
        )
        passages = [
            list(run)
            for side in sides
            for _, run in groupby(side, self.owners.__getitem__)
        ]
        span_lines = [self.lines[idx] for idx in self._readable(start, end)]
        is_untitled = not (
            span_lines[0].is_heading or any(line.is_title for line in span_lines)
        )
        title_idx = max(
            (idx for idx in sides[0] if is_untitled and self.lines[idx].is_title),
            default=None,
        )
        indices = [
            idx
            for passage in passages
            if title_idx in passage or any(map(is_eligible, passage))
            for idx in passage
        ]
        return self._without_remarks(indices, start, end) if indices else []

    def _without_remarks(self, indices: list[int], start: int, end: int) -> list[int]:
        """Filter out user comments: multiple same-kind regions outside ``[start, end)`` that each begin with a byline."""

        def has_byline(region: Element) -> bool:
            line = self.lines[region.first]
            if region.is_single_line or line.is_heading or line.is_furniture:
                return False
            is_label = line.link_chars > 0 or line.element is line.element.region
            return (
                is_label and self.ratios[region.first] < self.ratios[region.first + 1]
            )

        regions_by_kind = defaultdict(list)
        depth_deltas = [0] * (len(self.lines) + 1)
        for region in self._filled:
            regions_by_kind[region.kind].append(region)
        for group in regions_by_kind.values():
            if len(group) > 1 and all(
                (member.end <= start or member.first >= end) and has_byline(member)
                for member in group
            ):
                for region in group:
                    depth_deltas[region.first] += 1
                    depth_deltas[region.end] -= 1
        comment_depths = list(accumulate(depth_deltas))
        return [idx for idx in indices if not comment_depths[idx]]

    def _titled(self) -> set[Element]:
        """Return the regions that contain a title or whose text directly follows the page title."""
        titled_regions, after_title = set(), False
        for idx in self._readable(0, len(self.lines)):
            line = self.lines[idx]
            if line.is_title or after_title:
                titled_regions.add(self.owners[idx])
            after_title = line.echoes_title or (after_title and line.is_heading)
        return titled_regions

    def _owner(self, region: Element) -> Element:
        """Return the owning region. Adjacent same-kind, single-line regions are paragraphs or cells of their parent."""
        neighbours = self._before(region), self._after(region)
        is_paragraph = region.is_single_line and any(
            other and other.is_single_line for other in neighbours
        )
        return region.parent.region if is_paragraph else region

    def _before(self, region: Element) -> Element | None:
        return self._ending.get((region.kind, self._places[region.first]))

    def _after(self, region: Element) -> Element | None:
        return self._starting.get((region.kind, self._places[region.end]))

    def _own_span(self, region: Element, lengths: Counter[Element]) -> tuple[int, int]:
        """Return the half-open line range covering the region's own lines and its content subregions."""

        def belongs_to_region(owner: Element) -> bool:
            is_body = (
                owner.parent is region
                and region.tag != "body"
                and lengths[owner] > lengths[region]
            )
            return (
                owner is region
                or is_body
                or (owner.tag == "section" and not owner.names)
            )

        indices = [
            idx
            for idx in self._readable(region.first, region.end)
            if belongs_to_region(self.owners[idx])
        ]
        return indices[0], indices[-1] + 1

    def _continued(self, region: Element, start: int, end: int) -> tuple[int, int]:
        """Extend the region's ``[start, end)`` line range across adjacent regions of the same kind."""
        if region.tag in ("section", "article") or region.names:
            prev_region = next_region = region
            while prev_region := self._before(prev_region):
                start = prev_region.first
            while next_region := self._after(next_region):
                end = next_region.end
        return start, end

    def _from_title(self, region: Element, start: int, end: int) -> int:
        """Return the start index, moved back to the enclosing region's title or the preceding headings if untitled."""
        if any(line.element.tag == "h1" for line in self.lines[start:end]):
            return start
        if region.parent and (container := region.parent.region).tag != "body":
            for idx in self._readable(container.first, start):
                if self.owners[idx] is container and self.lines[idx].is_title:
                    return idx
        for idx in reversed(self._readable(0, start)):
            if not self.lines[idx].is_heading or self.lines[start].element.tag == "h1":
                break
            start = idx
        return start

    def _readable(self, start: int, end: int) -> list[int]:
        return [idx for idx in range(start, end) if self.chars[idx]]
