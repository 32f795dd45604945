"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The node with the highest sum of child
densities is the core of the article. The minimum density on the path from the core to the body is the threshold for
including additional content.

Boilerplate, such as menus and ads, is counted as link text and is never returned. Suspected comment threads are also
counted as link text, but are kept if they are inside the article.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from squadworth.llm.batches import limit_batch_size
from squadworth.llm.expressions import sanitize_text
from squadworth.llm.page_furniture import find_boilerplate, find_comment_threads
from squadworth.llm.page_tree import (
    NodeCounts,
    Node,
    count_contents,
    path_to_body,
    parse_page,
    with_descendants,
)

# Minimum fraction of the core's density and density sum required of a subtree whose markup doesn't match the core's.
MIN_PART_RATIO = 0.5


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add a column with the main text of each page, one line per block.

    Pages are parsed in full, even if long, deeply nested or malformed. Null, empty and boilerplate-only pages produce
    an empty string. If subtrees tie on density sum, the first becomes the core. Rows are processed independently and
    none are dropped, so empty input gives empty output. An existing ``output_column`` is overwritten.
    """

    @arrow_udf("string")
    @limit_batch_size(pages.sparkSession)
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(output_column, extract(sanitize_text(html_column)))


def main_text(page: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_page(page)
    raw_counts = count_contents(nodes)
    boilerplate = find_boilerplate(nodes, raw_counts)
    counts = count_contents(
        nodes, as_links=boilerplate | find_comment_threads(nodes, raw_counts)
    )
    content = [node for node in nodes if node not in boilerplate]
    selected = with_descendants(_ContentSelector(content, counts).subtrees(), content)
    return "\n".join(node.text for node in content if node.text and node in selected)


def composite_density(counts: NodeCounts, body: NodeCounts) -> float:
    """Compute a node's composite text density. The log base is clamped to at least 2, as it is 1 on link-free pages."""
    if not counts.plain_characters:
        return 0.0
    link_ratio_sum = (
        counts.link_characters / counts.plain_characters
        + body.link_characters / body.characters
    )
    inverse_link_ratio = (
        counts.characters
        / max(1, counts.link_characters)
        * counts.tags
        / max(1, counts.link_tags)
    )
    return (
        counts.characters
        / counts.tags
        * math.log(
            inverse_link_ratio,
            max(2, math.log(link_ratio_sum * counts.characters + math.e)),
        )
    )


class _ContentSelector:
    """Selects content using each node's density, its child density sum, and the highest-sum node in its subtree."""

    def __init__(self, nodes: list[Node], counts: dict[Node, NodeCounts]):
        self._nodes = nodes
        self._counts = counts
        self._body = nodes[0]
        self._density = {
            node: composite_density(counts[node], counts[self._body]) for node in nodes
        }
        self._sums = dict.fromkeys(nodes, 0.0)
        self._best = {}
        for node in reversed(nodes):
            self._best[node] = max(node, self._best.get(node, node), key=self._sums.get)
            if parent := node.parent:
                self._sums[parent] += self._density[node]
                self._best[parent] = max(
                    self._best[node], self._best.get(parent, node), key=self._sums.get
                )
        self._headlines = [
            node for node in nodes if node.tag == "h1" and counts[node].characters
        ]

    def subtrees(self) -> set[Node]:
        """Return the ``article`` enclosing the core, or else the core plus other subtrees that meet the threshold."""
        core = self._core()
        path = list(path_to_body(core))
        if article := next((node for node in path if node.tag == "article"), None):
            return {article}
        threshold = min(self._density[node] for node in path)
        return {
            core,
            *self._further_parts(path, threshold),
            *self._lead(core, threshold),
        }

    def _core(self) -> Node:
        """Find the core node, using the headline when unrelated notices make a wrapper outscore a short article."""
        core = self._best[self._body]
        headline_path = (
            list(path_to_body(self._headlines[0])) if len(self._headlines) == 1 else []
        )
        paragraph_parents = {
            node.parent for node in self._nodes if node.tag == "p" or node.text
        }
        for child in reversed(headline_path):
            if (
                child.parent is core
                and core not in paragraph_parents
                and self._counts[child].runs > 1
            ):
                if core is self._body or child.tag in ("article", "main"):
                    core = self._best[child]
        return core

    def _further_parts(self, path: list[Node], threshold: float) -> Iterator[Node]:
        """Yield sibling content along the core-to-body path: sections, matching elements and high-scoring subtrees."""
        path_child_by_parent = {node.parent: node for node in path[:-1]}
        core = path[0]
        for node in self._nodes:
            path_sibling, best = (
                path_child_by_parent.get(node.parent, node),
                self._best[node],
            )
            if path_sibling is node:
                continue
            css_class = node.attributes.get("class")
            matches_sibling = (node.tag, css_class) == (
                path_sibling.tag,
                path_sibling.attributes.get("class"),
            )
            meets_min_ratio = all(
                scores[best] >= MIN_PART_RATIO * scores[core]
                for scores in (self._density, self._sums)
            )
            if matches_sibling and node.tag == "section" and self._density[node]:
                yield from (node, path_sibling)
            elif self._density[node] >= threshold and matches_sibling and css_class:
                yield node
            elif (
                self._density[node] >= threshold
                and meets_min_ratio
                and self._counts[best].runs > 1
            ):
                yield best

    def _lead(self, core: Node, threshold: float) -> list[Node]:
        """Return the last headline if it precedes the core, plus any text between them that meets the threshold."""
        start = self._headlines[-1] if self._headlines else core
        lead_nodes = self._nodes[self._nodes.index(start) : self._nodes.index(core)]
        return lead_nodes[:1] + [
            node
            for node in lead_nodes
            if node.text and self._density[node] >= threshold
        ]
