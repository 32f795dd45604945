"""Detect web page boilerplate from markup hints and from the structure of menus and comment threads."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from squadworth.llm.page_tree import (
    HEADING_TAGS,
    NodeCounts,
    Node,
    path_to_body,
    with_descendants,
)

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of modifier classes, such as "has-sidebar", which describe an element rather than identify it.
MODIFIERS = frozenset("category has is no tag with without".split())
ARTICLE_WORDS = frozenset("article entry main post story".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Longer names are most likely anchors generated from a heading.
MAX_NAME_WORDS = 3
# Ids that mark comment threads even when they match the heading text.
COMMENT_THREAD_IDS = ("comments", "replies")

# Minimum link count and link text ratio for a node to be classified as a menu, regardless of its name.
MENU_LINKS, MENU_SHARE = 3, 0.8
# A comment is one of several similar sibling elements, each with a few text runs starting with a byline.
COMMENT_TAGS = ("article", "div", "li")
COMMENT_RUNS = range(2, 9)
LONGEST_BYLINE = 48
TITLE_TAGS = ("h1", "h2", "h3")


def find_boilerplate(nodes: list[Node], counts: dict[Node, NodeCounts]) -> set[Node]:
    """Return menus, elements marked as boilerplate, and their descendants. Markers on article wrappers are ignored."""
    article_nodes = with_descendants(
        {node for node in nodes if node.tag in ("article", "main")}, nodes
    )
    anchors = _find_heading_anchors(nodes)

    def is_menu(node: Node) -> bool:
        node_counts = counts[node]
        is_link_dense = (
            node_counts.link_tags >= MENU_LINKS
            and node_counts.link_characters >= MENU_SHARE * node_counts.characters
        )
        return is_link_dense and not _contains_most_text(node, counts, nodes[0])

    menus = {node for node in nodes[1:] if node.tag == "nav" or is_menu(node)}
    marked = {
        node
        for node in nodes[1:]
        if _has_boilerplate_marker(node, node in article_nodes, node in anchors)
    }
    return with_descendants(
        (menus | marked) - _find_content_wrappers(nodes, counts, menus), nodes
    )


def find_comment_threads(
    nodes: list[Node], counts: dict[Node, NodeCounts]
) -> set[Node]:
    """Return elements structured like a comment thread, and their descendants. Lists in an article may also match."""
    first_runs = {}
    threads = defaultdict(set)
    headline_ancestors = _find_tag_with_ancestors("h1", nodes)
    for node in reversed(nodes):
        if first_run := node if node.text else first_runs.get(node):
            first_runs[node.parent] = first_run
            has_byline = (
                len(first_run.text) <= LONGEST_BYLINE
                and first_run.parent.tag not in TITLE_TAGS
            )
            if (
                has_byline
                and node.tag in COMMENT_TAGS
                and counts[node].runs in COMMENT_RUNS
                and node not in headline_ancestors
            ):
                threads[node.parent, node.tag, node.attributes.get("class")].add(node)
    posts = (
        post
        for (*_, css_class), thread in threads.items()
        if len(thread) > (1 if css_class else 2)
        for post in thread
    )
    # If the page has no headline, an element containing most of its text is more likely the article than a comment.
    return with_descendants(
        {
            post
            for post in posts
            if headline_ancestors or not _contains_most_text(post, counts, nodes[0])
        },
        nodes,
    )


def _find_content_wrappers(
    nodes: list[Node], counts: dict[Node, NodeCounts], menus: set[Node]
) -> set[Node]:
    """Return nodes that contain either ``main``, or both most of the page's text and an article indicator.

    Indicators are the headline, the page's only ``article`` if it has a title, and a menu nested in a form.
    """
    articles = {node for node in nodes if node.tag == "article"}
    sole_article = (
        articles & _find_tag_with_ancestors("h2", nodes) if len(articles) == 1 else ()
    )
    page_forms = {node for node in _with_ancestors(menus) - menus if node.tag == "form"}
    candidates = (
        _find_tag_with_ancestors("h1", nodes)
        | _with_ancestors(sole_article)
        | page_forms
    )
    return _find_tag_with_ancestors("main", nodes) | {
        node for node in candidates if _contains_most_text(node, counts, nodes[0])
    }


def _find_heading_anchors(nodes: list[Node]) -> set[Node]:
    """Return headings and sections whose id is a title slug, such as "related-work", rather than a boilerplate marker.

    To confirm the convention, at least one heading (or section, respectively) needs a slug with no boilerplate words.
    """
    headings = {
        run.parent: run.text
        for run in reversed(nodes)
        if run.text and run.parent.tag in HEADING_TAGS
    }
    sections = {
        heading.parent: title
        for heading, title in headings.items()
        if heading.parent.tag == "section"
    }
    anchors = set()
    for titles in (headings, sections):
        id_words = {node: _split_name(node.attributes.get("id", "")) for node in titles}
        slugs = {
            node: words
            for node, words in id_words.items()
            if words and words == _split_name(titles[node])
        }
        if any(map(BOILERPLATE_WORDS.isdisjoint, slugs.values())):
            anchors |= {
                node
                for node in slugs
                if node.attributes["id"].lower() not in COMMENT_THREAD_IDS
            }
    return anchors


def _find_tag_with_ancestors(tag: str, nodes: list[Node]) -> set[Node]:
    """Return the elements with the given tag and their ancestors."""
    return _with_ancestors(node for node in nodes if node.tag == tag)


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        for ancestor in path_to_body(node):
            if ancestor in visited:
                break
            visited.add(ancestor)
    return visited


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in NAME_WORD_PATTERN.findall(name)]


def _contains_most_text(node: Node, counts: dict[Node, NodeCounts], body: Node) -> bool:
    return 2 * counts[node].plain_characters > counts[body].plain_characters


def _has_boilerplate_marker(node: Node, in_article: bool, is_anchor: bool) -> bool:
    """Check the tag, role, class and id for boilerplate markers. Page headers count, but article headers don't."""
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    element_id = "" if is_anchor else node.attributes.get("id", "")
    names = map(_split_name, f"{node.attributes.get('class', '')} {element_id}".split())
    words = {
        word
        for name in names
        if len(name) <= MAX_NAME_WORDS and MODIFIERS.isdisjoint(name[:1])
        for word in name
    }
    is_header = node.tag == "header" or "header" in words
    return bool(words & BOILERPLATE_WORDS) or (
        is_header and not in_article and not words & ARTICLE_WORDS
    )
