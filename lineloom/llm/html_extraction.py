"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and little link text, whereas menus have the opposite. Each
node is scored by density, and the subtree with the highest sum of child densities is selected as
the article. The minimum density on the path from that subtree to the body is the threshold for
including additional content.

Reader comments and legal notices are as dense as article text, so elements marked as boilerplate
and comment threads with bylines are removed before scoring.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from lineloom.llm.batches import map_texts
from lineloom.llm.corpus import utf8_bytes
from lineloom.llm.dom import HEADING_TAGS, Node, parse

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer form header masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
LAYOUT_WORDS = {"has", "no", "with", "without"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

ARTICLE_TAGS = {"article", "main"}
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote dd dl figure li ol p pre table tbody ul".split()
)
CONTINUATION_SHARE = 0.5
LINK_LIST_SHARE = 0.7
BYLINE_CHARS = 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, in one pass without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. Null, empty or boilerplate-only HTML yields an empty string. Pages are never
    truncated, and malformed markup is tolerated. Ties in density sum go to the first subtree. The
    output depends only on ``html``, so duplicate rows get identical text.
    """
    return pages.withColumn(
        "text", map_texts(utf8_bytes("html"), _extract_main_text_batch, "string")
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    body = parse(html)
    _compute_subtree_counts(body)
    for node in body.subtree():
        node.children = [
            child
            for child in _drop_trailing_posts(node)
            if not _is_boilerplate(child, body)
        ]
    _compute_subtree_counts(body)
    content_nodes = {node for part in _article_parts(body) for node in part.subtree()}
    for node in content_nodes:
        node.children = [child for child in node.children if not _is_link_list(child)]
    blocks = (
        "".join(node.fragments) for node in body.subtree() if node in content_nodes
    )
    return " ".join(word for block in blocks for word in block.split())


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalized for links. Zero denominators are treated as 1."""
    if not node.chars:
        return 0.0
    chars = node.chars
    tags = max(node.tags + node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    non_link_chars = max(chars - node.link_chars, 1)
    base = log(
        chars / non_link_chars * link_chars + body.link_chars / body.chars * chars + e
    )
    return chars / tags * log(chars / link_chars * tags / link_tags, base)


def _extract_main_text_batch(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [main_text(html.decode(errors="replace")) for html in pages], pa.string()
    )


def _compute_subtree_counts(body: Node) -> None:
    """Set each element's subtree counts and opening node in place, working bottom-up."""
    for node in reversed(body.subtree()):
        node.opening = node
        if node.tag:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
            node.headlines = int(node.tag == "h1")
        for child in node.children:
            if not node.chars:
                node.opening = child.opening
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + bool(child.tag)
            node.link_tags += child.link_tags
            node.headlines += child.headlines


def _drop_trailing_posts(node: Node) -> list[Node]:
    """Return the node's children, excluding trailing comment threads and their caption."""
    trailing_by_kind = defaultdict(list)
    for child in takewhile(lambda child: child.tag != "p", reversed(node.children)):
        trailing_by_kind[child.kind].append(child)
    threads = (
        group
        for group in trailing_by_kind.values()
        if len(group) > 1 and all(map(_is_post, group))
    )
    posts = set(chain.from_iterable(threads))
    remaining = [child for child in node.children if child not in posts]
    is_caption_only = (
        not node.headlines and sum(child.chars for child in remaining) <= BYLINE_CHARS
    )
    return [] if posts and is_caption_only else remaining


def _is_post(node: Node) -> bool:
    """Check whether an element starts with a byline (name or date), not a heading or sentence."""
    byline = node.opening
    return (
        (node.tag in ("article", "div") or (node.tag == "li" and byline.link_tags > 0))
        and not node.headlines
        and 0 < byline.chars < min(node.chars, BYLINE_CHARS)
        and byline.parent.tag not in HEADING_TAGS
        and not "".join(byline.fragments).rstrip().endswith((".", "!", "?"))
    )


def _is_boilerplate(node: Node, body: Node) -> bool:
    attributes = node.attributes
    if node.headlines and node.parent.tag in ARTICLE_TAGS:
        return False
    if node.tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", ""):
        return True
    # Some sites wrap the entire page in a form or in an element named after the page layout.
    is_page_wrapper = (
        node.headlines and node.tag != "header" and 2 * node.chars > body.chars
    )
    if is_page_wrapper or node.tag == "main":
        return False
    names = [
        node.tag,
        *f"{attributes.get('class', '')} {attributes.get('id', '')}".split(),
    ]
    tokenized_names = (
        {word.lower() for word in NAME_WORD.findall(name)} for name in names
    )
    return any(
        words & BOILERPLATE_WORDS and not words & LAYOUT_WORDS
        for words in tokenized_names
    )


def _is_link_list(node: Node) -> bool:
    """Check whether an element in the article is a container made up mostly of links."""
    is_container = node.tag in ("div", "ol", "section", "ul")
    return (
        is_container
        and node.link_tags > 1
        and node.link_chars >= LINK_LIST_SHARE * node.chars
    )


def _article_parts(body: Node) -> Iterator[Node]:
    """Yield the main content subtree and continuations found in its or its ancestors' siblings."""
    density = {node: composite_density(node, body) for node in body.subtree()}
    density_sums = {
        node: sum(density[child] for child in node.children) for node in density
    }
    densest = max(_find_article_nodes(body) or density_sums, key=density_sums.get)
    threshold = min(density[node] for node in densest.path_to_body())
    container = _find_content_container(densest)
    yield container
    if container.tag == "article":
        return
    for path_node in container.path_to_body()[:-1]:
        starts_with_title = path_node.opening.parent.tag == (
            "h1" if path_node.parent.headlines else "h2"
        )
        for sibling in path_node.parent.children:
            if sibling is path_node or 2 * sibling.link_chars > sibling.chars:
                continue
            if (
                sibling.tag in HEADING_TAGS and path_node is container
            ) or _supplies_title(sibling, path_node):
                yield sibling
            elif density[sibling] >= threshold:
                candidate = max(sibling.subtree(), key=density_sums.get)
                if _is_same_kind(sibling, container) or (
                    sibling.tag == "p" and path_node.parent is not body
                ):
                    yield sibling
                elif (
                    density_sums[candidate]
                    >= CONTINUATION_SHARE * density_sums[densest]
                ):
                    # Outside the titled element, only accept content of the same kind.
                    if candidate.kind == densest.kind or not starts_with_title:
                        yield candidate


def _supplies_title(node: Node, content: Node) -> bool:
    """Check whether ``node`` starts with a title ``content`` lacks. Links count as site names."""
    lacks_title = not content.headlines and (
        content.opening.parent.tag != "h2" or node.tag == "h1"
    )
    return (
        lacks_title and node.opening.parent.tag == "h1" and not node.opening.link_chars
    )


def _find_article_nodes(body: Node) -> list[Node]:
    """Return all nodes of ``article`` elements with a headline and more text, in document order."""
    article_nodes: dict[Node, None] = {}
    for node in body.subtree():
        is_article = (
            node.tag == "article" and node.headlines and node.chars > node.opening.chars
        )
        if is_article or node.parent in article_nodes:
            article_nodes[node] = None
    return list(article_nodes)


def _find_content_container(densest: Node) -> Node:
    """Find the article enclosing or nested in ``densest``, else its nearest non-prose container."""
    path = densest.path_to_body()
    enclosing_articles = [node for node in path if node.tag == "article"]
    nested_articles = [
        node
        for node in densest.subtree()
        if node.tag in ARTICLE_TAGS and node.headlines
    ]
    if enclosing_articles:
        return enclosing_articles[-1]
    if nested_articles and nested_articles[-1].headlines == densest.headlines:
        return nested_articles[-1]
    return next(node for node in path if node.tag not in PROSE_TAGS)


def _is_same_kind(node: Node, other: Node) -> bool:
    """Check whether two elements are matching sections or share a class, implying one article."""
    return node.kind == other.kind and (
        node.tag == "section" or "class" in node.attributes
    )
