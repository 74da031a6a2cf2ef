"""A lenient HTML parser that builds a tree of block elements and their text."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
DOCUMENT_TAGS = {"html", "head", "body"}

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, repr=False)
class Node:
    """A block element or, if ``tag`` is empty, a run of text and inline markup between blocks.

    Once its statistics are computed, the counts cover the whole subtree and ``opening`` is its
    first text run.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: "Node | None"
    children: list["Node"] = field(default_factory=list)
    fragments: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    headlines: int = 0
    opening: "Node | None" = None

    @property
    def kind(self) -> tuple[str, str | None]:
        """The tag and CSS class, shared by elements from the same part of a page template."""
        return self.tag, self.attributes.get("class")

    def subtree(self) -> list["Node"]:
        """Return this node and its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack.extend(reversed(nodes[-1].children))
        return nodes

    def path_to_body(self) -> list["Node"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def parse(html: str) -> Node:
    """Parse any string into a body node, tolerating unclosed, unmatched and deeply nested tags."""
    builder = _TreeBuilder()
    # Flush incomplete input with a trailing comment, since close() may take quadratic time.
    builder.feed(f"{html}<!---->")
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = self._block = Node("body", {}, None)
        self._open_blocks: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IGNORED_TAGS:
            self._unseen.append(tag)
        elif self._unseen or tag in DOCUMENT_TAGS:
            return
        elif tag == "a" and "href" in dict(attrs):
            self._in_link = True
            self._text_run().link_tags += 1
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
            while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_block()
            self._block.children.append(Node(tag, dict(attrs), self._block))
            self._block = self._block.children[-1]
            self._open_blocks[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif self._open_blocks[tag] and not self._unseen:
            while self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            text_run = self._text_run()
            char_count = len("".join(data.split()))
            text_run.fragments.append(data)
            text_run.chars += char_count
            text_run.link_chars += char_count * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on all but a few forms."""
        return self.parse_bogus_comment(start, report)

    def _text_run(self) -> Node:
        siblings = self._block.children
        if not siblings or siblings[-1].tag:
            siblings.append(Node("", {}, self._block))
        return siblings[-1]

    def _close_block(self) -> str:
        closed, self._block = self._block, self._block.parent
        self._open_blocks[closed.tag] -= 1
        # Implicitly close any unclosed link that was opened in this block.
        self._in_link &= not any(child.link_tags for child in closed.children)
        return closed.tag
