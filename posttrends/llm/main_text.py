"""Main text of web pages by scoring the containers of their paragraphs.

A page is parsed into a tree. Every paragraph earns points for its length
and commas and passes them to its container, and from there to all ancestors,
halved at every step. A container's points are discounted by the share of its
text that is inside links. From the best container the way leads up to the
article that it is part of. This is kept whole, together with siblings that
earn enough points themselves.

Names in a class or id tell menus, notices or comments, but pages also use them
for layout. So a container is not dropped for its name if it holds most of the
page's running text and the signs of an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns
from posttrends.sources.tables import table_path

# Elements that never hold article text.
SKIPPED = frozenset("""head script style noscript template iframe object svg canvas math nav header footer aside form
button select textarea menu dialog audio video""".split())
# Elements that start a block of their own.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("div section article main td".split())
HEAD_ONLY = frozenset("head title meta link base style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a start tag ends, the outermost one first, if no container of the second set lies between.
IMPLIED_ENDS = {
    "block": ({"p"}, {"td", "th", "table", "button", "object"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_ENDED_OR_LIMIT = frozenset().union(*(tags | limits for tags, limits in IMPLIED_ENDS.values()))
# End tags that also close what is open inside a table cell.
TABLE_ENDS = frozenset("table tr tbody thead tfoot body".split())
CELLS = frozenset("td th table".split())
# Words in a class, id or role that mark page furniture, and ones that mark an article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|header|"
    r"masthead|menu|modal|nav\w*|newsletter|notices?|pagination|pager|popup|promo\w*|related|replies|reply|responses|"
    r"share|sharing|sidebar|side-?bar|signup|social|sponsor\w*|subscribe|toolbar|widget|"
    r"complementary|contentinfo|navigation|search|alert)(?:$|[\s_-]|\d)", re.IGNORECASE)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)

# Names that say how a page is laid out, or that belong to the top of an article.
LAYOUT = re.compile(r"(?:no|has|is|with|without|hide|show)[_-]|(?:article|content|entry|post|story)[\w-]*[_-]header$",
                    re.IGNORECASE)
COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|responses", re.IGNORECASE)
# What speaks for an article inside a container: nothing, a name, or a main heading.
NO_SIGN, NAMED, TITLED = range(3)

_SPACES = re.compile(r"\s+")
_COMMAS = re.compile("[,،、，]")


def _furniture_need(marks: str) -> int:
    """The sign of an article that saves a container with these names; NO_SIGN if they are not those of furniture."""
    if not FURNITURE.search(marks):
        return NO_SIGN
    names = [name for name in marks.split() if FURNITURE.search(name) and not LAYOUT.match(name)]
    if not names:
        return NO_SIGN
    return TITLED if any(map(COMMENTS.search, names)) else NAMED


class _Node:
    __slots__ = ("tag", "parent", "children", "points", "start", "skipped", "need", "sign", "ends", "open_tags",
                 "chars", "linked", "prose")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool = False, need: int = NO_SIGN, sign: int = NO_SIGN):
        self.tag, self.parent, self.skipped, self.need, self.sign = tag, parent, skipped, need, sign
        self.children: list[_Node | str] = []
        self.points = 0.0
        self.start = 25.0 if sign and tag != "h1" else 0.0
        # The open element that each kind of start tag would end.
        self.ends: dict[str, _Node] = parent.ends if parent else {}
        if tag in _ENDED_OR_LIMIT:
            self.ends = {kind: node for kind, node in self.ends.items() if tag not in IMPLIED_ENDS[kind][1]}
            for kind, (tags, _) in IMPLIED_ENDS.items():
                if tag in tags:
                    self.ends.setdefault(kind, self)
        # Open elements by tag, up to the next table cell.
        self.open_tags: Counter = parent.open_tags if parent and tag not in CELLS else Counter()


class _TreeBuilder(HTMLParser):
    """Builds the tree, closing what authors leave open the way browsers do.

    No tag makes it search the open elements in vain, so the time grows with
    the length of the page, however much is left open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None)
        self.open: Counter = Counter()

    def _leave(self, node: _Node) -> None:
        """Close an open element and all inside it."""
        end = node.parent
        while self.at is not end:
            self.open[self.at.tag] -= 1
            self.at.open_tags[self.at.tag] -= 1
            self.at = self.at.parent

    def _leave_tag(self, tag: str) -> None:
        node = self.at
        while node.tag != tag:
            node = node.parent
        self._leave(node)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body") and self.at is not self.root and not self.at.skipped:
            return
        if tag not in HEAD_ONLY and self.open["head"]:  # anything visible ends the head
            self._leave_tag("head")
        for kind in ("block" if tag in BLOCKS else "", tag):
            if kind in self.at.ends:
                self._leave(self.at.ends[kind])
        if tag == "body":  # also where the end of the head is missing
            while self.at is not self.root:
                self._leave(self.at)
        container = tag in BLOCKS and tag not in HEADINGS and tag != "p"
        # The id of a heading or paragraph is the target of a link, no name for its kind.
        named_by = ("class", "id", "role") if container or tag not in BLOCKS else ("class", "role")
        marks = " ".join(value for name, value in attrs if name in named_by and value)
        skipped = self.at.skipped or any(
            name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        if tag in SKIPPED and not (tag == "header" and (self.open["article"] or self.open["main"])):
            skipped = True
        need = _furniture_need(marks) if marks and tag not in ("html", "body", "main") else NO_SIGN
        sign = NO_SIGN
        if tag in ("h1", "main"):
            sign = TITLED
        elif not need and (tag == "article" or (container and marks and ARTICLE.search(marks))):
            sign = NAMED
        node = _Node(tag, self.at, skipped, need, sign)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1
            node.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (self.open if tag in TABLE_ENDS else self.at.open_tags)[tag]:
            self._leave_tag(tag)

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.children.append(data)


def _top_down(root: _Node) -> list[_Node]:
    """All nodes that are not skipped, each before those inside it."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, _Node) and not c.skipped)
    return order


def _measure(root: _Node) -> None:
    """Set each node's text characters, those inside links, those of running text, and its best sign of an article."""
    for node in reversed(_top_down(root)):
        node.chars = node.linked = node.prose = 0
        for child in node.children:
            if isinstance(child, str):
                size = len(child.strip())
                node.chars, node.prose = node.chars + size, node.prose + size
            elif not child.skipped:
                node.chars, node.linked = node.chars + child.chars, node.linked + child.linked
                node.prose += child.prose
                if not child.need:
                    node.sign = max(node.sign, child.sign)
        if node.tag == "a":
            node.linked = node.chars
        if node.tag == "a" or node.tag in HEADINGS:
            node.prose = 0


def _skip_furniture(root: _Node) -> None:
    """Skip what its names call furniture, unless it holds the article."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.need and not (2 * node.prose > root.prose and node.sign >= node.need):
            node.skipped = True
        else:
            stack.extend(c for c in node.children if isinstance(c, _Node) and not c.skipped)


def _link_share(node: _Node) -> float:
    return node.linked / node.chars if node.chars else 0.0


def _blocks(nodes: list[_Node]) -> list[str]:
    """Texts of the blocks in page order, white space inside each made one space."""
    blocks: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = _SPACES.sub(" ", "".join(line)).strip()
        if text:
            blocks.append(text)
        line.clear()

    stack: list = list(reversed(nodes))
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif not item.skipped:
            if item.tag == "br":
                line.append(" ")
            elif item.tag in BLOCKS:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return blocks


def _own_text(node: _Node) -> str:
    """The text of a node outside nested blocks."""
    parts, stack = [], list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.skipped and item.tag not in BLOCKS:
            stack.extend(reversed(item.children))
    return _SPACES.sub(" ", "".join(parts)).strip()


def _score(root: _Node) -> list[_Node]:
    """Hand every paragraph's points to its ancestors; return the containers that got any, in page order."""
    nodes = _top_down(root)
    for node in nodes:
        if node.tag not in BLOCKS and node is not root:
            continue
        text = _own_text(node)
        if text:
            points = (1.0 + len(_COMMAS.findall(text)) + min(len(text) / 100.0, 3.0)) * (1.0 - _link_share(node))
            # Text that stands directly in a container counts for the container itself.
            holder = node.parent if node.parent and node.tag not in HOLDERS else node
            holder.points += points
    for node in reversed(nodes):
        if node.parent:
            node.parent.points += node.points / 2
    return [n for n in nodes if n.points > 0]


def _whole_article(best: _Node) -> _Node:
    """The article or main element around a container, else the largest one that does not mostly add links."""
    above, node = [], best
    while node and node.tag not in ("html", "body"):
        above.append(node)
        node = node.parent
    for tag in ("article", "main"):
        found = [n for n in above if n.tag == tag]
        if found:
            return found[-1]
    for parent in above[1:]:
        if 2 * (parent.linked - best.linked) > parent.chars - best.chars:
            break
        best = parent
    return best


def _belongs(sibling: _Node, best: _Node, before: bool, needed: float) -> bool:
    """Whether a sibling of the best container is part of the same text."""
    links = _link_share(sibling)
    if sibling.points * (1.0 - links) >= needed and (best.tag != "article" or sibling.tag == "article"):
        return True
    if best.tag in ("article", "main"):  # they hold their text themselves, but for a title above them
        return before and sibling.tag in ("h1", "h2") and links == 0 and best.sign < TITLED
    if sibling.tag not in BLOCKS or sibling.tag in HOLDERS:
        return False
    return links < 0.25 and (sibling.chars > 80 or sibling.tag in ("h1", "h2", "h3", "p") and links == 0)


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by line feeds, empty if it has none."""
    builder = _TreeBuilder()
    builder.feed(html.replace("<![", "<!- ["))  # marked sections are comments in HTML
    builder.close()
    root = builder.root
    _measure(root)
    _skip_furniture(root)
    _measure(root)
    containers = _score(root)
    if not containers:
        return ""
    best = max(containers, key=lambda c: (c.points + c.start) * (1.0 - _link_share(c)))
    needed = max(10.0, 0.2 * best.points * (1.0 - _link_share(best)))
    best = _whole_article(best)
    if best.parent is None:
        return "\n".join(_blocks([best]))
    siblings = [n for n in best.parent.children if isinstance(n, _Node) and not n.skipped]
    at = siblings.index(best)
    return "\n".join(_blocks([n for i, n in enumerate(siblings) if i == at or _belongs(n, best, i < at, needed)]))


def _extractor() -> Callable[[list], list]:
    def extract(pages: list) -> list:
        texts = [main_text((page or b"").decode("utf-8", "replace")) for page in pages]
        return [texts, [len(t) for t in texts]]

    return extract


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page.

    A page that is null, empty or holds nothing but furniture gets the empty
    text. Pages are read whole, however long.
    """
    return add_text_columns(pages, html_col, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())],
                            _extractor)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.col("n_chars"))
