"""Segmentation of an HTML page into flat text blocks, with features derived from the markup.

The parser accepts any input. Unmatched end tags are ignored, and unclosed elements are closed with
their parent.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa

BLOCK_FEATURES = (
    "words",
    "link_density",
    "is_headline",
    "is_prose",
    "region",
    "outside_story_region",
    "in_header",
    "in_furniture",
    "core_depth",
    "story_depth",
    "sibling_blocks",
    "parent_share",
    "tag_share",
)

_MARKUP = re.compile(
    r"<!--.*?(?:(?<=--)>|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches the words in a name such as "topAd-2", but not the letters in a generated one such as "x7ad9f".
_NAME_PART = re.compile(
    r"(?<![0-9])(?:[A-Z]|(?<![A-Za-z])[a-z])(?:[a-z]++|[A-Z]*+)(?![0-9]+[a-z])"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by role. Unlisted tags are treated as inline and do not split a block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | {"article", "main"}
_BLOCK_TAGS |= set(
    "address body br center details div dl fieldset figure header hgroup hr".split()
)
_BLOCK_TAGS |= set("legend ol section summary table tr ul".split())
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "p": _BLOCK_TAGS - {"br"},
}
_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"}) | {"tr": {"tr"}}

# Keywords in an element's class, id or role that commonly indicate main content or boilerplate.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_COLUMN_NAMES = {"content", "main"}
_HEADER_NAMES = {"head", "header"}
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert advertisement advertising adverts alert aside author banner breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    crumbs dialog disclaimer discussion disqus foot footer gdpr legal login masthead menu meta modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar trending widget""".split()
)


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with the state inherited from its ancestors.

    ``block`` and ``furniture`` are the nearest enclosing block-level and boilerplate elements;
    either may be the element itself. ``region`` is 2 inside an article, 1 elsewhere in the main
    column, and 0 otherwise.
    """

    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    furniture: "_Element | None" = None
    region: int = 0
    in_header: bool = False
    in_link: bool = False
    is_unseen: bool = False
    holds_headline: bool = False
    prose: float = 0
    credit: float = 0
    blocks: int = 0
    core_depth: int = -1
    story_depth: int = -1

    def child(self, tag: str, attributes: str) -> "_Element":
        names, is_hidden = (
            _describe(attributes) if attributes and tag != "a" else (set(), False)
        )
        names = names | {tag} if tag in _BLOCK_TAGS and tag != "body" else set()
        child = _Element(tag, self, self.block, self.furniture)
        child.region = (
            2 if names & _ARTICLE_NAMES else self.region or bool(names & _COLUMN_NAMES)
        )
        child.in_header = self.in_header or bool(names & _HEADER_NAMES)
        child.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
        child.is_unseen = self.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        child.holds_headline = tag in ("h1", "main")
        if tag in _BLOCK_TAGS:
            child.block = child
        if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
            child.furniture = child
        return child


def page_blocks(pages: pa.Array) -> pa.Array:
    """Return each page's blocks in document order, with their ``text`` and ``BLOCK_FEATURES``."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in BLOCK_FEATURES)]
    )
    return pa.array(
        [
            _compute_block_features(*_parse_html(html or ""))
            for html in pages.to_pylist()
        ],
        pa.list_(block_type),
    )


def _describe(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return {part.lower() for part in _NAME_PART.findall(identifiers)}, is_hidden


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[_Element, str, float]]]:
    """Return all elements, parents first, and an (element, text, link density) tuple per block."""
    current = _Element("")
    current.block = current
    elements, blocks, text_parts, link_parts, open_by_tag = (
        [current],
        [],
        [],
        [],
        defaultdict(list),
    )

    def flush_block() -> None:
        if words := "".join(text_parts).split():
            text = " ".join(words)
            link_chars = len("".join("".join(link_parts).split()))
            blocks.append(
                (current.block, text, link_chars / (len(text) - len(words) + 1))
            )
        text_parts.clear()
        link_parts.clear()

    def close_element(tag: str) -> None:
        """Close the innermost open ``tag`` element. A visible inline element never closes a block."""
        nonlocal current
        if not open_by_tag[tag]:
            return
        target = open_by_tag[tag][-1]
        if tag in _BLOCK_TAGS or target.is_unseen or target.block is current.block:
            while current is not target.parent:
                if text_parts and current.block is current and not current.is_unseen:
                    flush_block()
                current = open_by_tag[current.tag].pop().parent

    tokens = [*_MARKUP.split(html), None, None, None, None]
    for text, _, slash, tag, attributes in zip(*[iter(tokens)] * 5):
        if text and not current.is_unseen:
            text_parts.append(unescape(text))
            if current.in_link:
                link_parts.append(text_parts[-1])
        if not tag:
            continue
        if (tag := tag.lower()) in _BLOCK_TAGS and text_parts and not current.is_unseen:
            flush_block()
        if slash or tag == "a":
            close_element(tag)
        while not slash and tag in _CLOSED_BY.get(current.block.tag, ()):
            close_element(current.block.tag)
        if not (
            slash or tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            elements.append(current := current.child(tag, attributes))
            open_by_tag[tag].append(current)
    flush_block()
    return elements, blocks


def _compute_block_features(
    elements: list[_Element], blocks: list[tuple[_Element, str, float]]
) -> list[tuple]:
    # Count at least one word per ten characters to handle scripts written without spaces.
    word_counts = [max(text.count(" ") + 1, len(text) // 10) for _, text, _ in blocks]
    prose_sizes = [
        count * (1 - density) for count, (_, _, density) in zip(word_counts, blocks)
    ]
    block_elements = [element for element, _, _ in blocks]
    _unflag_content_wrappers(elements, block_elements, prose_sizes)
    content_blocks = [
        (element, size)
        for element, size in zip(block_elements, prose_sizes)
        if not element.furniture
    ]
    core = _find_core(elements, content_blocks)
    _mark_depths(elements, core, _find_article_root(core))
    prose_by_tag = Counter()
    for element, size in content_blocks:
        prose_by_tag[element.tag] += size * (element.story_depth >= 0)
    article_size = prose_by_tag.total() or 1
    article_region = max(
        (element.region for element, _ in content_blocks if element.story_depth >= 0),
        default=0,
    )
    return [
        (
            text,
            count,
            density,
            element.tag == "h1",
            element.tag in _PROSE_TAGS,
            element.region,
            element.region < article_region,
            element.in_header,
            element.furniture is not None,
            element.core_depth,
            element.story_depth,
            _get_parent_block(element).blocks,
            max(element.credit, _get_parent_block(element).credit) / (core.credit or 1),
            prose_by_tag[element.tag] / article_size,
        )
        for (element, text, density), count in zip(blocks, word_counts)
    ]


def _get_parent_block(element: _Element) -> _Element:
    return element.parent.block if element.parent else element


def _unflag_content_wrappers(
    elements: list[_Element], block_elements: list[_Element], prose_sizes: list[float]
) -> None:
    """Unflag boilerplate that contains the headline and more prose than all non-boilerplate blocks."""
    prose_by_boilerplate = Counter()
    for block_element, size in zip(block_elements, prose_sizes):
        block_element.prose += size
        prose_by_boilerplate[block_element.furniture] += size
    for element in elements[:0:-1]:
        element.parent.holds_headline |= element.holds_headline
    for element in elements:
        wrapper = element.furniture
        if (
            wrapper
            and wrapper.holds_headline
            and prose_by_boilerplate[wrapper] > prose_by_boilerplate[None]
        ):
            element.furniture = None


def _find_core(
    elements: list[_Element], content_blocks: list[tuple[_Element, float]]
) -> _Element:
    """Return the element that most directly contains the page's prose, favouring one with a headline."""
    for block_element, size in content_blocks:
        container = _get_parent_block(block_element)
        container.blocks += size > 0
        # An element with several blocks separated by line breaks acts as their container.
        block_element.credit += size * (size < block_element.prose)
        container.credit += size * (1 if size >= block_element.prose else 0.5)
        _get_parent_block(container).credit += 0.4 * size
    headline_parents = {
        _get_parent_block(el)
        for el, _ in content_blocks
        if el.tag == "h1" and not el.in_header
    }

    def score_element(element: _Element) -> float:
        if element in headline_parents:
            return 4 * element.credit
        # Penalise elements whose headline is deeply nested, as they are page layout wrappers.
        return element.credit / (3 if element.holds_headline else 1)

    return max(elements, key=score_element)


def _find_article_root(core: _Element) -> _Element:
    """Walk up from ``core`` to include the headline: within its article, or otherwise by one level."""
    root = core
    while not root.holds_headline and _get_parent_block(root).region == 2:
        root = _get_parent_block(root)
    parent = _get_parent_block(root)
    can_expand = (
        root is core and parent.holds_headline and parent.tag not in ("body", "")
    )
    return parent if can_expand and not root.holds_headline else root


def _mark_depths(
    elements: list[_Element], core: _Element, article_root: _Element
) -> None:
    core.core_depth = article_root.story_depth = 0
    for element in elements[1:]:
        parent = element.parent
        step = element.block is element
        if parent.core_depth >= 0:
            element.core_depth = parent.core_depth + step
        if parent.story_depth >= 0:
            element.story_depth = parent.story_depth + step
