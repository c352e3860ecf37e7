"""Segment an HTML page into text blocks, each linked to its position in the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav
    ol p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements commonly used to wrap ads and hidden text.
WRAPPER_TAGS = frozenset({"a", "ins", "small", "span"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id and role keywords that identify page regions.
BOILERPLATE_TAGS = frozenset(
    {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
)
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
NOTICE_NAMES = frozenset("consent cookie cookies gdpr".split())
COMMENT_NAMES = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_NAMES = frozenset(
    """alert banner breadcrumb breadcrumbs complementary contentinfo dialog discussion foot footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup related share
    sidebar social subscribe toolbar topbar widget""".split()
).union(ADVERT_NAMES, NOTICE_NAMES, COMMENT_NAMES)
CONTENT_NAMES = frozenset({"article", "content", "entry", "main", "post", "story"})

# Content declaration levels: how strongly the markup marks an element as content, weakest first.
UNDECLARED, BY_NAME, BY_MAIN, BY_ARTICLE = range(4)

MIN_LEAD_WORDS = 12

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
      |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
         (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "tag-cookies" don't describe the element's own role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\bcomments-(?:open|closed)"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with subtree statistics and labels derived from its content and ancestors."""

    tag: str = ""
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    # Subtree statistics: non-link character count, first heading, h1 presence, highest declaration level.
    prose: float = 0
    heading: str = ""
    has_title: bool = False
    holds: int = UNDECLARED

    declared: int = UNDECLARED
    in_boilerplate: bool = False
    in_form: bool = False
    in_header: bool = False


@dataclass(slots=True)
class Block:
    """A text block. ``distance`` is the number of tree edges from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS

    @property
    def is_declared_boilerplate(self) -> bool:
        element = self.element
        # An article header mixes content (title, lead paragraph) with boilerplate (bylines, dates).
        is_lead = (
            element.declared == BY_ARTICLE and self.text.count(" ") >= MIN_LEAD_WORDS
        )
        is_lead_or_title = is_lead or self.is_heading and element.declared > UNDECLARED
        return (
            element.in_boilerplate
            or element.in_form
            or (element.in_header and not is_lead_or_title)
        )


def extract_text_blocks(page: str) -> list[Block]:
    """Extract visible text blocks in document order, skipping inline ads and notices.

    Unclosed and unmatched tags are handled as a browser would handle them.
    """
    tokens = _MARKUP.split(page)
    blocks: list[Block] = []
    stack, open_tags = [Element()], Counter()
    elements = stack.copy()
    text_buffer, link_chars, in_link = [html.unescape(tokens[0])], 0, False
    last_depth = min_depth = 1
    # State of the inline element being skipped: its tag, nesting count and stack depth.
    skip_tag, skip_nesting, skip_depth = "", 0, 0

    def flush_block() -> None:
        nonlocal link_chars, last_depth, min_depth
        raw_text = "".join(text_buffer)
        if text := " ".join(raw_text.split()):
            distance = last_depth + len(stack) - 2 * min_depth
            blocks.append(Block(text, link_chars / len(raw_text), stack[-1], distance))
            last_depth = min_depth = len(stack)
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal min_depth, in_link, skip_nesting
        tag = stack.pop().tag
        open_tags[tag] -= 1
        min_depth, in_link = min(min_depth, len(stack)), False
        if len(stack) < skip_depth:
            skip_nesting = 0
        return tag

    events = zip(tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5])
    for is_end_tag, tag, attributes, text in events:
        tag = tag.lower() if tag else ""
        if tag in BLOCK_TAGS or "-" in tag:
            if text_buffer:
                flush_block()
            if not is_end_tag:
                while stack[-1].tag == "p" or stack[-1].tag in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                stack.append(_child(stack[-1], tag, attributes))
                elements.append(stack[-1])
                open_tags[tag] += 1
            elif open_tags[tag]:
                while close_element() != tag:
                    pass
        elif tag in BREAK_TAGS:
            flush_block()
        elif skip_nesting:
            if tag == skip_tag:
                skip_nesting += -1 if is_end_tag else 1
        elif (
            attributes
            and tag in WRAPPER_TAGS
            and not is_end_tag
            and _is_inline_boilerplate(attributes)
        ):
            skip_tag, skip_nesting, skip_depth = tag, 1, len(stack)
        elif tag == "a":
            in_link = not is_end_tag
        if text and not skip_nesting:
            text_buffer.append(html.unescape(text))
            link_chars += in_link * len(text_buffer[-1])
    flush_block()
    _aggregate_subtree_stats(elements, blocks)
    _propagate_labels(elements)
    return blocks


def _parse_attribute_names(attributes: str) -> frozenset[str]:
    attribute_values = _MODIFIER_CLASS.sub(
        "", " ".join(_NAME_ATTRIBUTE.findall(attributes))
    )
    return frozenset(part.lower() for part in _NAME_PART.findall(attribute_values))


def _is_inline_boilerplate(attributes: str) -> bool:
    """Return whether an inline start tag opens an ad, a notice or hidden text."""
    has_marker = _parse_attribute_names(attributes) & (
        ADVERT_NAMES | NOTICE_NAMES
    ) or _HIDDEN.search(attributes)
    return bool(has_marker) and not attributes.endswith("/")


def _child(parent: Element, tag: str, attributes: str) -> Element:
    if not attributes or tag == "body":
        return Element(tag, parent)
    return Element(
        tag,
        parent,
        _parse_attribute_names(attributes),
        bool(_HIDDEN.search(attributes)),
    )


def _content_declaration_level(element: Element) -> int:
    name_level = BY_NAME if element.names & CONTENT_NAMES else UNDECLARED
    return {"article": BY_ARTICLE, "main": BY_MAIN}.get(element.tag, name_level)


def _is_definite_boilerplate(element: Element) -> bool:
    return element.is_hidden or element.tag in BOILERPLATE_TAGS


def _aggregate_subtree_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate each element's subtree statistics bottom-up."""
    for block in reversed(blocks):
        element = block.element
        element.prose += len(block.text) * (1 - block.link_share)
        element.has_title |= element.tag == "h1"
        if block.is_heading:
            element.parent.heading = block.text
    for element in reversed(elements[1:]):
        if not _is_definite_boilerplate(element):
            parent = element.parent
            parent.prose += element.prose
            parent.has_title |= element.has_title
            parent.holds = max(
                parent.holds, element.holds, _content_declaration_level(element)
            )


def _find_main_content_path(elements: list[Element]) -> set[Element]:
    """Return the main content element and its ancestors, which are exempt from name heuristics.

    Prefer the article containing the title, then the first sufficiently long article outside any
    comment section. Fall back to ``main`` or the innermost element containing the title and most
    of the non-link text.
    """
    total_prose = elements[0].prose
    excluded = set()
    articles = []
    for element in elements[1:]:
        is_comment_section = element.names & COMMENT_NAMES and not element.has_title
        is_minor_boilerplate = (
            element.names & BOILERPLATE_NAMES and 2 * element.prose < total_prose
        )
        if element.parent in excluded or _is_definite_boilerplate(element):
            excluded.add(element)
        elif element.tag == "article" and (
            not is_comment_section or element.names & CONTENT_NAMES
        ):
            articles.append(element)
        elif is_comment_section or is_minor_boilerplate and not element.has_title:
            excluded.add(element)
    max_prose = max((article.prose for article in articles), default=0)
    candidates = [
        article
        for article in articles
        if 3 * article.prose >= max_prose or article.has_title
    ]
    containers = (
        container
        for container in reversed(elements)
        if container not in excluded
        and 2 * container.prose > total_prose
        and (container.has_title or container.holds or container.tag == "main")
    )
    node = max(
        candidates,
        key=lambda article: article.has_title and article.prose,
        default=None,
    )
    node, path = node or next(containers, None), set()
    while node:
        path.add(node)
        node = node.parent
    return path


def _propagate_labels(elements: list[Element]) -> None:
    """Propagate content declaration levels and boilerplate flags top-down.

    Attribute names are only a heuristic. They are ignored on the main content path, where they
    describe the layout (e.g. ``sidebar-right``), and on article sections where they match the
    heading (e.g. ``related-work``).
    """
    main_path = _find_main_content_path(elements)
    has_article = any(element.tag == "article" for element in main_path)
    for element in elements[1:]:
        parent = element.parent
        tag = element.tag
        level = _content_declaration_level(element)
        if tag == "main" and not element.is_hidden:
            element.declared = BY_MAIN
            continue
        is_article_section = (
            tag == "section"
            and parent.declared == BY_ARTICLE
            and element.names
            <= set(re.findall("[a-z]+", element.heading.lower())) - COMMENT_NAMES
        )
        names = (
            frozenset() if is_article_section or element in main_path else element.names
        )
        is_article_body = (
            parent.declared == BY_ARTICLE and 3 * element.prose > 2 * elements[0].prose
        )
        is_secondary_article = (
            tag == "article"
            and has_article
            and not (element in main_path or is_article_body)
        )
        element.declared = max(level, parent.declared)
        element.in_boilerplate = bool(
            parent.in_boilerplate
            or _is_definite_boilerplate(element)
            or is_secondary_article
            or names & BOILERPLATE_NAMES
        )
        # Some sites wrap the whole page in a form.
        element.in_form = tag == "form" or (parent.in_form and not level)
        is_header = tag == "header" or "header" in names
        element.in_header = is_header or (parent.in_header and tag != "article")
