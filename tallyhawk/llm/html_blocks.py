"""Split an HTML page into text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with optional end tags, mapped to (siblings they implicitly close, parents that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tokens in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# A name that starts with one of these describes a state or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_NAMES = frozenset("category has is no tag with without".split())
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)|article", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integers with thousands of digits. Truncating is safe: eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementContext(NamedTuple):
    """Flags inherited from enclosing elements. ``unread`` marks ignored text and ``furniture`` marks boilerplate."""

    unread: bool = False
    furniture: bool = False
    form: bool = False
    main: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    setting: ElementContext


def split_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [("", ElementContext())]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[tuple[str, ElementContext]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(self._innermost("p"))
            if tag in _IMPLIED_END_TAGS:
                siblings, parents = _IMPLIED_END_TAGS[tag]
                if self._innermost(*siblings) > self._innermost(*parents):
                    self._close(self._innermost(*siblings))
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a":
            self._close(self._innermost("a"))
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                (tag, _derive_element_context(self._open[-1][1], tag, dict(attrs)))
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(self._innermost(tag))

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unread:
            self._pieces.append((data, context))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([data for data, _ in fragments]).split()):
            char_counts = Counter()
            for data, context in fragments:
                char_counts[context] += len(data.strip())
            link_chars = sum(
                count for context, count in char_counts.items() if context.link
            )
            self.blocks.append(
                Block(
                    text,
                    link_chars / char_counts.total(),
                    max(char_counts, key=char_counts.get),
                )
            )

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()


def _derive_element_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    """Derive an element's context from its parent context, tag and attributes."""
    if not attributes or tag in ("html", "body"):
        return _derive_tag_context(parent, tag)
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return parent._replace(unread=True)
    # Heading ids are usually generated from the heading text, so they don't indicate the element's role.
    name_attrs = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = " ".join([attributes.get(attr) or "" for attr in name_attrs]).split()
    tokenized_names = [
        [token.lower() for token in _NAME_PART.findall(name)] for name in names
    ]
    tokens = {
        token
        for parts in tokenized_names
        if parts and parts[0] not in _MODIFIER_NAMES
        for token in parts
    }
    if (
        tokens & _BOILERPLATE_NAMES
        or "header" in tokens
        and not (parent.article or parent.main)
    ):
        return (
            parent._replace(furniture=True)
            if tag in _BLOCK_TAGS
            else parent._replace(unread=True)
        )
    if any(map(_ARTICLE_NAME.fullmatch, names)):
        parent = _derive_tag_context(parent, "article")
    if attributes.get("role") == "main":
        parent = _derive_tag_context(parent, "main")
    return (
        parent._replace(link=True)
        if tag == "a" and "href" in attributes
        else _derive_tag_context(parent, tag)
    )


def _derive_tag_context(parent: ElementContext, tag: str) -> ElementContext:
    if tag in _IGNORED_TAGS:
        return parent._replace(unread=True)
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "header"
        and not (parent.article or parent.main)
    ):
        return parent._replace(furniture=True)
    if tag in _HEADING_TAGS:
        return parent._replace(heading=True)
    # Reset inherited flags: some sites wrap the whole page in a form, or in a layout named after its sidebar.
    if tag == "main":
        return parent._replace(main=True, form=False, furniture=False)
    if tag == "article":
        return parent._replace(article=True, form=False)
    return parent._replace(form=True) if tag == "form" else parent
