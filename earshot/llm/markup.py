"""Parse an HTML page into text blocks and their enclosing elements, with subtree hashes.

The parser runs in linear time, uses no recursion and accepts any string: missing end tags are implied, unmatched
ones are ignored, and an unterminated tag, comment or script extends to the end of the page.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup hr main menu
    nav ol section table tbody tfoot ul""".split()
)
LANDMARK_TAGS = frozenset(("article", "h1", "main"))
# Void elements and document-level wrappers.
SKIPPED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Elements whose content is not readable page text, mapped to their end tag patterns.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style template textarea title".split()
}
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Tags, roles and class name keywords that identify boilerplate.
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words that only describe a container's layout or position.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form icons inline left links list module panel posts
    right section slot stories thread tools top unit wrap wrapper""".split()
)
ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement adverts".split())
# Names with a boilerplate keyword that describe the article itself: 'entry-header', 'has-sidebar', 'comments-open'.
BOILERPLATE_EXCEPTIONS = re.compile(
    r"(?:article|entry|post)[-_]{0,2}header|(?:^|[-_])(?:category|has|no|tag|with)[-_]|[-_](?:enabled|free|open)$",
    re.IGNORECASE,
)
# Leading text that identifies a comment or advert container when its markup has no boilerplate markers.
BOILERPLATE_LABEL = re.compile(
    r"(?:[0-9]+ |reader )?(?:advertisement|anzeige|comentarios|commentaires|comments?|kommentare|leave a reply"
    r"|publicidad|publicité|related (?:articles|posts|stories)|replies|responses|sponsored)[ :()0-9]*",
    re.IGNORECASE,
)

TAG = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:(?<=--)>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning its page's text blocks from ``start`` to ``stop``.

    ``subtree`` hashes its tag, its text and the hashes of its children. Attributes are excluded, so a menu
    hashes the same whichever entry is active. ``landmarks`` covers the element itself and its descendants.
    ``in_article`` is true inside any landmark, and ``in_story`` inside an ``article`` element.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    start: int = 0
    stop: int = 0
    subtree: int = 0
    surrounds: bool = False
    in_article: bool = False
    in_story: bool = False
    in_link: bool = False
    muted: bool = False
    landmarks: frozenset[str] = frozenset()
    content: list[str] = field(default_factory=list)

    @property
    def has_headline(self) -> bool:
        return "h1" in self.landmarks

    @property
    def has_article(self) -> bool:
        return (
            "main" in self.landmarks
            or "article" in self.landmarks
            and self.has_headline
        )

    def continues(self, sibling: "Element") -> bool:
        """Return whether this likely continues the sibling's text: a paragraph, heading or matching container."""
        is_same_kind = (self.tag, self.classes) == (sibling.tag, sibling.classes)
        return (
            self.tag == "p"
            or self.tag in HEADING_TAGS
            or is_same_kind
            and (self.tag == "section" or bool(self.classes))
        )


class ParsedPage:
    """A page's text ``blocks``, the link character count of each, and the ``elements`` that contain text.

    Elements are listed in post-order, so children come before parents.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.elements: list[Element] = []
        self.root = Element("")
        self._stack, self._box = [self.root], self.root
        self._open: dict[str, list[Element]] = defaultdict(list, {"": [self.root]})
        self._pending: list[str] = []
        self._pending_links = 0
        self._box_starts: set[int] = set()
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while match := TAG.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._close_through(self.root)

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].muted:
            # Truncate numeric references: int() rejects thousands of digits, and eight are already out of range.
            self._pending.append(
                unescape(NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._stack[-1].in_link:
                self._pending_links += len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(text)
            self.link_chars.append(min(self._pending_links, len(text)))
            self._box.content.append(text)
        self._pending, self._pending_links = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while tag in IMPLICITLY_CLOSED_BY.get(self._box.tag, ()):
                self._close_through(self._box)
            self._end_block()
        elif tag == "br":
            self._pending.append(" ")
        if (
            tag in SKIPPED_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        element = _create_child_element(self._stack[-1], tag, attributes)
        element.parent, element.start = self._box, len(self.blocks)
        self._stack.append(element)
        self._open[tag].append(element)
        if tag in BLOCK_TAGS:
            self._box = element

    def _end(self, tag: str) -> None:
        open_elements = self._open.get(tag)
        if open_elements and (
            tag in BLOCK_TAGS or open_elements[-1].parent is self._box
        ):
            self._close_through(open_elements[-1])
        elif tag == "p":
            self._end_block()

    def _close_through(self, target: Element) -> None:
        element = None
        while element is not target:
            element = self._stack.pop()
            self._open[element.tag].pop()
            if element is self._box:
                self._close_box(element)

    def _close_box(self, element: Element) -> None:
        self._end_block()
        element.stop, self._box = len(self.blocks), element.parent
        if element.content:
            element.subtree = (
                xxh3_64_intdigest("\n".join([element.tag, *element.content]).encode())
                >> 1
            )
            self.elements.append(element)
            if element.parent:
                element.surrounds |= self._claims_label(element)
                element.parent.content.append(f" {element.subtree}")
                element.parent.landmarks |= element.landmarks

    def _claims_label(self, element: Element) -> bool:
        """Return whether ``element`` is the innermost container whose first block matches ``BOILERPLATE_LABEL``."""
        if (
            element.tag not in ("div", "section")
            or element.landmarks
            or element.start in self._box_starts
        ):
            return False
        self._box_starts.add(element.start)
        return bool(BOILERPLATE_LABEL.fullmatch(self.blocks[element.start]))


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    markers = (
        _find_boilerplate_markers(
            tag, attrs, parent.in_article or tag not in BLOCK_TAGS
        )
        if attrs
        else set()
    )
    if tag in BOILERPLATE_TAGS or tag == "form":
        markers.add(tag)
    if parent.in_article:
        markers.discard("header")
    if tag not in BLOCK_TAGS and (parent.in_article or parent.tag in PROSE_TAGS):
        markers &= ADVERT_WORDS
    if parent.tag in ("code", "pre"):
        markers.clear()
    hidden = (
        tag in CONTROL_TAGS
        or "hidden" in attrs
        or "style" in attrs
        and bool(INVISIBLE.search(attrs["style"]))
    )
    landmarks = LANDMARK_TAGS & {tag, attrs.get("role")}
    return Element(
        tag,
        classes=attrs.get("class", ""),
        surrounds=bool(markers),
        landmarks=landmarks,
        in_article=parent.in_article or bool(landmarks),
        in_story=parent.in_story or "article" in landmarks,
        in_link=parent.in_link or tag == "a" and "href" in attrs,
        muted=parent.muted or hidden or bool(markers) and tag not in BLOCK_TAGS,
    )


def _find_boilerplate_markers(
    tag: str, attrs: dict[str, str], full_match: bool
) -> set[str]:
    """Return the ``BOILERPLATE_WORDS`` in an element's class, role and id. Skip heading ids, which repeat the title.

    With ``full_match``, every non-layout word in a name must match: 'related-posts' counts, 'related-work' does not.
    """
    attr_keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    markers = set()
    for name in (
        name
        for key in attr_keys
        for name in attrs.get(key, "").split()
        if not BOILERPLATE_EXCEPTIONS.search(name)
    ):
        words = (
            {word.lower().rstrip("0123456789") for word in NAME_WORD.findall(name)}
            - LAYOUT_WORDS
            - {""}
        )
        if not full_match or words <= BOILERPLATE_WORDS:
            markers |= words & BOILERPLATE_WORDS
    return markers
