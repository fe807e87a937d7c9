"""Parse a web page into scored containers and text blocks. Accepts any input and runs in linear time."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags grouped by layout role.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li menu ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
BREAK_TAGS = frozenset(["br", "hr"])
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that distinguish boilerplate from content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Article sections that often have their own container next to the article body.
ARTICLE_SECTION_WORDS = frozenset(
    "abstract closing conclusion intro introduction lead lede outro standfirst summary".split()
)
# Boilerplate keywords that also appear in section headings, and generic words for a container's position or contents.
AMBIGUOUS_WORDS = frozenset(
    "discussion recommended related share sharing side social".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container inner item left links list outer panel posts "
    "right section site slot stories thread top unit wrap wrapper".split()
)
# Containers with these keywords hold prose that is never the main content.
ASIDE_WORDS = frozenset(
    "comment commentlist comments consent cookie cookies disqus gdpr replies reply respond".split()
)

# Fraction of a container's score propagated to its parent, so a wrapper needs several good children to rank first.
PARENT_SCORE_SHARE = 0.5
LINK_WEIGHT = 0.05
ARTICLE_BONUS, HINT_BONUS = 3.0, 1.4
# Extra weight for text in the same container as an <h1>.
TITLED_TEXT_BONUS = 1.5
MENU_LINK_DENSITY = 0.8
# Maximum link density and minimum length of prose. Shorter text qualifies if it ends with sentence punctuation.
PROSE_LINK_SHARE, PROSE_CHARS = 0.3, 80

# DOUBTFUL means the element's name could indicate boilerplate or a topic. Its position and text resolve the role.
CONTENT, HEADER, FURNITURE, DOUBTFUL = range(4)

# Bit flags for what an element is or contains. _FEEDBACK marks a form or a user comment.
_TITLE, _ARTICLE, _HEADING, _PARAGRAPH, _FEEDBACK = (1 << bit for bit in range(5))
_TAG_FLAGS = {
    **dict.fromkeys(HEADING_TAGS, _HEADING),
    "h1": _TITLE | _HEADING,
    "main": _TITLE,
    "article": _ARTICLE,
    "p": _PARAGRAPH,
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUALIFYING_NAME = re.compile("(?:has|is|no|with|tag|category)[-_]")
_SERIAL_NUMBER = re.compile(r"[0-9]{3,}|(?<=[-_])[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class TagTraits(NamedTuple):
    """Properties parsed from a start tag. ``step`` is its normalised path segment, e.g. ``div.entry.post-#``."""

    step: str
    role: int
    bonus: float
    hidden: bool
    is_link: bool
    may_wrap: bool
    words: frozenset[str]


@dataclass(slots=True, eq=False)
class Element:
    """A block element whose subtree spans the page's blocks ``first:last``. ``own_*`` fields exclude nested containers.

    ``holds`` combines the flags of all descendants, and ``shows`` only those outside boilerplate. ``box`` and
    ``article`` are the nearest enclosing container and article, which may be the element itself.
    """

    tag: str
    attributes: str
    traits: TagTraits
    parent: "Element | None"
    path: int
    first: int
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds: int = 0
    shows: int = 0
    shown_chars: int = 0
    role: int = CONTENT
    score: float = 0.0
    own_score: float = 0.0
    own_title: bool = False
    box: "Element | None" = None
    article: "Element | None" = None
    in_story: bool = False

    @property
    def has_title(self) -> bool:
        return bool(self.holds & _TITLE)


class Page:
    """A parsed page, with block ``elements`` in document order and ``blocks`` as (element, text) pairs."""

    def __init__(self, html: str):
        self.root = Element(
            "body", "", _parse_tag_traits("body", ""), None, path=0, first=0
        )
        self.elements = [self.root]
        self.blocks: list[tuple[Element, str]] = []
        _PageBuilder(self).feed(html)
        self._score()

    def add_element(self, tag: str, attributes: str, parent: Element) -> Element:
        traits = _parse_tag_traits(tag, attributes)
        path_hash = parent.path
        if tag in CONTAINER_TAGS:
            path_hash = (
                xxh64_intdigest(traits.step.encode(errors="replace"), path_hash) >> 1
            )
        self.elements.append(
            Element(tag, attributes, traits, parent, path_hash, len(self.blocks))
        )
        return self.elements[-1]

    @cached_property
    def candidates(self) -> dict[int, Element]:
        """Map each path hash to its highest-scoring non-empty container, in descending score order.

        Ties are broken by document order. Articles are extracted whole, so an article replaces any container inside it.
        """
        containers = (
            element
            for element in self.elements
            if element.box is element and element.role == CONTENT
        )
        best_by_path = {}
        for element in sorted(
            (e for e in containers if e.score > 0), key=_content_score, reverse=True
        ):
            best_by_path.setdefault(
                (element.article or element).path, element.article or element
            )
        return best_by_path

    def best(self) -> Element:
        """Return the container most likely to hold the main content."""
        return next(iter(self.candidates.values()), self.root)

    def path_of(self, container: Element) -> str:
        """Return the container's normalised DOM path, e.g. ``body div.page article.post``."""
        segments = [
            element.traits.step
            for element in _ancestor_chain(container)
            if element.tag in CONTAINER_TAGS
        ]
        return " ".join(["body", *reversed(segments)])

    def text_of(self, container: Element) -> str:
        """Extract the text of a container and its matching siblings, plus any surrounding title and prose."""
        parts = [container]
        if container.tag == "section" or (
            container.tag == "div" and container.attributes
        ):
            siblings = (
                element
                for element in self.elements
                if element.parent is container.parent
            )
            parts = [
                element
                for element in siblings
                if _element_signature(element) == _element_signature(container)
            ]
        selected = {i for part in parts for i in range(part.first, part.last)}
        nearby = (
            set()
            if container.tag in ("article", "main")
            else set(_ancestor_chain(container.parent))
        )
        nearby.update(
            [
                e
                for e in self.elements
                if e.in_story
                and e.parent in nearby
                and e.traits.words & ARTICLE_SECTION_WORDS
            ]
        )
        selected.update(
            i
            for i, (e, text) in enumerate(self.blocks)
            if e.box in nearby and _is_article_continuation(e, text)
        )
        if not parts[0].has_title and container.parent not in (None, self.root):
            preceding = range(container.parent.first, parts[0].first)
            titles = [
                i
                for i in preceding
                if self.blocks[i][0].tag == "h1" and self.blocks[i][0].role == CONTENT
            ]
            selected.update(titles[-1:])
        blocks = map(self.blocks.__getitem__, sorted(selected))
        # An article header contains the title, whereas the page header contains the site name.
        title_role = HEADER if container.traits.bonus > 1 else CONTENT
        return "\n".join(
            text
            for e, text in blocks
            if e.role <= (title_role if e.tag in HEADING_TAGS else CONTENT)
        )

    def _score(self) -> None:
        descendants = self.elements[1:]
        for element in self.elements:
            element.score = element.own_score = (
                element.chars - (1 - LINK_WEIGHT) * element.link_chars
            )
            element.shown_chars = element.chars - element.link_chars
        for element in reversed(descendants):
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            is_content = element.traits.role == CONTENT and not element.traits.hidden
            tag_flags = (
                _TAG_FLAGS.get(element.tag, 0) if is_content and element.chars else 0
            )
            is_feedback = element.tag == "form" or (
                element.tag not in BOILERPLATE_TAGS and not element.traits.may_wrap
            )
            parent.holds |= element.holds | tag_flags | _FEEDBACK * is_feedback
            if is_content:
                parent.shows |= element.shows | tag_flags
                parent.shown_chars += element.shown_chars
        self.root.box = self.root
        for element in descendants:
            parent = element.parent
            element.role = max(parent.role, self._own_role(element))
            element.box = element if element.tag in CONTAINER_TAGS else parent.box
            element.article = element if element.tag == "article" else parent.article
            element.in_story = parent.in_story or element.traits.bonus > 1
        for element in reversed(descendants):
            parent = element.parent
            if element.role == CONTENT and element.tag in CONTAINER_TAGS:
                parent.score += element.score * PARENT_SCORE_SHARE
            elif element.role == CONTENT:
                parent.score += element.score
                parent.own_score += element.own_score
                parent.own_title |= element.own_title or element.tag == "h1"

    def _own_role(self, element: Element) -> int:
        is_menu = (
            element.links > 1 and element.link_chars > MENU_LINK_DENSITY * element.chars
        )
        if element.traits.hidden or (
            is_menu and not element.has_title and element.tag in ("div", "ol", "ul")
        ):
            return FURNITURE
        if element.traits.role == DOUBTFUL and self._is_section(element):
            return CONTENT
        if element.traits.role in (FURNITURE, DOUBTFUL):
            return CONTENT if self._wraps_article(element) else FURNITURE
        return element.traits.role

    def _is_section(self, element: Element) -> bool:
        """Return whether an ambiguous element is an article section, based on its position and text.

        A keyword such as ``ad`` only counts as part of a topic if it also appears in the element's heading.
        """
        parent = element.parent
        has_heading = element.holds & _HEADING
        in_article = parent.in_story or (
            parent.has_title and (element.tag == "section" or parent is not self.root)
        )
        is_passage = (
            has_heading or element.tag == "section" or element.chars >= PROSE_CHARS
        )
        is_prose = (
            element.link_chars <= PROSE_LINK_SHARE * element.chars
            and not element.holds & _FEEDBACK
        )
        heading_words = (
            _tokenize_name(self.blocks[element.first][1][:PROSE_CHARS])
            if has_heading
            else set()
        )
        is_topic = (
            element.traits.words & BOILERPLATE_WORDS <= AMBIGUOUS_WORDS | heading_words
        )
        return bool(in_article and is_passage and is_prose and is_topic)

    def _wraps_article(self, element: Element) -> bool:
        """Return whether an element that looks like boilerplate actually wraps the main content.

        Some sites wrap the whole page in a form, or in a container named after one of its children.
        Such a wrapper has stronger article signals than the rest of the page.
        """
        has_most_text = (
            2 * (element.chars - element.link_chars)
            > self.root.chars - self.root.link_chars
        )
        if has_most_text and element.has_title:
            return True
        is_form = element.tag == "form"
        flags = element.holds | _TAG_FLAGS.get(element.tag, 0)
        if not element.traits.may_wrap or not flags & (
            _ARTICLE | _HEADING | _PARAGRAPH * is_form
        ):
            return False
        if not is_form and element.traits.words <= BOILERPLATE_WORDS | LAYOUT_WORDS:
            return has_most_text and not self.root.shown_chars
        is_only_article = (
            has_most_text and flags & _ARTICLE and not self.root.shows & _TITLE
        )
        is_only_prose = self.root.shown_chars < min(
            PROSE_CHARS, element.chars - element.link_chars
        )
        return bool(is_only_article or is_only_prose) and not self.root.shows & _ARTICLE


class _PageBuilder:
    """Parses HTML into a ``Page``, handling missing end tags as a browser would."""

    def __init__(self, page: Page):
        self.page = page
        # One entry per open tag: (tag, current block element, text is in a link, text is excluded).
        self.stack: list[tuple[str, Element, bool, bool]] = [
            ("", page.root, False, False)
        ]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_chars = 0

    def feed(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if not tag or tag in IGNORED_TAGS:
                continue
            if tag in BREAK_TAGS:
                self._flush()
            elif closing:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                )
            elif tag in BLOCK_TAGS:
                self._open_block(tag, attributes)
            elif tag == "a" or not attributes.endswith("/"):
                self._open_inline(tag, attributes)
        self._text(html[position:])
        self._pop_to(0)

    def _text(self, raw_text: str) -> None:
        _, _, in_link, excluded = self.stack[-1]
        if raw_text and not excluded:
            self.pieces.append(_decode_entities(raw_text))
            self.link_chars += in_link * len(self.pieces[-1])

    def _flush(self) -> None:
        if self.pieces:
            element = self.stack[-1][1]
            text = " ".join("".join(self.pieces).split())
            if text:
                self.page.blocks.append((element, text))
                element.chars += len(text)
                element.link_chars += min(self.link_chars, len(text))
            self.pieces, self.link_chars = [], 0

    def _open_block(self, tag: str, attributes: str) -> None:
        self._flush()
        while (
            current_tag := self.stack[-1][1].tag
        ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(current_tag)
        _, parent, in_link, excluded = self.stack[-1]
        self._push(
            tag, self.page.add_element(tag, attributes, parent), in_link, excluded
        )

    def _open_inline(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close(tag)
        traits, (_, element, in_link, excluded) = (
            _parse_tag_traits(tag, attributes),
            self.stack[-1],
        )
        element.links += traits.is_link
        # Inside code blocks, a class such as "comment" is only syntax highlighting.
        is_boilerplate = traits.role == FURNITURE and not (
            self.depths["pre"] or self.depths["code"]
        )
        self._push(
            tag,
            element,
            in_link or traits.is_link,
            excluded or traits.hidden or is_boilerplate,
        )

    def _push(self, tag: str, element: Element, in_link: bool, excluded: bool) -> None:
        self.depths[tag].append(len(self.stack))
        self.stack.append((tag, element, in_link, excluded))

    def _close(self, tag: str) -> None:
        depths = self.depths[tag]
        if depths and (
            tag in BLOCK_TAGS or self.stack[depths[-1]][1] is self.stack[-1][1]
        ):
            self._pop_to(depths[-1])

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, element = self.stack[-1][:2]
            if not tag or tag in BLOCK_TAGS:
                self._flush()
                element.last = len(self.page.blocks)
            self.stack.pop()
            del self.depths[tag][-1:]


@lru_cache(maxsize=4096)
def _parse_tag_traits(tag: str, attributes: str) -> TagTraits:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    names = [
        *classes,
        attrs.get("id", ""),
        attrs.get("role", ""),
        attrs.get("itemprop", ""),
    ]
    words = frozenset().union(*map(_tokenize_name, names))
    # Boilerplate keywords are unreliable on headings and on articles marked as content, e.g. "post comments-open".
    is_exempt = tag in HEADING_TAGS or (
        tag in ("article", "main") and not CONTENT_WORDS.isdisjoint(names)
    )
    if tag in BOILERPLATE_TAGS:
        role = FURNITURE
    elif words & BOILERPLATE_WORDS and not is_exempt:
        # IDs and section classes are often generated from heading text.
        slugs = [
            attrs.get("id", ""),
            *(
                name
                for name in classes
                if tag == "section" and len(_tokenize_name(name)) > 1
            ),
        ]
        boilerplate_names = (
            name for name in names if _tokenize_name(name) & BOILERPLATE_WORDS
        )
        role = (
            DOUBTFUL
            if all(name in slugs and _may_be_topic(name) for name in boilerplate_names)
            else FURNITURE
        )
    else:
        role = (
            HEADER
            if tag == "header" or ("header" in words and tag in CONTAINER_TAGS)
            else CONTENT
        )
    return TagTraits(
        step=".".join(
            [tag, *sorted({_SERIAL_NUMBER.sub("#", name.lower()) for name in classes})]
        ),
        role=role,
        bonus=(
            ARTICLE_BONUS
            if tag == "article"
            else HINT_BONUS if tag == "main" or words & CONTENT_WORDS else 1
        ),
        hidden="hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        is_link=tag == "a" and "href" in attrs,
        may_wrap=(tag == "form" or tag not in BOILERPLATE_TAGS)
        and not (words & ASIDE_WORDS and role == FURNITURE),
        words=words,
    )


def _tokenize_name(name: str) -> set[str]:
    return (
        set()
        if _QUALIFYING_NAME.match(name)
        else {word.lower() for word in _NAME_WORD.findall(name)}
    )


def _may_be_topic(name: str) -> bool:
    """Return whether a name with a boilerplate keyword could be a topic, e.g. ``discussion`` or ``ad-hoc-networks``."""
    words = _tokenize_name(name)
    topic_words = words - BOILERPLATE_WORDS - LAYOUT_WORDS - CONTENT_WORDS
    return words <= AMBIGUOUS_WORDS or len(topic_words) >= (
        3 if words & ASIDE_WORDS else 1
    )


def _element_signature(element: Element) -> tuple[str, str]:
    """Return the key for matching sibling parts of an article. Section IDs are ignored because they may differ."""
    return element.tag, (
        element.traits.step if element.tag == "section" else element.attributes
    )


def _is_article_continuation(element: Element, text: str) -> bool:
    """Return whether a block next to the article container is part of the article. Body-level blocks must be long."""
    if (
        element is not element.box
        and element.link_chars > PROSE_LINK_SHARE * element.chars
    ):
        return False
    if element.box.in_story and element is not element.box:
        return True
    return len(text) >= PROSE_CHARS or (
        element.box.parent is not None and text.endswith((".", "!", "?", ":"))
    )


def _content_score(element: Element) -> float:
    return (
        element.score + element.own_title * TITLED_TEXT_BONUS * element.own_score
    ) * element.traits.bonus


def _ancestor_chain(element: Element | None) -> list[Element]:
    chain = []
    while element:
        chain.append(element)
        element = element.parent
    return chain


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(
            re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )
