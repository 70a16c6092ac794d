"""Tokenize a web page into tags and text runs, each with a feature used to score it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from shelfroute.llm.naming import NameClassification, read_names

# Labels the main text of a page whose ``<article>`` element is missing or misleading.
LABEL_ATTRIBUTE = "data-main-text"

_MAX_NAME_WORDS = 4
_CONTAINER_TAGS = set("article body center div form main section td".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_INVISIBLE_TAGS = set(
    "iframe noscript object script style svg template textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = set("dd dt li option td th".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _BOILERPLATE_TAGS | _SIBLING_CLOSED_TAGS | _HEADING_TAGS
).union(
    "address blockquote caption details dl fieldset figcaption figure".split(),
    "hr ol p pre summary table tr ul".split(),
) - {
    "button",
    "select",
}
# Headings that introduce boilerplate, and aside labels not to be mistaken for a commenter's name.
_BOILERPLATE_HEADING = re.compile(
    r"(?i)\s*(?:(?:\d+ )?(?:reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))[\s:]*"
)
_ASIDE_LABEL = re.compile(
    r"(?i)\b(?:conclusion|correction|example|notes?|sources?|summary|tip|update|warning)\b"
    r"|[.!?]\s*$"
)
_LETTER_OR_DIGIT = re.compile(r"\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The standard library parser fails on marked sections and overlong character references.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag (zero words) or a text run. ``is_labelled`` is true inside the labelled main text."""

    feature: str
    n_words: int
    text: str
    is_furniture: bool
    is_labelled: bool


def tokenize_html(html: str) -> list[Token]:
    """Tokenize visible text and tags, with features of the form ``tag|word <block> <context>``.

    The context is ``body`` within the main content container, ``links`` in a block that is mostly
    links, and ``margin`` otherwise. Boilerplate (``furniture``) is any element that looks like a
    menu, advert, form or comment and does not contain the main content. It is treated as a single
    block, and its words have the context ``named`` outside the body.
    """
    parser = _PageParser()
    # Drop a comment or tag that is truncated at the end of the file, as browsers do.
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", _MARKED_SECTION.sub("<! [", html))
        + "<!---->"
    )
    parser.close()
    parser.settle()

    tokens = []
    for element, text in parser.events:
        enclosing = element.parent if text is None else element
        block = element.block
        if enclosing.is_hidden or text is None and enclosing.is_furniture:
            continue
        is_title = (
            block.name == "h1" or enclosing.is_body and block.name in _HEADING_TAGS
        )
        context = "body" if enclosing.is_body or is_title else "margin"
        if element.is_furniture:
            name = "furniture"
            context = "body" if enclosing.is_body else "named" if text else "margin"
        else:
            name = block.name if text or element is block else "inline"
            if block.linked_words > 4 * block.plain_words and not is_title:
                context = "links"
        flags = element.is_furniture or element.is_foreign, enclosing.is_labelled
        if text is None:
            separator = " " if element is block or element.name == "br" else ""
            tokens.append(Token(f"tag {name} {context}", 0, separator, *flags))
        else:
            tokens.append(
                Token(f"word {name} {context}", len(text.split()), text, *flags)
            )
    return tokens


class _Element:
    # Statistics for a block's own text (first line) and an element's subtree (second line).
    plain_words = linked_words = n_paragraphs = prose = 0
    words_below = linked_below = n_links = longest_paragraph = 0
    # Weight applied to the element's words when selecting the main content container.
    credit = 1.0
    naming = NameClassification()
    # ``is_foreign`` marks menus and comments that are detected from their structure alone.
    is_hidden = is_furniture = is_foreign = is_body = is_labelled = False
    has_headline = has_subhead = has_story = announces_furniture = False
    opens_with_name: bool | None = None
    first_block: _Element | None = None
    last_heading: _Element | None = None

    def __init__(self, name: str, attributes: dict, parent: _Element | None):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.block = self if name in _BLOCK_TAGS else parent.block
        self.container = self if name in _CONTAINER_TAGS else parent.container
        self.article = self if name == "article" else parent and parent.article
        self.in_content = name in ("article", "main") or bool(
            parent and parent.in_content
        )
        if parent is None:
            return
        if name in _HEADING_TAGS:
            parent.last_heading = self
        self.heading = parent.last_heading
        self.is_hidden = (
            parent.is_hidden or name in _INVISIBLE_TAGS or "hidden" in attributes
        )
        if style := attributes.get("style"):
            self.is_hidden |= bool(_HIDDEN_STYLE.search(style))
        if attributes and name not in ("html", "body", "main", "h1"):
            # Ignore a heading's id, which is usually generated from its text.
            keys = ("class",) if name in _HEADING_TAGS else ("class", "id", "role")
            attribute_text = " ".join(attributes.get(key) or "" for key in keys)
            self.naming = read_names(attribute_text, self.in_content)

    def own_credit(self) -> float:
        """Return a weight from 1 (content) to 0 (boilerplate) from tag, attributes and heading."""
        if self.name in _BOILERPLATE_TAGS and not (
            self.name == "header" and self.in_content
        ):
            return 1 / 2 if self.name == "form" else 1 / 4 if self.has_story else 0
        is_comment = self.name == "article" and self.parent.article
        heading = self.parent.last_heading
        in_boilerplate_section = (
            heading and heading is self.heading and heading.announces_furniture
        )
        if self.naming.furniture or is_comment or in_boilerplate_section:
            if (
                self.has_story
                or self.has_headline
                and self.longest_paragraph > _MAX_NAME_WORDS
            ):
                return 1 / 4
            return 1 / 16 if self.has_subhead and self.longest_paragraph else 0
        is_fragment = self.name in ("article", "section") or self is not self.container
        has_title = self.first_block and self.first_block.name in _HEADING_TAGS
        return (
            1
            if is_fragment or has_title or self.naming.story or not self.naming.hint
            else 1 / 2
        )

    def is_menu(self) -> bool:
        enough_links = self.n_links >= (2 if self.name in ("dl", "ol", "ul") else 3)
        has_prose = (
            self.longest_paragraph > _MAX_NAME_WORDS
            or 2 * self.words_below > self.linked_below
        )
        return (
            enough_links and self is self.block and not (has_prose or self.has_headline)
        )

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class _PageParser(HTMLParser):
    """Collects ``events`` as ``(element, text)`` pairs, with ``None`` for a start or end tag."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body", {}, None)]
        self.events: list[tuple[_Element, str | None]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._in_paragraph = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag in _SIBLING_CLOSED_TAGS
            and self._current.block.name == tag
        ):
            self._close(tag)
        element = _Element(tag, dict(attrs), self._current)
        self.elements.append(element)
        self.events.append((element, None))
        self._in_paragraph &= tag not in _BLOCK_TAGS and tag != "br"
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open[tag]:
            self.handle_starttag(tag, [])
        self._close(tag)

    def _close(self, tag: str) -> None:
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            self.events.append((self._current, None))
            self._open[self._current.name] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        element = self._current
        n_words = len(data.split())
        if element.is_hidden or not data:
            return
        self.events.append((element, data))
        if not _LETTER_OR_DIGIT.search(data):
            return
        block = element.block
        container = element.container
        is_heading = block.name in _HEADING_TAGS
        if not container.first_block:
            is_name = (
                n_words <= _MAX_NAME_WORDS
                and not is_heading
                and not _ASIDE_LABEL.search(data)
            )
            container.first_block, container.opens_with_name = block, is_name
        if is_heading:
            starts_subhead = block.name != "h1" and not (
                block.plain_words or block.linked_words
            )
            block.announces_furniture = starts_subhead and bool(
                _BOILERPLATE_HEADING.fullmatch(data)
            )
        if self._open["a"]:
            block.linked_words += n_words
        else:
            block.plain_words += n_words
            block.n_paragraphs += not self._in_paragraph
            self._in_paragraph = True

    def settle(self) -> None:
        """Set the flags that depend on the whole page: body, boilerplate and labelled main text."""
        root, *visible = (element for element in self.elements if not element.is_hidden)
        _propagate_word_counts(visible)
        penalized = set()
        for element in visible:
            element.credit = element.parent.credit * (weight := element.own_credit())
            if weight < 1:
                penalized.add(element)

        main_container = _find_main_container(root, visible)
        comments = _find_comment_containers(visible)
        # The main container and its ancestors are never boilerplate, even a form or a "sidebar".
        wrappers = set(main_container.lineage()) if main_container.prose else set()
        for element in _find_body_containers(main_container, visible):
            element.is_body = True
        for element in visible:
            parent = element.parent
            element.is_body |= parent.is_body
            if element not in wrappers:
                element.is_foreign = (
                    parent.is_foreign or element in comments or element.is_menu()
                )
                is_embedded = element.is_foreign and element.is_body
                element.is_furniture = (
                    parent.is_furniture or element in penalized or is_embedded
                )

        labelled = [
            element for element in visible if LABEL_ATTRIBUTE in element.attributes
        ]
        labelled = labelled or [
            e for e in visible if e.name == "article" and not e.is_furniture
        ]
        for element in visible:
            element.is_labelled = element.parent.is_labelled or labelled == [element]


def _propagate_word_counts(elements: list[_Element]) -> None:
    for element in reversed(elements):
        name, parent = element.name, element.parent
        if name not in _HEADING_TAGS:
            element.words_below += element.plain_words
            element.longest_paragraph = max(
                element.longest_paragraph, element.plain_words
            )
        element.linked_below += element.linked_words
        has_title = element.has_headline or element.has_subhead
        is_story = (
            name == "main" or has_title and (name == "article" or element.naming.story)
        )
        element.has_story |= is_story

        parent.words_below += element.words_below
        parent.linked_below += element.linked_below
        parent.n_links += element.n_links + (name == "a")
        parent.longest_paragraph = max(
            parent.longest_paragraph, element.longest_paragraph
        )
        parent.has_headline |= element.has_headline or name in ("h1", "main")
        parent.has_subhead |= element.has_subhead or name in ("h2", "h3")
        parent.has_story |= element.has_story


def _find_main_container(root: _Element, elements: list[_Element]) -> _Element:
    """Return the container whose own paragraphs have the highest weighted word count.

    Containers other than ``<body>`` score four times as much with a headline or in an article.
    """
    for element in reversed(elements):
        if not element.credit:
            continue
        element.prose += element.plain_words * element.credit
        is_fragment = element.name == "section" or element.n_paragraphs < 2
        if (
            element is not element.container
            or is_fragment
            and element.name not in ("article", "main")
        ):
            element.parent.container.prose += element.prose
            element.parent.container.n_paragraphs += element.n_paragraphs
    root.prose += root.plain_words

    def score(element: _Element) -> float:
        is_boosted = element.name != "body" and (
            element.has_headline or element.article
        )
        return element.prose * (4 if is_boosted else 1)

    return max(
        reversed([root, *(e for e in elements if e is e.container and e.credit)]),
        key=score,
    )


def _find_comment_containers(elements: list[_Element]) -> set[_Element]:
    """Return containers that look like user comments: an author name followed by text.

    A candidate with no sibling candidates must be short and come last, after a longer text.
    """
    candidates = [
        element
        for element in elements
        if element.opens_with_name and element.n_paragraphs > 1
    ]
    n_siblings = Counter(element.parent for element in candidates)
    last_child = (
        {e.parent: e for e in elements if e.words_below and e.credit}
        if candidates
        else {}
    )
    return {
        element
        for element in candidates
        if n_siblings[element.parent] > 1
        or last_child.get(element.parent) is element
        and element.n_paragraphs <= 3
        and 2 * element.words_below < element.parent.words_below
    }


def _find_body_containers(
    main_container: _Element, elements: list[_Element]
) -> list[_Element]:
    """Return the enclosing article, or else the container and similar siblings that continue it."""
    css_class = main_container.attributes.get("class")
    if main_container.article or main_container.has_headline and not css_class:
        return [main_container.article or main_container]
    return [main_container] + [
        element
        for element in elements
        if (element.parent, element.name)
        == (main_container.parent, main_container.name)
        and element.attributes.get("class") == css_class
        and (
            css_class
            or element.n_paragraphs > 1
            and 4 * element.prose > main_container.prose
        )
    ]
