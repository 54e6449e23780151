"""Parse an HTML page into scored content containers, removing obvious boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
          |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that describe page-specific state or topics rather than an element's purpose.
VOLATILE_CLASS = re.compile(r"(?:has|with|no|is|tag|category|author)[-_]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SERIAL_NUMBER = re.compile(r"(?<=[-_])\d[0-9A-Za-z]*")
OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML element categories. Raw text elements have no markup or prose, so their content is skipped.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class/id keywords that indicate boilerplate, and keywords that indicate content.
BOILERPLATE_TAGS = set(
    "aside button dialog footer header menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
LAYOUT_WORDS = set("footer header menu nav side sidebar".split())
BOILERPLATE_WORDS = LAYOUT_WORDS | set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies discussion disqus foot gdpr masthead modal navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond responses share
    sharing signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = set("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | set("body content main text".split())

# Roughly matches browser nesting limits. Deeper tags are ignored, but their text is kept.
MAX_DEPTH = 512
NESTING_DISCOUNT = 0.5
MIN_ARTICLE_CHARS = 200
MIN_UNNAMED_SHARE = 0.1
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8


class Container(NamedTuple):
    """A candidate element for the main content. Its text is ``Page.pieces[start:end]``."""

    path: str
    score: float
    start: int
    end: int


class Page(NamedTuple):
    pieces: list[str]
    containers: list[Container]

    def scores(self) -> Counter[str]:
        """Sum scores by path, treating containers that share a path as one text."""
        scores = Counter()
        for container in self.containers:
            scores[container.path] += container.score
        return scores

    def choose(self, preferred_paths: Iterable[str]) -> str:
        """Return the first preferred path on the page, falling back to the highest-scoring path.

        A container with no class or id is identified only by position, which one extra element can
        shift. Such a path is skipped if its score is far below the best.
        """
        scores = self.scores()
        ((best_path, best_score),) = scores.most_common(1)
        for path in preferred_paths:
            is_named = "." in path.rpartition(">")[2] or "article[" in path
            if path in scores and (
                is_named or scores[path] >= MIN_UNNAMED_SHARE * best_score
            ):
                return path
        return best_path

    def text(self, path: str) -> str:
        """Return the text of all containers with this path, with whitespace collapsed."""
        parts = (
            "".join(self.pieces[c.start : c.end])
            for c in self.containers
            if c.path == path
        )
        return " ".join(" ".join(parts).split())


def parse_page(html: str) -> Page:
    """Parse any string into a page, which always has at least the ``body`` container.

    A container's path lists the tags and classes that lead to it, with serial numbers masked. Its
    score is based on the length of its non-link text, discounting text in nested containers.
    """
    parser = _PageParser()
    for is_end_tag, tag, attributes, text in _tokenize_html(html):
        if text:
            parser.add_text(text)
        if tag in ("html", "head", "body", ""):
            continue
        if is_end_tag:
            parser.end_tag(tag)
        else:
            parser.start_tag(tag, attributes)
    return parser.finish()


def _tokenize_html(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Yield (is_end_tag, name, attributes, preceding text) for each tag.

    The name is empty for comments, raw text elements and the end of input.
    """
    pos = 0
    while match := MARKUP.search(html, pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        text = html[pos : match.start()]
        pos = match.end()
        if tag in RAW_TEXT_END_PATTERNS:
            if not slash and not attributes.endswith("/"):
                pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            tag = ""
        yield bool(slash), tag, attributes, text
    yield False, "", "", html[pos:]


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    first_piece: int
    first_container: int
    words: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_container: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    own_score: float = 0.0
    nested_score: float = 0.0
    headline: str = ""
    has_own_headline: bool = False
    holds_story: bool = False
    holds_content: bool = False

    def is_dropped(self) -> bool:
        """Return whether the element should be dropped as boilerplate.

        Hidden elements and boilerplate tags or roles are always dropped. Forms and elements flagged
        by class, id or link density are kept only if they wrap the article.
        """
        is_long = self.chars - self.link_chars > MIN_ARTICLE_CHARS
        boilerplate_words = self.words & BOILERPLATE_WORDS
        is_layout = self.holds_content and boilerplate_words <= LAYOUT_WORDS
        wraps_article = self.holds_story or (
            is_long and (is_layout or bool(self.headline))
        )
        is_likely_boilerplate = self.tag == "form" or bool(boilerplate_words)
        is_menu = (
            self.links >= MENU_LINKS and self.link_chars > MENU_LINK_SHARE * self.chars
        )
        is_link_list = is_menu and (
            self.tag in CONTAINER_TAGS or self.tag in ("ul", "ol")
        )
        return (
            self.is_furniture
            or (is_likely_boilerplate or is_link_list)
            and not wraps_article
        )

    def score(self) -> float:
        """Return the text score. A headline or article class/id disables the nesting discount."""
        is_article = self.has_own_headline or self.words & ARTICLE_WORDS
        discount = 1.0 if is_article and self.tag != "body" else NESTING_DISCOUNT
        return self.own_score + discount * self.nested_score

    def prominence(self) -> float:
        signals = (
            self.tag == "article",
            self.has_own_headline,
            bool(self.words & CONTENT_WORDS),
        )
        return 1.0 if self.tag == "body" else 1.0 + 0.5 * sum(signals)


@dataclass
class _PageParser:
    """Stack-based parser that either drops each closed element or merges it into its parent."""

    pieces: list[str] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)
    stack: list[_Element] = field(
        default_factory=lambda: [_Element("body", "body", 0, 0)]
    )
    open_tags: Counter[str] = field(default_factory=Counter)
    spellings: dict[str, dict[object, int]] = field(default_factory=dict)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REFERENCE.sub("�", text))
        self.pieces.append(text)
        element = self.stack[-1]
        n_chars = len(text.strip())
        element.chars += n_chars
        if self.open_tags["a"]:
            element.link_chars += n_chars
        else:
            element.own_score += n_chars

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_tag("p")
            while (
                tag in IMPLIED_END_TAGS
                and (block := self._innermost_block()) in IMPLIED_END_TAGS[tag]
            ):
                self.end_tag(block)
        is_empty = (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        )
        if is_empty or len(self.stack) >= MAX_DEPTH:
            return
        element = _Element(
            tag, self.stack[-1].path, len(self.pieces), len(self.containers)
        )
        names, is_hidden = _parse_attributes(attributes)
        if (
            names
            and tag not in HEADING_TAGS
            and not self.open_tags["pre"] + self.open_tags["code"]
        ):
            element.words = frozenset(
                map(str.lower, NAME_WORD.findall(" ".join(names)))
            )
        element.is_furniture = is_hidden or tag in BOILERPLATE_TAGS
        element.is_container = tag in CONTAINER_TAGS and not self.open_tags["article"]
        if element.is_container:
            element.path = self._path_below(element.path, tag, names)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        """Close open elements up to the matching tag. An inline end tag never closes a block."""
        while self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.stack[-1].tag not in BLOCK_TAGS
        ):
            if self._close() == tag:
                break
        if tag in BLOCK_TAGS:
            self.pieces.append(" ")

    def finish(self) -> Page:
        while len(self.stack) > 1:
            self._close()
        self._record(self.stack[0])
        return Page(self.pieces, self.containers)

    def _path_below(self, parent: str, tag: str, names: tuple[str, ...]) -> str:
        """Build a child path, indexing siblings that are unnamed or differ only by serial number."""
        path = f"{parent}>" + ".".join(
            [tag, *(SERIAL_NUMBER.sub("#", name) for name in names)]
        )
        seen = self.spellings.setdefault(path, {})
        return f"{path}[{seen.setdefault(names or len(seen), len(seen) + 1)}]"

    def _innermost_block(self) -> str | None:
        return next(
            (elem.tag for elem in reversed(self.stack) if elem.tag in BLOCK_TAGS), None
        )

    def _close(self) -> str:
        element = self.stack.pop()
        parent = self.stack[-1]
        self.open_tags[element.tag] -= 1
        if element.tag == "h1":
            element.headline = "".join(self.pieces[element.first_piece :])
            element.has_own_headline = True
        if element.tag == "main" or element.tag == "article" and element.headline:
            element.holds_story = True

        if element.is_dropped():
            del (
                self.pieces[element.first_piece :],
                self.containers[element.first_container :],
            )
            is_header = element.tag == "header" or "header" in element.words
            in_article = self.open_tags["article"] or self.open_tags["main"]
            if (
                is_header
                and element.headline
                and (in_article or parent.words & ARTICLE_WORDS)
            ):
                self.pieces += [element.headline, " "]
                parent.headline, parent.has_own_headline = element.headline, True
            return element.tag

        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links + (element.tag == "a")
        parent.headline = parent.headline or element.headline
        parent.holds_story |= element.holds_story
        is_content = element.tag == "article" or bool(element.words & CONTENT_WORDS)
        parent.holds_content |= element.holds_content or (
            element.is_container and is_content
        )
        if element.is_container:
            self._record(element)
            parent.nested_score += element.score()
        else:
            parent.own_score += element.own_score
            parent.nested_score += element.nested_score
            parent.has_own_headline |= element.has_own_headline
        return element.tag

    def _record(self, element: _Element) -> None:
        score = element.score() * element.prominence()
        self.containers.append(
            Container(element.path, score, element.first_piece, len(self.pieces))
        )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's stable classes and id, and whether it is hidden or boilerplate by role."""
    if not RELEVANT_ATTRIBUTE.search(attributes):
        return (), False
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    raw_names = f"{values.get('class', '')} {values.get('id', '')}".split()
    names = tuple(
        sorted({name for name in raw_names if not VOLATILE_CLASS.match(name)})
    )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= bool(HIDDEN_STYLE.search(values.get("style", "")))
    return names, is_hidden or values.get("role", "").lower() in BOILERPLATE_ROLES
