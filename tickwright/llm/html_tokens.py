"""Tokenize a web page into a flat sequence of tags and text, each classified by its role."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML element names, grouped by how they lay out text.
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCKS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "li ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_CONTAINERS = set(
    "article aside body center dialog div fieldset footer form header html main menu nav td".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
_PROSE_BLOCKS = {"blockquote", "h2", "h3", "p"}
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.I)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements, classes, ids and roles that indicate boilerplate ("furniture") around an article.
_BOILERPLATE_ELEMENTS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" or "tag-social" is a modifier and doesn't indicate boilerplate.
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}
# A class such as "post-header" identifies the main content's header, not the site's.
_MAIN_CONTENT_KEYWORDS = {"article", "entry", "post", "story"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++)(?![0-9]++[a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MAIN_ROLE_PATTERN = re.compile(r"""\srole\s*+=\s*+["']?main(?![\w-])""", re.I)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{0,8}+)(?<=[0-9])[0-9]*+")


class Token(NamedTuple):
    """A tag, or a text node of `size` words. A tag's `feature` is its type followed by its name."""

    feature: str
    size: int
    text: str
    block: int
    in_article: bool


class _Element:
    """A parsed HTML element with its structural flags and word counts.

    `words` excludes links and headlines. An article's `own_words` also excludes any nested
    articles.
    """

    has_blocks = repeated = holds_headline = holds_content = holds_article = False
    furniture = in_story = follows_heading = False
    last_block = previous_block = None
    words = own_words = 0

    def __init__(self, name: str, attributes: str, parent: "_Element | None"):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or name in _BLOCKS else parent.block
        self.article = self if name == "article" else parent and parent.article
        self.is_main = name == "main" or bool(
            attributes and _MAIN_ROLE_PATTERN.search(attributes)
        )
        self.in_article = parent is not None and parent.article is not None
        self.in_main = self.is_main or (parent is not None and parent.in_main)
        self.in_link = name == "a" or (parent is not None and parent.in_link)
        self.signs = _get_boilerplate_signals(self)

    @property
    def is_header(self) -> bool:
        return bool(self.signs) and self.signs <= {"header", "story-header"}


class _Fragment(NamedTuple):
    """A text node inside `element`, or one of the element's tags if `text` is None."""

    element: _Element
    text: str | None = None
    size: int = 1
    closes: bool = False


def _get_boilerplate_signals(element: _Element) -> set[str]:
    """Return the boilerplate signals found in an element's tag name and attributes."""
    if element.is_main or element.name in ("html", "body"):
        return set()
    signals = {element.name} & _BOILERPLATE_ELEMENTS
    for name, value in _ATTRIBUTE_PATTERN.findall(element.attributes):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            signals.add("hidden")
        if name in ("class", "id", "role"):
            for identifier in value.split():
                parts = {
                    part.lower() for part in _NAME_PART_PATTERN.findall(identifier)
                }
                if parts.isdisjoint(_MODIFIER_KEYWORDS):
                    signals |= parts & _BOILERPLATE_KEYWORDS
                    if "header" in parts and parts & _MAIN_CONTENT_KEYWORDS:
                        signals.add("story-header")
    return signals


def _scan(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) for each tag, then the trailing text."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        preceding_text = html[position : match.start()]
        position = match.end()
        closing_slash, name, attributes = match.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS:
            if not (closing_slash or attributes.endswith("/")):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            name = ""
        yield preceding_text, bool(closing_slash), name, attributes
    yield html[position:], False, "", ""


def _parse_html(html: str, root: _Element) -> tuple[list[_Fragment], list[_Element]]:
    """Parse a page into fragments and elements in document order, inferring missing end tags."""
    current, fragments, elements, open_tag_counts = root, [], [], Counter()

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for preceding_text, is_end_tag, name, attributes in _scan(html):
        if preceding_text:
            text = unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#0\1", preceding_text))
            fragments.append(
                fragment := _Fragment(current, text, _estimate_word_count(text))
            )
            if not (current.in_link or current.block.name == "h1"):
                current.words += fragment.size
                (current.article or root).own_words += fragment.size
        if not name:
            continue
        if is_end_tag and open_tag_counts[name]:
            fragments.append(_Fragment(close_element(name), closes=True))
        elif not is_end_tag or name in ("p", "br"):
            if name in _BLOCKS and name != "br":
                while current.block.name in ("p", *_IMPLIED_END_TAGS.get(name, ())):
                    close_element(current.block.name)
            element = _Element(name, attributes, current)
            _update_parent_state(element)
            elements.append(element)
            fragments.append(_Fragment(element))
            if not (
                is_end_tag
                or name in _VOID_ELEMENTS
                or (name != "a" and attributes.endswith("/"))
            ):
                current = element
                open_tag_counts[name] += 1
    return fragments, elements


def _update_parent_state(element: _Element) -> None:
    if element.block is element and element.name not in _VOID_ELEMENTS:
        parent_block = element.parent.block
        previous, parent_block.last_block, parent_block.has_blocks = (
            parent_block.last_block,
            element,
            True,
        )
        if previous and (previous.name, previous.attributes) == (
            element.name,
            element.attributes,
        ):
            previous.repeated = element.repeated = True
        element.previous_block = previous


def _mark_boilerplate(root: _Element, elements: list[_Element]) -> None:
    """Flag boilerplate and its descendants, exempting content wrappers such as a page-wide form."""
    for element in reversed(elements):
        is_headline = element.name == "h1"
        parent = element.parent
        is_content = element.is_main or (is_headline and element.in_article)
        parent.holds_headline |= is_headline or element.holds_headline
        parent.holds_content |= is_content or element.holds_content
        parent.holds_article |= element.name == "article" or element.holds_article
        parent.words += element.words
    for element in elements:
        may_wrap = element.name == "form" or (
            element.name == "div" and element.holds_headline
        )
        wraps_content = element.holds_content or (
            may_wrap and 4 * element.words > 3 * root.words
        )
        element.furniture = (
            _is_likely_boilerplate(element) and not wraps_content
        ) or element.parent.furniture


def _is_likely_boilerplate(element: _Element) -> bool:
    if element.is_header:
        is_main_header = element.in_main and element.holds_headline
        return not (
            element.in_article or is_main_header or "story-header" in element.signs
        )
    # By HTML convention, nested articles are comments on the enclosing article.
    is_nested_article = element.name == "article" and element.in_article
    return bool(
        element.signs or (is_nested_article and element.parent.article.own_words)
    )


def _mark_main_content(root: _Element, elements: list[_Element]) -> None:
    """Flag the likely main content, and the blocks between a heading and its body text."""
    candidates = [element for element in elements if not element.furniture]
    boilerplate_words = sum(
        el.words for el in elements if el.furniture and not el.parent.furniture
    )
    for element in _find_main_content_elements(
        candidates, root.words - boilerplate_words
    ) or [root]:
        element.in_story = True
    for element in candidates:
        element.in_story |= element.parent.in_story
        if previous := element.previous_block:
            is_heading = previous.name in ("h1", "h2") or previous.is_header
            element.follows_heading = is_heading and not previous.furniture
        else:
            element.follows_heading = element.parent.follows_heading


def _find_main_content_elements(
    candidates: list[_Element], total_words: int
) -> list[_Element]:
    """Return the likely main content elements, using the strongest signal in the markup.

    Articles with a headline take priority, then a single article. Multiple articles may be teasers
    or comments, so the innermost element with a headline and over a quarter of the words ranks
    above them. The main element is the final fallback.
    """
    articles = [el for el in candidates if el.name == "article" and el.words]
    if (headline_articles := [el for el in articles if el.holds_headline]) or len(
        articles
    ) == 1:
        return headline_articles or articles
    main_elements = [el for el in candidates if el.is_main and el.words]
    headline_containers = [
        el
        for el in candidates
        if el.holds_headline
        and 4 * el.words > total_words
        and (el.in_main or not main_elements)
        if not (el.is_header or el.holds_article)
    ]
    return headline_containers[-1:] or articles or main_elements


def _classify_tag(element: _Element, is_end_tag: bool) -> str:
    if element.furniture:
        is_inner = (
            element.in_article
            or element.parent.furniture
            or element.block is not element
        )
        return "inner-furniture" if is_inner else "furniture"
    if element.block is not element:
        return "inline"
    is_paragraph_like = not element.has_blocks and (
        element.repeated or element.name == "td"
    )
    if element.name in _TEXT_BLOCKS or is_paragraph_like:
        return "block"
    if element.in_article or element.is_header:
        return "inner-container"
    if element.name == "article":
        return "article"
    return (
        "inner-container" if element.follows_heading and not is_end_tag else "container"
    )


def _classify_word(element: _Element) -> str:
    if element.furniture:
        return "furniture-word"
    if element.block.name == "h1":
        return "headline-word"
    in_article_prose = element.in_article and element.block.name in _PROSE_BLOCKS
    if element.in_link and not in_article_prose:
        return "link-word"
    return "word" if element.in_story else "outer-word"


def _estimate_word_count(text: str) -> int:
    """Estimate the word count, falling back on length for languages written without spaces."""
    words = text.split()
    return max(len(words), len("".join(words)) // 16)


def tokenize(html: str) -> list[Token]:
    """Tokenize a page in linear time, even if its markup is malformed.

    Scripts, styles and comments produce no tokens. Boilerplate words are counted, but their text
    is replaced with a space.
    """
    root = _Element("", "", None)
    fragments, elements = _parse_html(html, root)
    _mark_boilerplate(root, elements)
    _mark_main_content(root, elements)

    tokens, block = [], 0
    for element, text, size, is_end_tag in fragments:
        if text is None:
            block += element.block is element
            feature = f"{_classify_tag(element, is_end_tag)} {element.name}"
            tokens.append(Token(feature, size, "", block, False))
        else:
            in_article = element.article is not None
            token_text = " " if element.furniture else text
            tokens.append(
                Token(_classify_word(element), size, token_text, block, in_article)
            )
    return tokens
