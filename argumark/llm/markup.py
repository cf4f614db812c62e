"""Tokenize possibly malformed HTML into tags and text runs, each labelled with its page zone."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

# Token zones: inside the element marked as the article, outside that element, on a page with no marked article, or
# in boilerplate such as menus and ads.
ARTICLE = "article"
BESIDE = "beside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
_TEXT_ZONES = ARTICLE, UNMARKED
# ``LOOSE_WORDS`` is text directly inside a container, on a page whose text is mostly in paragraph-like blocks.
WORDS, LOOSE_WORDS, LINK_WORDS = RUNS = "#words", "#loose-words", "#link-words"
# Tag tokens use their element's name, except for unlisted elements and boilerplate embedded in the text.
OTHER, INTERRUPTION = "#other", "#interruption"

# HTML elements grouped by how they affect text flow.
TEXT_BLOCKS = frozenset(
    "blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th tr".split()
)
CONTAINERS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head header hgroup html main "
    "menu nav ol section table tbody tfoot thead ul".split()
)
INLINE = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)
BLOCKS = TEXT_BLOCKS | CONTAINERS
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Elements, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_NON_BOILERPLATE_ELEMENTS = frozenset("html body main h1".split())
# Boilerplate markers that can also appear on a full-page wrapper, e.g. ``<form>`` or ``content-sidebar-wrap``.
_LAYOUT_MARKERS = frozenset("form sidebar".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_HEADERS = frozenset("th thead".split())
# Containers whose tag name describes their content.
SEMANTIC_CONTAINERS = (CONTAINERS & _BOILERPLATE_ELEMENTS) | {"article", "main"}

# Unterminated markup consumes the rest of the page, so no input is scanned twice.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>?
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as ``has-sidebar``, ``tag-social`` and ``comments-open`` do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S*|\b\w++-(?:open|closed|enabled|disabled)\b"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and Python raises when parsing integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag, which has a ``size`` of 1 and no ``text``, or a decoded run of text with ``size`` words."""

    zone: str
    name: str
    size: int
    text: str


@dataclass(eq=False, slots=True)
class _Landmark:
    """The page root, or an element whose markup suggests an article (``ARTICLE``) or boilerplate (``FURNITURE``)."""

    parent: "_Landmark | None" = None
    claim: str | None = None
    may_be_layout: bool = False
    has_headline: bool = False
    n_words: int = 0
    zone: str = UNMARKED


class _OpenElement(NamedTuple):
    """An open element, with the stack index of its innermost block, which may be the element itself."""

    name: str
    landmark: _Landmark
    block: int


class _ElementStack:
    """Stack of open elements. Operations take amortized constant time, regardless of nesting depth."""

    def __init__(self, page: _Landmark):
        self.elements = [_OpenElement("", page, 0)]
        self.places = defaultdict(list)

    def holds(self, name: str) -> bool:
        return bool(self.places[name])

    def innermost_block(self) -> str:
        return self.elements[self.elements[-1].block].name

    def make_room_for(self, name: str) -> None:
        while name in BLOCKS:
            block = self.innermost_block()
            if block != "p" and block not in _IMPLIED_END_TAGS.get(name, ()):
                return
            self.close(block)

    def open(self, name: str, landmark: _Landmark) -> None:
        self.places[name].append(len(self.elements))
        self.elements.append(
            _OpenElement(
                name,
                landmark,
                len(self.elements) if name in BLOCKS else self.elements[-1].block,
            )
        )

    def close(self, name: str) -> None:
        """Close the innermost ``name`` element and its descendants. Unmatched or inline end tags never close blocks."""
        if self.holds(name) and (
            name not in INLINE or self.places[name][-1] > self.elements[-1].block
        ):
            index = self.places[name][-1]
            while len(self.elements) > index:
                self.places[self.elements.pop().name].pop()


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order, skipping comments, scripts, styles and the title."""
    landmarks = [_Landmark()]
    raw_tokens = list(_iter_tokens(page, landmarks))
    _resolve_zones(landmarks)
    tokens = [
        Token(landmark.zone, name, size, text)
        for landmark, name, size, text in raw_tokens
    ]
    if _count_words(tokens, LOOSE_WORDS) >= _count_words(tokens, WORDS):
        tokens = [
            token._replace(name=WORDS) if token.name == LOOSE_WORDS else token
            for token in tokens
        ]
    return _collapse_embedded_boilerplate(tokens)


def _count_words(tokens: list[Token], token_name: str) -> int:
    return sum(
        size
        for zone, name, size, _ in tokens
        if name == token_name and zone in _TEXT_ZONES
    )


def _collapse_embedded_boilerplate(tokens: list[Token]) -> list[Token]:
    """Replace each boilerplate span that has body text on both sides with a single ``INTERRUPTION`` tag."""
    body_text_names = WORDS, LOOSE_WORDS
    text_indices = [
        i
        for i, (zone, name, size, _) in enumerate(tokens)
        if name in body_text_names and size and zone in _TEXT_ZONES
    ]
    if not text_indices:
        return tokens
    placeholder = Token(tokens[text_indices[0]].zone, INTERRUPTION, 1, "")
    collapsed = []
    for is_boilerplate, group in groupby(
        tokens[text_indices[0] : text_indices[-1]],
        lambda token: token.zone == FURNITURE,
    ):
        collapsed += [placeholder] if is_boilerplate else group
    return tokens[: text_indices[0]] + collapsed + tokens[text_indices[-1] :]


def _iter_tokens(
    page: str, landmarks: list[_Landmark]
) -> Iterator[tuple[_Landmark, str, int, str]]:
    """Yield each token with its innermost landmark, appending new landmarks to ``landmarks``.

    An article's own start and end tags are assigned to the enclosing landmark.
    """
    stack, position = _ElementStack(landmarks[0]), 0

    def parse_text_run(raw_text: str) -> tuple[_Landmark, str, int, str]:
        text = (
            html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        landmark = stack.elements[-1].landmark
        n_words = len(text.split())
        if stack.holds("a"):
            return landmark, LINK_WORDS, n_words, text
        landmark.n_words += n_words
        return (
            landmark,
            WORDS if stack.innermost_block() in TEXT_BLOCKS else LOOSE_WORDS,
            n_words,
            text,
        )

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            yield parse_text_run(page[position : match.start()])
        position = match.end()
        if not match["name"]:
            continue
        name, landmark = match["name"].lower(), stack.elements[-1].landmark
        if match["closes"]:
            stack.close(name)
            landmark = (
                landmark if landmark.claim == FURNITURE else stack.elements[-1].landmark
            )
        elif name not in _VOID_ELEMENTS and not (
            name not in INLINE and match["attributes"].endswith("/")
        ):
            stack.make_room_for(name)
            landmark = inner = stack.elements[-1].landmark
            if new_landmark := _detect_landmark(name, match["attributes"], stack):
                landmarks.append(inner := new_landmark)
                landmark = inner if inner.claim == FURNITURE else landmark
            inner.has_headline |= name == "h1"
            stack.open(name, inner)
        yield landmark, name if name in BLOCKS or name in INLINE else OTHER, 1, ""
    if position < len(page):
        yield parse_text_run(page[position:])


def _detect_landmark(
    name: str, raw_attributes: str, stack: _ElementStack
) -> _Landmark | None:
    """Return a landmark if the element's tag or attributes indicate an article or boilerplate.

    Inside an article, a header is treated as its headline and a nested article as a comment.
    """
    attributes = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )
    parent = stack.elements[-1].landmark
    in_article = stack.holds("article")
    markers = {name} & _BOILERPLATE_ELEMENTS
    semantic_names = ""
    if attributes and name not in _NON_BOILERPLATE_ELEMENTS:
        semantic_names = _get_semantic_names(name, attributes, stack)
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(semantic_names))
        )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return _Landmark(parent, FURNITURE)
    if (name == "article" or markers - {"header"}) if in_article else markers:
        return _Landmark(
            parent,
            FURNITURE,
            markers <= _LAYOUT_MARKERS
            and markers.isdisjoint(semantic_names.lower().split()),
        )
    if (
        name in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    ):
        return None if in_article else _Landmark(parent, ARTICLE)
    return None


def _get_semantic_names(
    name: str, attributes: dict[str, str], stack: _ElementStack
) -> str:
    """Return the element's class, id and role values, without modifier classes.

    They are ignored in code and table headers, where they only set styles. Heading ids are ignored because they
    repeat the heading text.
    """
    if name in _TABLE_HEADERS or (
        name in INLINE and (stack.holds("pre") or stack.holds("code"))
    ):
        return ""
    in_heading = (stack.innermost_block() if name in INLINE else name) in _HEADINGS
    keys = ("class", "role") if in_heading else ("class", "id", "role")
    return _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in keys)
    )


def _demote_wrappers(landmarks: list[_Landmark]) -> None:
    """Clear the boilerplate label from layout wrappers, and roll up non-boilerplate word counts and headline flags.

    A landmark is a wrapper if it has a headline and most of the page's words. On a page with no article outside its
    boilerplate, a possible layout element also qualifies if it contains other landmarks and has more than four times
    the page's non-boilerplate word count.
    """
    _mark_boilerplate(landmarks)
    content_landmarks = [
        landmark for landmark in landmarks if landmark.zone != FURNITURE
    ]
    n_words, n_content_words = (
        sum(landmark.n_words for landmark in group)
        for group in (landmarks, content_landmarks)
    )
    has_article = any(
        landmark.claim == ARTICLE or landmark.has_headline
        for landmark in content_landmarks
    )
    wrapper_candidates = (
        set() if has_article else {landmark.parent for landmark in landmarks}
    )
    for landmark in reversed(landmarks[1:]):
        is_layout = (
            landmark.may_be_layout
            and landmark in wrapper_candidates
            and landmark.n_words > 4 * n_content_words
        )
        if landmark.claim == FURNITURE and (
            is_layout or (landmark.has_headline and 2 * landmark.n_words > n_words)
        ):
            landmark.claim = None
        if landmark.claim != FURNITURE:
            landmark.parent.n_words += landmark.n_words
            landmark.parent.has_headline |= landmark.has_headline


def _mark_boilerplate(landmarks: list[_Landmark]) -> None:
    for landmark in landmarks[1:]:
        landmark.zone = (
            FURNITURE if landmark.claim == FURNITURE else landmark.parent.zone
        )


def _resolve_zones(landmarks: list[_Landmark]) -> None:
    """Assign zones by checking markup hints against the content. ``landmarks`` are in document order, parents first.

    The article is the largest candidate outside the boilerplate, or a nested candidate that contains its headline or,
    if it has none, most of its words. Small candidates without a headline are treated as teasers and skipped.
    """
    page = landmarks[0]
    _demote_wrappers(landmarks)
    _mark_boilerplate(landmarks)
    candidates = [
        landmark
        for landmark in landmarks
        if (landmark.claim, landmark.zone) == (ARTICLE, UNMARKED)
        and (landmark.has_headline or 5 * landmark.n_words >= page.n_words)
    ]
    if not candidates:
        return
    article, page.zone = (
        max(candidates, key=lambda landmark: (landmark.has_headline, landmark.n_words)),
        BESIDE,
    )
    for candidate in candidates:
        has_most_words = (
            2 * candidate.n_words > article.n_words
            and candidate.has_headline == article.has_headline
        )
        if candidate.parent is article and (candidate.has_headline or has_most_words):
            article = candidate
    for landmark in landmarks[1:]:
        if landmark.zone != FURNITURE:
            landmark.zone = ARTICLE if landmark is article else landmark.parent.zone
