"""Parses an HTML page into containers and scores each by the amount of prose it contains."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable

# Matches comments, elements with non-text content, tags and declarations, without backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")

# Tags grouped by their role in the layout.
_IGNORED_TAGS = {"html", "head", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = set("b code em font i small span strong u".split())
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_CONTAINER_TAGS = {"div", "ol", "section", "table", "td", "ul"}
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav p pre summary th tr""".split()
).union(_HEADING_TAGS, _LIST_CONTAINER_TAGS)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Per container tag: its score multiplier and the fraction of its prose propagated to its parent.
_CONTAINER_WEIGHTS = {
    "article": (2.0, 0.6),
    "main": (1.5, 0.6),
    "section": (1.0, 0.8),
    "div": (1.0, 0.6),
    "td": (1.0, 0.6),
    "body": (0.9, 0.0),
}
_TITLE_FACTOR, _CONTENT_NAME_FACTOR = 2.25, 1.25

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Modifier classes describe a state or topic, so they vary between pages with the same template.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|is|no|with|tag|category|author)[-_]")


class Element:
    """An HTML element with aggregate statistics for its text, ``_pieces[first:stop]`` of a page."""

    n_chars = n_link_chars = n_links = n_plain_children = 0
    prose = 0.0
    stop = None
    is_dropped = is_muted = has_title = False

    def __init__(self, tag: str, attributes: str, parent: "Element | None", first: int):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.step, self.names, self.is_hidden = _describe_element(tag, attributes)
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.holds_main = tag == "main"
        self.holds_title = tag == "h1"
        if self.step in ("div", "td"):
            # Containers without an id or class can only be distinguished by position.
            parent.n_plain_children += 1
            self.step += f"[{parent.n_plain_children}]"

    @property
    def path(self) -> str:
        """The DOM path from the body to this element."""
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.parent
        return " ".join(reversed(steps))

    @property
    def score(self) -> float:
        score = (
            self.prose
            * _CONTAINER_WEIGHTS[self.tag][0]
            * (_TITLE_FACTOR if self.has_title else 1)
        )
        return score * (_CONTENT_NAME_FACTOR if self.names & _CONTENT_NAMES else 1)


class PageOutline:
    """A page's containers, excluding boilerplate. Accepts any string, including malformed HTML."""

    def __init__(self, page: str):
        self._elements = [Element("body", "", None, 0)]
        self._pieces: list[tuple[Element, str]] = []
        self._read(page)
        self._drop_clutter()
        self._weigh()
        self._kept = [element for element in self._elements if not element.is_dropped]

    def best(self) -> Element | None:
        """Returns the top-scoring container (the first on ties), or None if there is no prose."""
        containers = (
            el for el in self._kept if el.tag in _CONTAINER_WEIGHTS and el.prose > 0
        )
        return max(containers, key=lambda element: element.score, default=None)

    def at(self, path: str) -> list[Element]:
        """Returns the elements matching ``path``, in page order."""
        steps = path.split(" ")
        depths = {None: 0}
        for element in self._kept:
            depth = depths.get(element.parent, len(steps))
            if depth < len(steps) and element.step == steps[depth]:
                depths[element] = depth + 1
        return [element for element, depth in depths.items() if depth == len(steps)]

    def text(self, containers: Iterable[Element]) -> str:
        """Returns non-boilerplate text, collapsing whitespace and block boundaries to one space."""
        texts = []
        for container in containers:
            fragments = self._pieces[container.first : container.stop]
            texts += [
                text for el, text in fragments if not (el.is_dropped or el.is_muted)
            ] + [" "]
        return " ".join("".join(texts).split())

    def _read(self, page: str) -> None:
        body = current = self._elements[0]
        open_elements = defaultdict(list)

        def close_element(element: Element) -> None:
            nonlocal current
            while current is not element.parent:
                open_elements[current.tag].pop().stop = len(self._pieces)
                current = current.parent

        parts = [None] * 4 + _MARKUP_PATTERN.split(page)
        for is_end_tag, tag, attributes, text in zip(
            *(parts[field::5] for field in range(1, 5))
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in _BLOCK_TAGS:
                    self._pieces.append((body, " "))
                if is_end_tag:
                    match = open_elements[tag][-1] if open_elements[tag] else None
                    if match and (
                        tag not in _FORMATTING_TAGS or match.block is current.block
                    ):
                        close_element(match)
                else:
                    while tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
                        close_element(current.block)
                    if tag not in _VOID_TAGS and (
                        tag in _BLOCK_TAGS or not attributes.endswith("/")
                    ):
                        current = Element(tag, attributes, current, len(self._pieces))
                        open_elements[tag].append(current)
                        self._elements.append(current)
            if text:
                if "&" in text:
                    text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                self._pieces.append((current, text))
                current.n_chars += len(text.strip())

    def _drop_clutter(self) -> None:
        body, *descendants = self._elements
        for element in self._elements:
            element.prose = element.n_chars
        for element in reversed(descendants):
            if element.tag == "a":
                element.n_link_chars, element.n_links = element.n_chars, 1
            parent = element.parent
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
        for element in descendants:
            parent = element.parent
            tag = element.tag
            names = element.names
            # Keep only the headings from an article's own header.
            is_header = (
                tag == "header" or "header" in names
            ) and tag not in _HEADING_TAGS
            is_article_header = is_header and (
                parent.in_article or bool(names & _CONTENT_NAMES - {"main"})
            )
            element.is_muted = is_article_header or (
                parent.is_muted and tag not in _HEADING_TAGS
            )
            is_link_dense = (
                element.n_links > 2 and element.n_link_chars > 0.8 * element.n_chars
            )
            is_menu = (
                is_link_dense
                and tag in _LIST_CONTAINER_TAGS
                and not element.holds_title
            )
            is_boilerplate = (
                is_header
                or is_menu
                or tag in _BOILERPLATE_TAGS
                or names & _BOILERPLATE_NAMES
            )
            # Keep elements that wrap the article, even if they look like boilerplate.
            wraps_article = element.holds_title and 2 * element.n_chars > body.n_chars
            keep = (
                not is_boilerplate
                or is_article_header
                or element.holds_main
                or wraps_article
            )
            element.is_dropped = parent.is_dropped or element.is_hidden or not keep

    def _weigh(self) -> None:
        for element in reversed(self._elements[1:]):
            if not element.is_dropped:
                _, weight = _CONTAINER_WEIGHTS.get(
                    element.tag, (0, 0.1 if element.tag == "a" else 1)
                )
                element.parent.prose += weight * element.prose
                element.parent.has_title |= element.has_title or element.tag == "h1"


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Returns an element's path step, its id, class and role keywords, and whether it is hidden.

    A step is the tag with its id and sorted classes, with every number in them normalised to 0.
    """
    if not attributes:
        return tag, set(), False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if attrs.keys().isdisjoint(("class", "id", "role", "hidden", "style")):
        return tag, set(), False
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    # Ignore heading and paragraph ids: they are anchors derived from the text, not role labels.
    ids = (
        attrs.get("id", "").split()
        if tag in _CONTAINER_WEIGHTS or tag in _LIST_CONTAINER_TAGS
        else []
    )
    selectors = [f"#{name}" for name in ids] + [f".{name}" for name in classes]
    step = tag + "".join(
        sorted({re.sub(r"\d+", "0", selector) for selector in selectors})
    )
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", " ".join([*ids, *classes, attrs.get("role", "")])
    )
    style = attrs.get("style", "").replace(" ", "").lower()
    return (
        step,
        set(map(str.lower, words)),
        "hidden" in attrs or "display:none" in style,
    )
