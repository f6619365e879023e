"""Extract the main text of web pages using line-block text density.

Stripping the markup turns each text block into a line, and container boundaries into blank lines. Text length summed
over a sliding window of lines rises sharply at the start of an article and drops to zero at its end.
"""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.llm.frames import add_computed_columns, to_valid_text

# HTML tag categories.
RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = set("div main article table center".split())
BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select template svg canvas object audio video".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    """address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr li menu nav ol p pre section summary td th tr ul""".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = set("p li dd dt td th tr a".split())
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb
    breadcrumbs pagination header masthead footer contentinfo sidebar complementary related share social newsletter
    subscribe cookie cookies consent notice alert popup modal dialog comment comments reply replies""".split()
)

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the page to avoid rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for line-block extraction, where density is the number of non-link characters in ``window`` lines.

    A text region is a candidate if its density reaches ``surge``, and it ends where density drops to zero. If no
    region reaches ``surge``, the peak density is used as the threshold. Candidates are kept if their text length is
    at least ``rival`` times that of the longest. If the page marks text as ``main`` or ``article``, only those regions
    are considered, and their link text counts towards density.
    """

    window: int = 3
    surge: int = 86
    rival: float = 0.5


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add ``text``, the main content of ``html`` with one block per line, and ``n_chars``, its length in code points.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce empty text. Malformed markup is parsed on a best-effort basis. Each page is processed independently,
    in linear time and without truncation, and regions tied on length are all kept. Other columns pass through, nulls
    included, unless an output column has the same name. Empty input returns no rows.
    """
    extracted = add_computed_columns(
        pages,
        to_valid_text("html"),
        "text string",
        lambda page: (extract_page_text(page, config),),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text from a single HTML page."""
    lines = _HtmlLineParser(config.window).lines_of(page)
    prefix_sums = [0, *itertools.accumulate(line.weight for line in lines)]
    density = [
        prefix_sums[min(i + config.window, len(lines))] - prefix_sums[i]
        for i in range(len(lines))
    ]

    regions = []
    for has_text, indices in itertools.groupby(
        range(len(lines)), lambda i: density[i] > 0
    ):
        if has_text:
            text_indices = [i for i in indices if lines[i].weight]
            regions.append(slice(text_indices[0], text_indices[-1] + 1))
    regions = [r for r in regions if lines[r.start].in_article] or regions

    threshold = min(config.surge, max((max(density[r]) for r in regions), default=0))
    candidates = [
        (prefix_sums[r.stop] - prefix_sums[r.start], r)
        for r in regions
        if max(density[r]) >= threshold
    ]
    max_length = max((length for length, _ in candidates), default=0)
    content_lines = (
        line
        for length, r in candidates
        if length >= config.rival * max_length
        for line in lines[r]
    )
    return "\n".join(line.text for line in content_lines if line.text)


@dataclass(frozen=True)
class _Line:
    text: str = ""
    weight: int = 0
    in_article: bool = False


@dataclass
class _Element:
    name: str
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    holds_blocks: bool = False


class _HtmlLineParser:
    """Parses a page into lines, skipping boilerplate and emitting ``window`` blank lines at article boundaries."""

    def __init__(self, window: int):
        self._window = window
        self._lines: list[_Line] = []
        self._open = [_Element("")]
        self._open_names: Counter[str] = Counter()
        self._text: list[str] = []
        self._unlinked = 0

    def lines_of(self, page: str) -> list[_Line]:
        position = 0
        while tag := _MARKUP_PATTERN.search(page, position):
            self._add_text(page[position : tag.start()])
            position, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in RAW_TEXT_TAGS:
                position = (
                    position
                    if tag[3].endswith("/")
                    else _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
                )
            elif name:
                self._start(name, tag[3])
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1].is_furniture:
            # An out-of-range decimal character reference decodes to U+FFFD, however many digits it has.
            text = (
                html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._text.append(text)
            if (
                not self._open[-1].in_link
                or self._open[-1].in_article
                or self._open_names["h1"]
            ):
                self._unlinked += len(text.strip())

    def _end_line(self, blank_lines: int = 0) -> None:
        if text := " ".join("".join(self._text).split()):
            self._lines.append(
                _Line(text, min(self._unlinked, len(text)), self._open[-1].in_article)
            )
        self._text, self._unlinked = [], 0
        if blank_lines:
            self._lines += [_Line()] * blank_lines

    def _start(self, name: str, raw_attrs: str) -> None:
        if name in BLOCK_TAGS and name != "br" and self._open[-1].name == "p":
            self._end("p")
        elif name in IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self._end(name)
        parent = self._open[-1]
        if name in BLOCK_TAGS:
            is_first_block = name != "br" and not parent.holds_blocks
            self._end_line(min(self._edge(parent, parent), is_first_block))
            parent.holds_blocks |= is_first_block
        if name in VOID_TAGS or (
            raw_attrs.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            return

        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_main = name == "main" or attrs.get("role") == "main"
        is_boilerplate = not is_main and (
            parent.is_furniture or _is_boilerplate(name, attrs, parent.in_article)
        )
        in_article = (
            parent.in_article or is_main or (name == "article" and not is_boilerplate)
        )
        in_link = (name == "a" and "href" in attrs) or (
            parent.in_link and name not in BLOCK_TAGS
        )
        element = _Element(name, is_boilerplate, in_article, in_link)
        if blank_lines := self._edge(element, parent):
            self._end_line(blank_lines)
        self._open.append(element)
        self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        open_count = self._open_names[name]
        while open_count and self._open_names[name] == open_count:
            if blank_lines := self._edge(self._open[-1], self._open[-2]):
                self._end_line(blank_lines)
            self._open_names[self._open.pop().name] -= 1

    def _edge(self, element: _Element, parent: _Element) -> int:
        """Return the number of blank lines to emit at an element boundary. Containers with nested blocks get more."""
        if element.in_article:
            return 0 if parent.in_article else self._window
        return (
            1 + element.holds_blocks
            if element.name in CONTAINER_TAGS and not element.is_furniture
            else 0
        )


def _is_boilerplate(name: str, attrs: dict[str, str], in_article: bool) -> bool:
    if name in ("html", "body"):
        return False
    if (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        return True
    indicators = {name} & BOILERPLATE_TAGS
    for token in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", token)}
        # Skip tokens like "has-sidebar" and "tag-social", which describe an element's content rather than its role.
        if not words & {"has", "with", "no", "tag", "category"}:
            indicators |= words & BOILERPLATE_KEYWORDS
    # Keep a header inside an article, since it contains the title.
    return bool(indicators - {"header"} if in_article else indicators)
