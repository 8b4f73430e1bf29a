"""A lenient HTML parser that produces a page's elements in document order and the text between their tags."""

import html
import re
from dataclasses import dataclass, field

# Tag names grouped by their role in HTML.
UNRENDERED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# For elements whose end tag may be omitted: tag -> (open tags that it implicitly closes, tags that limit the scope).
IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Structural tags that authors may omit.
IMPLIED_TAGS = frozenset({"html", "head", "body", "tbody"})

ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<skipped>{UNRENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=skipped)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHARREF_RE = re.compile("&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants are the elements that follow it, up to index `end` (exclusive)."""

    tag: str
    parent: int
    attributes: dict[str, str] = field(default_factory=dict)
    end: int = 0


@dataclass(slots=True)
class Run:
    """Text between two tags, with character references decoded. Runs with the same `block` form one paragraph."""

    text: str
    element: int
    block: int
    is_link: bool


class HtmlTree:
    """The `elements` and text `runs` of a page. Element 0 is the body. Parsing takes linear time for any input."""

    def __init__(self, page: str):
        self.elements = [Element("body", 0)]
        self.runs = []
        self._open, self._block = [0], 0
        self._open_by_tag: dict[str, list[int]] = {}
        position = 0
        for match in MARKUP_RE.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            self._block += tag in BLOCK_TAGS
            if tag and tag not in IMPLIED_TAGS:
                if match["closing"]:
                    self._close(self._innermost({tag}))
                else:
                    self._start(tag, match["attributes"])
        self._add_text(page[position:])
        for index in self._open:
            self.elements[index].end = len(self.elements)

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(OVERLONG_CHARREF_RE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self.runs.append(
                Run(
                    decoded,
                    self._open[-1],
                    self._block,
                    bool(self._open_by_tag.get("a")),
                )
            )

    def _innermost(self, tags: set[str]) -> int:
        """Return the index of the innermost open element whose tag is in `tags`, or 0 if there is none."""
        return max(
            (indices[-1] for tag in tags if (indices := self._open_by_tag.get(tag))),
            default=0,
        )

    def _close(self, index: int) -> None:
        while index and self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            self._open_by_tag[element.tag].pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in BLOCK_TAGS:
            self._close(self._innermost({"p"}))
        if tag in IMPLICIT_CLOSE_RULES:
            sibling, scope = map(self._innermost, IMPLICIT_CLOSE_RULES[tag])
            self._close(sibling if sibling > scope else 0)
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_RE.findall(raw_attrs)
        }
        self.elements.append(Element(tag, self._open[-1], attrs))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag.setdefault(tag, []).append(self._open[-1])
