"""Score the containers of a single page to separate article content from site boilerplate."""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from lanewise.llm.html_tree import BLOCK_TAGS, Element, HtmlTree

CONTAINER_TAGS = frozenset("article body center div main section td".split())

# Tags, ARIA roles and words in class names and ids that mark an element as boilerplate or content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Class names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
MODIFIER_PREFIX_RE = re.compile("(?:has|with|without|no|tag|category)[-_]")
HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Fraction of a container's score propagated to its parent. A parent of two equal sections outscores each of them.
INHERITED_SHARE = 0.7
CONTENT_BONUS, FURNITURE_DISCOUNT = 1.5, 0.1
MENU_LINK_DENSITY = 0.8
# Extra weight for paragraphs next to a headline, so that a long thread of replies doesn't outscore them.
HEADLINE_BONUS = 2


def _attribute_tokens(element: Element, *attributes: str) -> list[str]:
    tokens = " ".join(
        element.attributes.get(attribute, "") for attribute in attributes
    ).split()
    return [token for token in tokens if not MODIFIER_PREFIX_RE.match(token)]


def _classify_element(element: Element) -> tuple[bool, bool]:
    """Return `(is_boilerplate, is_content)` based on the element's tag and attributes."""
    is_boilerplate = element.tag in BOILERPLATE_TAGS
    is_content = element.tag in CONTENT_WORDS
    if element.attributes.keys() - {"href"}:
        attribute_text = " ".join(
            _attribute_tokens(element, "class", "id", "role", "itemprop")
        )
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)
        }
        is_hidden = "hidden" in element.attributes or bool(
            HIDDEN_STYLE_RE.search(element.attributes.get("style", ""))
        )
        is_boilerplate |= is_hidden or not words.isdisjoint(BOILERPLATE_WORDS)
        is_content |= not words.isdisjoint(CONTENT_WORDS)
    return is_boilerplate, is_content and not is_boilerplate


def _path_segment(element: Element) -> str:
    """Build a path segment from the tag and classes (or else the id), stripping numbers that vary between pages."""
    names = {
        re.sub("[^a-z]+", "", name.lower())
        for name in _attribute_tokens(element, "class")
        or _attribute_tokens(element, "id")
    }
    return ".".join([element.tag, *sorted(names - {""})])


class PageLayout:
    """A page's element tree, annotated with each element's nearest enclosing boilerplate element."""

    def __init__(self, html: str):
        tree = HtmlTree(html)
        self._elements = tree.elements
        self._runs = tree.runs
        text_chars, link_chars = self._text_sizes()
        self._is_content = [False]
        self._furniture = [0]
        in_content = [False]
        for index, element in enumerate(self._elements[1:], 1):
            is_boilerplate, is_content = _classify_element(element)
            boilerplate_ancestor = self._furniture[element.parent]
            in_content.append(is_content or in_content[element.parent])
            if not in_content[index] and element.tag in ("ul", "ol", "div"):
                is_boilerplate |= link_chars[index] > MENU_LINK_DENSITY * (
                    link_chars[index] + text_chars[index]
                )
            if (
                element.tag == "h1"
                and in_content[boilerplate_ancestor]
                and self._elements[boilerplate_ancestor].tag == "header"
            ):
                boilerplate_ancestor = self._furniture[
                    self._elements[boilerplate_ancestor].parent
                ]
            self._is_content.append(is_content)
            self._furniture.append(index if is_boilerplate else boilerplate_ancestor)

    def _text_sizes(self) -> tuple[list[int], list[int]]:
        """Count the non-link and link characters in each element's subtree."""
        text_chars = [0] * len(self._elements)
        link_chars = [0] * len(self._elements)
        for run in self._runs:
            (link_chars if run.is_link else text_chars)[run.element] += len(
                run.text.strip()
            )
        for index in range(len(self._elements) - 1, 0, -1):
            text_chars[self._elements[index].parent] += text_chars[index]
            link_chars[self._elements[index].parent] += link_chars[index]
        return text_chars, link_chars

    def best_container(self) -> int | None:
        """Return the container with the most depth-weighted non-link text, or None if the page is all boilerplate."""
        scores = [0.0] * len(self._elements)
        best = None
        best_score = 0.0
        for run in self._runs:
            scores[run.element] += 0 if run.is_link else len(run.text.strip())
        direct_text_chars = scores.copy()
        has_headline = [False] * len(scores)
        for index, element in reversed(list(enumerate(self._elements))):
            score = scores[index]
            is_container = element.tag in CONTAINER_TAGS
            if self._furniture[index] != index:
                propagate_full_score = (
                    not is_container or self._elements[element.parent].tag == "article"
                )
                scores[element.parent] += score * (
                    1 if propagate_full_score else INHERITED_SHARE
                )
                if element.tag == "h1":
                    has_headline[element.parent] = True
                elif not is_container:
                    direct_text_chars[element.parent] += direct_text_chars[index]
            score += HEADLINE_BONUS * direct_text_chars[index] * has_headline[index]
            # Some sites wrap the whole page in a form, so elements marked as content stay eligible inside boilerplate.
            if self._is_content[index]:
                score *= FURNITURE_DISCOUNT if self._furniture[index] else CONTENT_BONUS
            elif self._furniture[index]:
                continue
            if is_container and score > best_score:
                best, best_score = index, score
        return best

    def path(self, index: int) -> str:
        """Return the normalized path from the body to an element, such as `body>div.page>article.post`."""
        segments = []
        while index:
            segments.append(_path_segment(self._elements[index]))
            index = self._elements[index].parent
        return ">".join(["body", *reversed(segments)])

    def at_path(self, path: str) -> list[int]:
        """Return the indices of the elements that match `path`."""
        matches = [0]
        for segment in path.split(">")[1:]:
            children = (child for parent in matches for child in self._children(parent))
            matches = [
                child
                for child in children
                if _path_segment(self._elements[child]) == segment
            ]
        return matches

    def _children(self, parent: int) -> Iterator[int]:
        child = parent + 1
        while child < self._elements[parent].end:
            yield child
            child = self._elements[child].end

    def boxes(self, container: int) -> dict[str, str]:
        """Return the raw text of child containers and child blocks with a class or id, keyed by path segment."""
        segment_by_element, texts = {}, defaultdict(list)
        for child in self._children(container):
            element = self._elements[child]
            if element.tag in CONTAINER_TAGS or (
                element.tag in BLOCK_TAGS
                and element.attributes.keys() & {"class", "id"}
            ):
                segment_by_element |= dict.fromkeys(
                    range(child, element.end), _path_segment(element)
                )
        for run in self._runs:
            if (
                run.element in segment_by_element
                and self._furniture[run.element] <= container
            ):
                texts[segment_by_element[run.element]].append(run.text)
        return {segment: "".join(parts) for segment, parts in texts.items()}

    def text(self, containers: Sequence[int], without: Sequence[int] = ()) -> str:
        """Return the containers' text, one block per line, excluding boilerplate and the elements in `without`."""
        included = {
            index
            for container in containers
            for index in range(container, self._elements[container].end)
            if self._furniture[index] <= container
        }
        included.difference_update(
            *(range(index, self._elements[index].end) for index in without)
        )
        blocks = itertools.groupby(
            (run for run in self._runs if run.element in included),
            lambda run: run.block,
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join("".join(run.text for run in runs).split())
                    for _, runs in blocks
                ),
            )
        )
