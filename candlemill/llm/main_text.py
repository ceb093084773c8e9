"""Article extraction from a single page, using slot statistics from its host's wrapper."""

from collections.abc import Iterator
from dataclasses import dataclass

from candlemill.llm.page_tokens import FURNITURE, HEADER, HEADINGS, parse_page
from candlemill.llm.wrappers import TEXT, Pattern, Slot, align

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())
_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_SHARE = 0.5
_MIN_ARTICLE_SHARE = 0.2
_MIN_DOMINANT_CHILD_SHARE = 0.6


@dataclass(slots=True)
class _Region:
    """A subtree with boilerplate removed, weighted by its mean non-link text length per page."""

    tag: str
    weight: float
    has_headline: bool
    children: list["_Region"]
    blocks: list[int]

    def walk(self) -> Iterator["_Region"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def is_marked_as_main(self) -> bool:
        return self.tag == "main" or (self.tag == "article" and self.has_headline)


def main_text(markup: str, wrapper: Pattern | None) -> str:
    """Return the text blocks of the page's article, joined with newlines.

    Removes slots with identical text across pages (template text), slots with high link density
    (menus), and elements that the markup identifies as boilerplate. The article is the smallest
    region containing the headline and most of the remaining text. Subtrees that do not match the
    wrapper are scored on their own text.
    """
    page, blocks = parse_page(markup)
    content = _extract_content(page, wrapper, parent="", in_article=False)
    if content is None:
        return ""
    block_indices = sorted(
        index
        for region in _find_article_region(content).walk()
        for index in region.blocks
    )
    return "\n".join(blocks[index] for index in block_indices)


def _is_boilerplate(slot: Slot, parent: str, in_article: bool) -> bool:
    if in_article and parent in _PROSE_TAGS:
        return False
    is_template_text = (
        slot.text is not None
        and slot.page is None
        and slot.pages >= _MIN_TEMPLATE_PAGES
    )
    return is_template_text or slot.link_chars > _MAX_LINK_SHARE * slot.chars


def _extract_content(
    node: Pattern, wrapper_node: Pattern | None, parent: str, in_article: bool
) -> _Region | None:
    """Align a page subtree with ``wrapper_node`` and remove its boilerplate."""
    if node.slot:
        slot = wrapper_node.slot if wrapper_node else node.slot
        if _is_boilerplate(slot, parent, in_article):
            return None
        weight = (slot.chars - slot.link_chars) / slot.pages
        return _Region(TEXT, weight, False, [], node.slot.blocks)

    tag = node.token.partition(" ")[0]
    node_in_article = in_article or tag in ("article", "main")
    children = [
        region
        for wrapper_child, child in align(
            wrapper_node.children if wrapper_node else [], node.children
        )
        if child
        and (
            region := _extract_content(
                child, wrapper_child, node.token, node_in_article
            )
        )
    ]
    if not children:
        return None
    has_headline = tag == "h1" or any(child.has_headline for child in children)
    region = _Region(
        tag, sum(child.weight for child in children), has_headline, children, []
    )
    marked_as_boilerplate = node.token.endswith(FURNITURE) or (
        node.token.endswith(HEADER) and not node_in_article
    )
    # Some sites wrap the whole page in a form, or name the layout container after its sidebar.
    if marked_as_boilerplate and not any(
        subregion.is_marked_as_main() for subregion in region.walk()
    ):
        return None
    return region


def _find_article_region(content: _Region) -> _Region:
    articles = [
        region
        for region in content.walk()
        if region.tag == "article"
        and (
            region.has_headline or region.weight >= _MIN_ARTICLE_SHARE * content.weight
        )
    ]
    if articles:
        return max(articles, key=lambda region: (region.has_headline, region.weight))
    region = next(
        (region for region in content.walk() if region.tag == "main"), content
    )
    while True:
        dominant_child = max(region.children, key=lambda child: child.weight)
        if (
            dominant_child.tag not in _CONTAINER_TAGS
            or dominant_child.weight < _MIN_DOMINANT_CHILD_SHARE * region.weight
            or dominant_child.has_headline != region.has_headline
        ):
            return region
        region = dominant_child
