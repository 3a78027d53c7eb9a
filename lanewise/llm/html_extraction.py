"""Main text extraction from web pages, using the content slots of each host's template.

The container whose slots hold the most prose across the host is selected as the article, so a page
with a short article and a long sidebar is still extracted correctly. Nested containers that are
mostly template text and links are removed as boilerplate, as are elements marked up as menus, ads
and so on. If no template applies, as on a single-page host, the page's own text is scored instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from lanewise.functions.relational import broadcast_if_small, lookup
from lanewise.llm.arrays import Batches, iter_text_chunks
from lanewise.llm.html_outline import CONTAINERS, HEADINGS, Element, Outline, outline
from lanewise.llm.html_templates import infer_templates
from lanewise.sources.scratch import cut_lineage

# Score multiplier for prose inside an <article> or <main> element.
DECLARED_MAIN_WEIGHT = 10
# A template element is boilerplate if less than this fraction of its text is non-link slot text.
MIN_PROSE_SHARE = 0.1

_TOKEN_BYTES = 48
_CHUNK_BYTES = 4 << 20


def extract_main_text(pages: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. ``min_support`` is the fraction of a host's pages a template part must be on.

    Null, empty or textless HTML gives an empty string. Pages without a host in their ``url`` are
    treated as one host. Every row is returned, including duplicates. Other columns are ignored.
    """
    host = lower(regexp_extract("url", "://([^/?#]*)", 1))
    keyed_df = pages.select(
        "page_id",
        "url",
        col("html").alias("text"),
        xxhash64(coalesce(host, lit(""))).alias("host"),
        xxhash64("page_id", "url").alias("page"),
    )
    templates = cut_lineage(
        infer_templates(keyed_df.select("host", "page", "text"), min_support)
    )
    lookup_df = broadcast_if_small(
        templates, F.size(flatten("template")) * _TOKEN_BYTES
    )
    schema = keyed_df.select("page_id", "url", "text").schema
    return lookup(keyed_df.drop("page"), lookup_df, "host", "left").mapInArrow(
        _extract_batches, schema
    )


def extract_page_text(html: str | None, template: list[list[dict]] = ()) -> str:
    """Extract the main text of one page, using its host's template if available."""
    page = outline(html)
    boilerplate = _find_markup_boilerplate(page)
    slots = _match_template_tokens(page, template)
    container = _find_main_container(page, boilerplate, slots)
    if container is None:
        # If a host's pages are identical, all text is template text, so retry without the template.
        container = _find_main_container(page, boilerplate, {})
        slots = {}
    return _extract_article(page, container, boilerplate, slots) if container else ""


def _extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        hosts = chunk["host"].to_pylist()
        arrow_templates = dict(zip(hosts, chunk["template"]))
        templates = {
            host: template.as_py() or [] for host, template in arrow_templates.items()
        }
        texts = [
            extract_page_text(html.as_py(), templates[host])
            for html, host in zip(chunk["text"], hosts)
        ]
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _match_template_tokens(
    page: Outline, template: list[list[dict]]
) -> dict[int, dict]:
    """Return template entries by token, for classes that the page contains in full and in order."""
    token_positions = {
        token: position
        for position, token in enumerate(dict.fromkeys(n.token for n in page.nodes))
    }
    matches = {}
    for token_class in template:
        positions = [token_positions.get(member["token"], -1) for member in token_class]
        if positions[0] >= 0 and positions == sorted(positions):
            matches |= {member["token"]: member for member in token_class}
    return matches


def _find_markup_boilerplate(page: Outline) -> set[Element]:
    """Return the elements marked up as boilerplate, along with their descendants.

    Wrappers are often named after something they contain, as in ``has-sidebar``. An element is
    therefore exempt if it contains ``<main>``, or an ``<h1>``, paragraphs and most of the prose.
    """
    prose_chars = Counter()
    ancestors_by_tag = {"main": set(), "h1": set(), "p": set()}
    for block in page.blocks:
        prose_chars[block.parent] += block.prose
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        for tag, ancestors in ancestors_by_tag.items():
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    wrappers = ancestors_by_tag["main"] | {
        el
        for el in ancestors_by_tag["h1"] & ancestors_by_tag["p"]
        if 2 * prose_chars[el] > prose_chars[page.root]
    }
    return _with_descendants(
        page, {el for el in page.elements if el.is_furniture and el not in wrappers}
    )


def _extract_article(
    page: Outline, container: Element, boilerplate: set[Element], slots: dict[int, dict]
) -> str:
    """Extract the article at ``container`` and matching siblings, prepending any outside title."""
    ancestors = list(_iter_self_and_ancestors(container))
    article = next(
        (element for element in ancestors if element.tag == "article"), container
    )
    matching_siblings = {
        el
        for el in page.elements
        if (el.parent, el.token) == (article.parent, article.token)
    }
    content = _with_descendants(page, {article} | matching_siblings) - boilerplate
    content -= _with_descendants(
        page, _find_template_boilerplate(page, slots).difference(ancestors)
    )

    blocks = [block for block in page.blocks if block.parent in content]
    if (
        blocks
        and article.tag != "article"
        and all(block.parent.tag != "h1" for block in blocks)
    ):
        preceding_blocks = page.blocks[: page.blocks.index(blocks[0])]
        titles = [
            block
            for block in preceding_blocks
            if block.parent.tag == "h1" and block.prose
        ]
        blocks[:0] = [
            title
            for title in titles
            if title.token not in slots and title.parent not in boilerplate
        ][-1:]
    return "\n\n".join(block.text for block in blocks)


def _find_main_container(
    page: Outline, boilerplate: set[Element], slots: dict[int, dict]
) -> Element | None:
    """Find the container with the most direct prose, by host average in slots, else page count."""
    declared_main = _with_descendants(
        page, {el for el in page.elements if el.tag in ("article", "main")}
    )
    containers = {page.root: page.root}
    prose_chars = Counter()
    for element in page.elements:
        containers[element] = (
            element if element.tag in CONTAINERS else containers[element.parent]
        )
    # A non-template element is covered by its enclosing slot, unless it is itself a container.
    covered = set()
    for element in page.elements:
        if element.token in slots or (
            element.parent in covered and containers[element] is not element
        ):
            covered.add(element)
        if element.token in slots and element not in boilerplate:
            prose_chars[containers[element]] += slots[element.token]["prose"]
    for block in page.blocks:
        if (
            block.parent not in covered
            and block.parent not in boilerplate
            and block.token not in slots
        ):
            prose_chars[containers[block.parent]] += (
                block.prose or block.parent in declared_main
            )
    scores = {
        container: size * (DECLARED_MAIN_WEIGHT if container in declared_main else 1)
        for container, size in (+prose_chars).items()
    }
    return max(scores, key=scores.get, default=None)


def _find_template_boilerplate(page: Outline, slots: dict[int, dict]) -> set[Element]:
    """Return divs and named elements that are mostly template text and links across the host."""
    prose_chars, total_chars = Counter(), Counter()
    for element in reversed(page.elements):
        if element.token in slots:
            prose_chars[element] += slots[element.token]["prose"]
            total_chars[element] += slots[element.token]["length"]
        if element in total_chars:
            prose_chars[element.parent] += prose_chars[element]
            total_chars[element.parent] += total_chars[element]
    return {
        element
        for element in total_chars
        if element.token in slots
        and (element.is_named or element.tag == "div")
        and element.tag not in HEADINGS
        and prose_chars[element] < MIN_PROSE_SHARE * total_chars[element]
    }


def _with_descendants(page: Outline, elements: set[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    result = set(elements)
    if result:
        for element in page.elements:
            if element.parent in result:
                result.add(element)
    return result


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
