"""Main text extraction from web pages using site style trees.

This follows Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003).
The pages of a host are merged into one tree. A node is important if its layout or content varies
across pages, as measured by entropy. Subtrees with low importance are treated as boilerplate.

A site is never collected in one place: its tree is a table of nodes built by aggregation, and each
page is joined only to its own nodes. If all trees are small enough to broadcast, pages are not
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from bandwatch.llm.batches import Batches, rebatch_by_size
from bandwatch.llm.frames import (
    skew_safe_join,
    carried,
    can_broadcast,
    materialize,
    unpack_carried_columns,
)
from bandwatch.llm.page_pruning import NodeStats, Page, signed_hash
from bandwatch.llm.words import text_or_empty

# Lower bound on the page count used to normalize entropy, as two or three pages may match by chance.
MIN_EVIDENCE = 4

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_OCCURRENCE_SCHEMA = (
    "page LONG, node LONG, style LONG, n_elements LONG, prose LONG, "
    "texts ARRAY<STRUCT<text: LONG, n_chars: LONG>>"
)
_OCCURRENCE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["page", "node", "style", "n_elements", "prose"], pa.int64())
    | {"texts": pa.list_(pa.struct({"text": pa.int64(), "n_chars": pa.int64()}))}
)


def extract_main_text(
    pages: DataFrame,
    *,
    least_importance: float = 0.4,
    carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the article text from ``pages`` (``url``, ``html``), removing boilerplate.

    A subtree is pruned if nothing in it reaches ``least_importance``, if its markup identifies it
    as a menu, ad, form, comment or similar, or if it is outside the subtree with the most important
    prose. Plain article paragraphs are kept even if they also appear on other pages.

    Returns one row per input row: the ``carry`` columns and ``text``, which has one line per block,
    with character references decoded and whitespace collapsed to single spaces.

    Null or empty HTML yields empty text. Malformed markup is parsed on a best-effort basis, with no
    depth limit. Pages with no host, or from a single-page host, are pruned by markup alone.
    Duplicate pages within a site count once and get the same text. Other columns are ignored, and
    empty input returns no rows.
    """
    html = text_or_empty("html").cast("binary")
    host = nullif(
        lower(regexp_extract(col("url").cast("string"), _HOST_PATTERN, 1)), lit("")
    )
    keyed_pages = pages.select(
        carried(carry),
        xxhash64(coalesce(host.cast("binary"), html)).alias("site"),
        xxhash64(host, html).alias("page"),
        html.alias("html"),
    )
    occurrences = materialize(
        keyed_pages.drop("carried")
        .mapInArrow(_extract_node_occurrences, _OCCURRENCE_SCHEMA)
        .distinct()
    )
    tree = materialize(build_style_tree(occurrences))
    shared_stats = None
    if can_broadcast(tree):
        shared_stats = _index_stats_by_node(tree.toArrow().to_pylist())
    else:
        matched_nodes = skew_safe_join(
            occurrences.select("page", "node"), tree, "node", "page"
        )
        stats_by_page = matched_nodes.groupBy("page").agg(
            collect_list(struct(*tree.columns)).alias("facts")
        )
        keyed_pages = skew_safe_join(
            keyed_pages, stats_by_page, "page", "carried", "left"
        )

    prune = partial(
        _prune, common_facts=shared_stats, least_importance=least_importance
    )
    schema = keyed_pages.select("carried").schema.add("text", StringType())
    return unpack_carried_columns(keyed_pages.drop("page").mapInArrow(prune, schema))


def build_style_tree(occurrences: DataFrame) -> DataFrame:
    """Compute :class:`NodeStats` for every ``node`` that appears on at least two pages.

    Presentation importance is the entropy of the node's styles (its sequences of child nodes).
    Content importance is one minus the mean entropy of its distinct text blocks across pages.
    """
    style_stats = occurrences.groupBy("node", "style").agg(
        count("*").alias("n_pages"),
        F.sum("n_elements").alias("n_elements"),
        F.sum("prose").alias("prose"),
    )
    layout_stats = style_stats.groupBy("node").agg(
        F.sum("n_pages").alias("n_pages"),
        count("style").alias("n_styles"),
        _weighted_mean(log("n_pages"), col("n_pages")).alias("style_sameness"),
        (F.sum("prose") / F.sum("n_elements")).alias("mean_prose"),
    )
    block_counts = (
        occurrences.select("node", inline("texts"))
        .groupBy("node", "text", "n_chars")
        .count()
    )
    content_stats = block_counts.groupBy("node").agg(
        _weighted_mean(log("count"), col("n_chars")).alias("content_sameness")
    )
    log_pages = log("n_pages")
    log_clamped_pages = log(greatest("n_pages", lit(MIN_EVIDENCE)))
    return (
        layout_stats.filter(col("n_pages") > 1)
        .join(content_stats, "node", "left")
        .select(
            "node",
            "n_styles",
            (1 - col("style_sameness") / log_pages).alias("presentation"),
            (1 - zeroifnull("content_sameness") / log_clamped_pages).alias("content"),
            "mean_prose",
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for html, site in zip(
        batch["html"].to_pylist(), batch["site"].to_pylist(), strict=True
    ):
        yield Page(html.decode("utf-8-sig", "replace"), site)


def _extract_node_occurrences(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        pages = zip(batch["page"].to_pylist(), _parse_pages(batch), strict=True)
        rows = [
            (key, *occurrence)
            for key, page in pages
            for occurrence in _iter_page_occurrences(page)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _OCCURRENCE_ARROW_TYPE))


def _iter_page_occurrences(page: Page) -> Iterator[tuple]:
    """Yield each node of a page with its style, element count, prose length and distinct blocks."""
    elements_by_node = defaultdict(list)
    texts_by_node = defaultdict(dict)
    for element in page.elements:
        elements_by_node[page.nodes[element]].append(element)
    for block in page.blocks:
        texts_by_node[page.nodes[block.element]][signed_hash(block.text)] = len(
            block.text
        )
    prose = page.prose_by_frame(page.blocks)
    for node, elements in elements_by_node.items():
        children = dict.fromkeys(
            page.nodes[c] for e in elements for c in page.children.get(e, ())
        )
        style = signed_hash(str(children)) if children else None
        yield node, style, len(elements), sum(prose.get(e, 0) for e in elements), list(
            texts_by_node[node].items()
        )


def _index_stats_by_node(rows: list[dict] | None) -> dict[int, NodeStats]:
    return {row.pop("node"): NodeStats(**row) for row in rows or ()}


def _prune(
    batches: Batches, common_facts: dict | None, least_importance: float
) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        texts = []
        for i, page in enumerate(_parse_pages(batch)):
            node_stats = (
                _index_stats_by_node(batch["facts"][i].as_py())
                if common_facts is None
                else common_facts
            )
            texts.append(page.main_text(node_stats, least_importance))
        yield pa.record_batch(
            {"carried": batch["carried"], "text": pa.array(texts, pa.string())}
        )
