"""Extract the main text of web pages using site style trees (Yi, Liu and Li 2003).

The pages of a host are merged into one tree, where each node is a path of container elements.
Boilerplate has the same layout and text on every page, so node importance is based on the entropy
of its layout (presentation) and text (content). Low-importance branches are pruned from each page.

The tree is a table with one row per node, built by partial aggregation, so a host's pages never
need to be collected in one task.
"""

from collections.abc import Iterator
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starcast.llm.corpus import temp_column_name, text_bytes, text_or_empty
from starcast.llm.page_outline import ARTICLE, FURNITURE, PLAIN, parse_outline
from starcast.llm.tasks import map_batches, make_text_udf
from starcast.llm.urls import extract_host
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, drop_materialized

# For a node with l styles, the content weight is this factor ** (l - 1); presentation has the rest.
_ATTENUATION_FACTOR = 0.9
_MIN_CONTENT_WEIGHT = 0.5
# Outside the article, in a node present on every page, a block that appears on this many pages
# counts as rotating boilerplate.
_REPEAT_DISCOUNT_PAGES = 4

_OUTLINE_SCHEMA = """
    layout long, story long,
    nodes array<struct<node: long, parent: int, role: int, style: long>>,
    features array<struct<node: long, feature: long, n_chars: long>>,
    blocks array<struct<holder: int, text: string>>
"""


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Replace ``html`` with ``text``, which holds the retained blocks in order, one per line.

    A branch is pruned if its importance is below ``threshold`` times that of the page's core node,
    the one with the most importance-weighted text. Entropy cannot detect reader comments, or
    boilerplate on hosts with too few pages. With ``trust_markup``, nodes that are marked up as
    boilerplate, or placed beside an ``article`` or ``main``, therefore get zero importance.

    Inside the core node or a marked article, other nodes are pruned only if their text also appears
    on most pages with that article node, so lists and tables of recurring values are retained
    regardless of host size. Outside the article, rotating text that appears on a few pages each,
    such as ads, also counts as boilerplate.

    Null or empty HTML yields an empty string. Each page with a null URL or no host is treated as
    its own site. Duplicate pages count once in the tree, but every copy gets its text.
    """
    outline_col = temp_column_name()
    parse_udf = make_text_udf(
        pages.sparkSession, partial(_parse_outlines, trust_markup), _OUTLINE_SCHEMA
    )
    parsed_df = pages.withColumn(
        outline_col, parse_udf(text_bytes("html"), extract_host(text_or_empty("url")))
    )
    parsed_df = materialize(parsed_df.drop("html"), "outlines", "zstd")
    outlines_df = parsed_df.select(f"{outline_col}.*")
    tree_df = materialize(_build_style_tree(outlines_df), "style_tree")
    keep_masks_df = materialize(
        _prune_layouts(outlines_df, tree_df, threshold), "kept_nodes"
    )
    drop_materialized(tree_df)

    layout_col = temp_column_name()
    mask_col = temp_column_name()
    keyed_df = parsed_df.withColumn(layout_col, F.col(outline_col)["layout"])
    outline = F.col(outline_col)
    joined_df = lookup_join(
        keyed_df,
        keep_masks_df.toDF(layout_col, mask_col),
        [layout_col],
        salt_by=["url", outline["story"]],
    )
    blocks = F.filter(outline["blocks"], lambda block: F.col(mask_col)[block["holder"]])
    return joined_df.withColumn("text", F.array_join(blocks["text"], "\n")).drop(
        outline_col, layout_col, mask_col
    )


def _parse_outlines(
    trust_markup: bool, pages: pa.Array, hosts: pa.Array
) -> list[tuple]:
    """Parse each page into an ``_OUTLINE_SCHEMA`` row. Node IDs are hashes of host and path."""
    results = []
    for html, host in zip(pages.to_pylist(), hosts.to_pylist()):
        nodes, blocks = parse_outline(html.decode(errors="replace"))
        node_ids = [_hash(host or html)]
        for node in nodes[1:]:
            node_ids.append(_hash(node.label, node_ids[node.parent]))
        roles = [node.role if trust_markup else PLAIN for node in nodes]
        node_rows = [
            (i, n.parent, r, _hash(",".join(n.style)))
            for i, n, r in zip(node_ids, nodes, roles)
        ]
        features = [
            (node_ids[node_idx], _hash(text), len(text)) for node_idx, text in blocks
        ]
        content_features = [
            f
            for f, (node_idx, _) in zip(features, blocks)
            if roles[node_idx] != FURNITURE
        ]
        layout_hash = _hash(repr(node_rows))
        results.append(
            (
                layout_hash,
                _hash(repr(content_features), layout_hash),
                node_rows,
                sorted(set(features)),
                blocks,
            )
        )
    return results


def _hash(content: str | bytes, seed: int = 0) -> int:
    return (
        xxh3_64_intdigest(
            content.encode() if isinstance(content, str) else content, seed
        )
        >> 1
    )


def _build_style_tree(outlines_df: DataFrame) -> DataFrame:
    """Aggregate page, style and character counts, and style and block entropies, for each node.

    A block that appears on ``n`` pages has entropy ``log n``. ``block_pages`` is the mean ``n``.
    ``turn_entropy`` caps ``n``, so it only distinguishes recurring blocks from unique ones.
    """
    deduped_df = outlines_df.groupBy("story").agg(
        F.min(F.struct("nodes", "features")).alias("page")
    )
    n = F.col("count")
    style_counts_df = (
        deduped_df.select(F.inline("page.nodes")).groupBy("node", "style").count()
    )
    presentation_df = style_counts_df.groupBy("node").agg(
        F.sum(n).alias("n_pages"),
        F.count("*").alias("n_styles"),
        (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("style_entropy"),
    )
    features_df = deduped_df.select(F.inline("page.features"))
    block_counts_df = features_df.groupBy("node", "feature", "n_chars").count()
    n_chars = n * F.col("n_chars")
    n_capped = F.least(n, F.lit(_REPEAT_DISCOUNT_PAGES))
    content_df = block_counts_df.groupBy("node").agg(
        F.sum(n_chars).alias("n_chars"),
        (F.sum(n_chars * n.cast("double")) / F.sum(n_chars)).alias("block_pages"),
        (F.sum(n_chars * F.log(n)) / F.sum(n_chars)).alias("block_entropy"),
        (F.sum(n_chars * F.log(n_capped)) / F.sum(n_chars)).alias("turn_entropy"),
    )
    return presentation_df.join(content_df, "node", "left").fillna(0)


def _prune_layouts(
    outlines_df: DataFrame, tree_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct ``layout`` with ``kept``, a mask of the nodes whose text is retained."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["layout"],
                [_kept(nodes.as_py(), threshold) for nodes in batch["nodes"]],
            ]

    layouts_df = outlines_df.select("layout", "nodes").distinct()
    nodes_df = layouts_df.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    node_struct = F.struct("pos", "parent", "role", *tree_df.drop("node").columns)
    nodes_by_layout = lookup_join(nodes_df, tree_df, ["node"]).groupBy("layout")
    layout_stats_df = nodes_by_layout.agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return map_batches(
        layout_stats_df, prune_batches, "layout long, kept array<boolean>"
    )


def _kept(nodes: list[dict], threshold: float) -> list[bool]:
    """Compute a page's keep mask by scoring its branches bottom-up, then pruning top-down."""
    importances = [
        _node_importance(node, _recurrence_score(node, nodes[max(node["parent"], 0)]))
        for node in nodes
    ]
    sizes = [
        (node["role"] != FURNITURE) * node["n_chars"] / node["n_pages"]
        for node in nodes
    ]
    core_idx = max(
        range(len(nodes)), key=lambda i: (sizes[i] * importances[i], sizes[i])
    )
    is_protected = [
        i == core_idx or node["role"] == ARTICLE for i, node in enumerate(nodes)
    ]
    for i, n_pages in _count_article_pages(nodes, core_idx).items():
        importances[i] = _node_importance(
            nodes[i], nodes[i]["block_entropy"] / log(n_pages + 1)
        )
        # Entropy alone would treat a block on a fixed share of pages as boilerplate on large hosts.
        is_protected[i] |= 0 < round(nodes[i]["block_pages"] / n_pages, 9) <= 0.5
    branch_scores = [size * importance for size, importance in zip(sizes, importances)]
    min_importance = threshold * importances[core_idx]
    keep_branch = is_protected.copy()
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i]["parent"]
        sizes[parent] += sizes[i]
        branch_scores[parent] += branch_scores[i]
        keep_branch[parent] |= keep_branch[i]
    for i, node in enumerate(nodes[1:], 1):
        keep_branch[i] |= (
            keep_branch[node["parent"]]
            and branch_scores[i] >= min_importance * sizes[i]
        )
    return [
        keep_branch[i]
        and node["role"] != FURNITURE
        and (is_protected[i] or importances[i] >= min_importance)
        for i, node in enumerate(nodes)
    ]


def _count_article_pages(nodes: list[dict], core_idx: int) -> dict[int, int]:
    """Map each node in the core or a marked article to the host's page count for that article.

    Boilerplate nodes are skipped. The root also contains the site template, so when it is the core
    node its descendants do not inherit its count.
    """
    pages = {}
    for i, node in enumerate(nodes):
        if node["role"] == FURNITURE:
            continue
        if node["parent"] > 0 and node["parent"] in pages:
            pages[i] = pages[node["parent"]]
        elif i == core_idx or node["role"] == ARTICLE:
            pages[i] = node["n_pages"]
    return pages


def _recurrence_score(node: dict, parent: dict) -> float:
    """Score how much a node's text recurs. Repeats count less in nodes found on few pages."""
    saturation_pages = min(
        _REPEAT_DISCOUNT_PAGES * parent["n_pages"] / node["n_pages"],
        parent["n_pages"] + 1,
    )
    return node["turn_entropy"] / log(saturation_pages)


def _node_importance(node: dict, recurrence: float) -> float:
    """Score a node's own text from 0 to 1. ``recurrence`` across pages is 1 for boilerplate."""
    if node["role"] == FURNITURE:
        return 0.0
    content_score = max(1 - recurrence, 0)
    presentation_score = node["style_entropy"] / log(max(node["n_pages"], 2))
    content_weight = max(
        _ATTENUATION_FACTOR ** (node["n_styles"] - 1), _MIN_CONTENT_WEIGHT
    )
    return round(
        content_weight * content_score + (1 - content_weight) * presentation_score, 9
    )
