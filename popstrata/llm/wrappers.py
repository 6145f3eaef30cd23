"""Extract the main text of web pages using per-host wrapper induction.

1. Merge a sample of the host's pages into one pattern by tree matching. Each pattern node is a slot.
2. Parse every page once and match it against the pattern to assign each text block to a slot.
3. Classify the slots using counts over all pages. Text that is constant in its slot is template
   text. Content comes from the deepest subtree of the pattern that holds most of a page's varying
   text on average, and from any other container with the headline or varying prose.

Ads and comments also vary between pages, so elements marked up as boilerplate are always excluded,
and an article declared in the markup is used as the content. No step collects all of a host's pages
in one task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from popstrata.llm.batches import extend_schema, split_batches
from popstrata.llm.dom import Node, parse
from popstrata.llm.rows import text_or_empty
from popstrata.llm.tree_matching import TreeMatcher, LabelledTree
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import measure, spill

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)"
# Elements that can repeat any number of times. Consecutive ones with the same shape share a slot.
_REPEATING_TAGS = frozenset(
    "article blockquote dd dt figure h2 h3 h4 h5 h6 li p pre tr".split()
)
# Elements used for page layout rather than article content.
_CONTAINER_TAGS = frozenset("center div form section table tbody td tr".split())
# Pattern size limits. Text in a subtree missing from the pattern uses its nearest ancestor's slot.
_MOST_SLOTS, _MOST_SIBLINGS = 1000, 64
# Minimum (share, count) of a host's distinct pages that must contain a text for it to be template
# text. The threshold is higher inside declared articles, since articles also quote each other.
_TEMPLATE_BAR = (0.5, 2)
_TEMPLATE_BAR_IN_ARTICLE = (0.9, 5)
# Mean share of a page's varying text required in the content area. Above 0.5 so the area is unique.
_CONTENT_SHARE = 0.7
# Text is prose rather than a label (e.g. a page number) if it is this long or ends like a sentence.
_MIN_PROSE_CHARS = 70
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'\p{Pi}\p{Pf}\p{Pe}]*$"""
# Declared articles with a higher share of constant text are near-duplicates, not a template.
_MAX_ARTICLE_TEMPLATE_SHARE = 0.5
# Minimum link density at which a block outside a declared article is classified as a menu.
_MENU_LINK_DENSITY = 0.7
_HTML_BYTES_PER_BATCH = 4 << 20
_BLOCKS_SCHEMA = (
    "array<struct<slot string, text string, is_headline boolean, is_declared boolean>>"
)
_BLOCK_TYPE = pa.struct(
    {
        "slot": pa.string(),
        "text": pa.string(),
        "is_headline": pa.bool_(),
        "is_declared": pa.bool_(),
    }
)


def extract_main_text(pages: DataFrame, seed_pages: int = 12) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (its content blocks joined by spaces).

    The pattern is learned from ``seed_pages`` pages per host. Template text is detected from all of
    the host's pages after deduplication. A page with no host, or the only page on its host, is
    classified by markup alone. Null or empty HTML produces empty text.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    html_df = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    patterns = _learn_host_patterns(
        html_df.filter(F.col("host").isNotNull()), seed_pages
    )
    blocks_df = spill(_with_blocks(lookup_join(html_df, patterns, ["host"])))

    def is_in_area(block: Column) -> Column:
        return block["is_declared"] | block["slot"].startswith(
            F.coalesce("area", F.lit(""))
        )

    def indicates_content(block: Column) -> Column:
        return (
            block["is_headline"]
            | _is_prose(block)
            | F.array_contains("prose", block["slot"])
        )

    def filter_content_blocks(containers: Column) -> Column:
        def is_content(block: Column) -> Column:
            def contains_block(container: Column) -> Column:
                # Prose at the page root does not imply that its sibling containers hold content.
                is_descendant = (container != "/") & block["slot"].startswith(container)
                return is_descendant | (_innermost_container(block) == container)

            return is_in_area(block) | F.exists(containers, contains_block)

        return F.filter("blocks", is_content)

    containers = F.array_distinct(
        F.transform(F.filter("blocks", indicates_content), _innermost_container)
    )
    # Bind the containers to a lambda argument so they are evaluated once per page, not per block.
    selected_blocks = F.transform(F.array(containers), filter_content_blocks)[0]
    # A page with a different layout lacks the content area, so keep all of its varying blocks.
    content = F.when(F.exists("blocks", is_in_area), selected_blocks).otherwise(
        F.col("blocks")
    )
    return (
        lookup_join(
            blocks_df,
            _induce_wrappers(blocks_df.filter(F.col("host").isNotNull())),
            ["host"],
        )
        .withColumn(
            "blocks", F.filter("blocks", lambda block: _is_varying(_block_hash(block)))
        )
        .select("page_id", "url", F.array_join(content["text"], " ").alias("text"))
    )


def _learn_host_patterns(pages: DataFrame, seed_pages: int) -> DataFrame:
    """Learn a JSON ``pattern`` for each ``host`` from its pages with the lowest hashes."""

    def induce_pattern(seeds: pa.Table) -> pa.Table:
        trees = [parse(html) for html in sorted(set(seeds["html"].to_pylist()))]
        page_counts = Counter(
            mark for tree in trees for mark in set(_iter_text_marks(tree))
        )
        recurring = {
            mark
            for mark, count in page_counts.items()
            if count > max(1, len(trees) / 3)
        }
        shapes = (_prune_tree(_PageOutline.of(tree, recurring).shape) for tree in trees)
        matcher = TreeMatcher()
        pattern = reduce(
            lambda merged, shape: _prune_tree(matcher.merge(merged, shape)), shapes
        )
        return pa.table({"host": seeds["host"][:1], "pattern": [json.dumps(pattern)]})

    hash_window = Window.partitionBy("host").orderBy("hash")
    return (
        pages.select("host", "html", F.xxhash64("page_id", "html").alias("hash"))
        .withColumn("place", F.row_number().over(hash_window))
        .filter(F.col("place") <= seed_pages)
        .groupBy("host")
        .applyInArrow(induce_pattern, "host string, pattern string")
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Replace ``html`` and ``pattern`` with ``blocks``, the page's candidate content blocks."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            matcher, encoded = (
                TreeMatcher(),
                batch["pattern"].fill_null("").dictionary_encode(),
            )
            site_matchers = [
                _SiteMatcher(pattern, matcher)
                for pattern in encoded.dictionary.to_pylist()
            ]
            pairs = zip(
                encoded.indices.to_pylist(), batch["html"].to_pylist(), strict=True
            )
            blocks = pa.array(
                [site_matchers[i].blocks(html) for i, html in pairs],
                pa.list_(_BLOCK_TYPE),
            )
            yield batch.drop_columns(["html", "pattern"]).append_column(
                "blocks", blocks
            )

    schema = extend_schema(
        pages.drop("html", "pattern").schema, f"blocks {_BLOCKS_SCHEMA}"
    )
    return pages.mapInArrow(extract_blocks, schema)


def _induce_wrappers(blocks_df: DataFrame) -> DataFrame:
    """Return the ``template`` block hashes, content ``area`` and ``prose`` slots per ``host``."""

    def extract_features(block: Column) -> Column:
        block_hash = _block_hash(block).alias("identity")
        chars = F.length(block["text"]).alias("chars")
        location_cols = (block[name].alias(name) for name in ("slot", "is_declared"))
        return F.struct(
            block_hash, chars, _is_prose(block).alias("is_prose"), *location_cols
        )

    distinct_pages = spill(
        blocks_df.filter(F.size("blocks") > 0)
        .select(
            "host",
            F.array_distinct(F.transform("blocks", extract_features)).alias("blocks"),
        )
        .distinct()
    )
    block_stats = (
        distinct_pages.select("host", F.inline("blocks"))
        .groupBy("host", "slot", "is_declared", "identity")
        .agg(F.count("*").alias("holders"), F.sum("chars").alias("chars"))
    )

    def meets_threshold(min_share: float, min_pages: int) -> Column:
        return F.col("holders") >= F.greatest(
            min_share * F.col("count"), F.lit(min_pages)
        )

    is_constant_in_article = F.when(
        F.col("is_declared"), meets_threshold(*_TEMPLATE_BAR_IN_ARTICLE)
    )
    is_constant = is_constant_in_article.otherwise(meets_threshold(*_TEMPLATE_BAR))
    slot_stats = (
        lookup_join(block_stats, distinct_pages.groupBy("host").count(), ["host"])
        .groupBy("host", "slot", "is_declared")
        .agg(
            F.collect_list(F.when(is_constant, F.col("identity"))).alias("constants"),
            F.sum(F.when(is_constant, 0).otherwise(F.col("chars"))).alias("varying"),
            F.sum("chars").alias("chars"),
        )
    )

    host_window = Window.partitionBy("host")

    def sum_in_articles(column: str) -> Column:
        return F.sum(F.when(F.col("is_declared"), F.col(column))).over(host_window)

    articles_vary = sum_in_articles("varying") >= (
        1 - _MAX_ARTICLE_TEMPLATE_SHARE
    ) * sum_in_articles("chars")
    is_template = ~F.col("is_declared") | articles_vary
    templates = measure(
        slot_stats.withColumn("constants", F.when(is_template, F.col("constants")))
        .groupBy("host")
        .agg(F.flatten(F.collect_list("constants")).alias("template"))
    )
    varying = F.filter("blocks", lambda block: _is_varying(block["identity"]))
    pages = lookup_join(distinct_pages, templates, ["host"]).select(
        "host", varying.alias("blocks")
    )
    return templates.frame.join(_find_content_regions(pages), "host", "left")


def _find_content_regions(pages: DataFrame) -> DataFrame:
    """Return, per ``host``, the content ``area`` and the slots with at least 50% ``prose`` blocks.

    ``pages`` holds only the varying ``blocks``. Pages are weighted equally when choosing the area,
    regardless of length.
    """
    page_chars = F.aggregate(
        "blocks.chars", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    # Use decimals so that the sum does not depend on row order.
    share = (F.col("chars") / F.col("page_chars")).cast("decimal(10, 9)")
    slot_stats = (
        pages.withColumn("page_chars", page_chars)
        .select("host", "page_chars", F.inline("blocks"))
        .groupBy("host", "slot")
        .agg(
            F.sum(share).alias("share"),
            (2 * F.count_if("is_prose") >= F.count("*")).alias("is_prose"),
        )
    )
    depths = F.sequence(F.lit(1), F.regexp_count("slot", F.lit("/")))
    prose_slot = F.when(F.col("is_prose") & (F.col("depth") == 1), F.col("slot"))
    return (
        slot_stats.withColumn("pages", F.sum("share").over(Window.partitionBy("host")))
        .withColumn("depth", F.explode(depths))
        .groupBy(
            "host", F.expr("substring_index(slot, '/', depth) || '/'").alias("area")
        )
        .agg(
            (F.sum("share") > _CONTENT_SHARE * F.max("pages")).alias("holds_most"),
            F.collect_list(prose_slot).alias("prose"),
        )
        .groupBy("host")
        .agg(
            F.max(F.when(F.col("holds_most"), F.col("area"))).alias("area"),
            F.flatten(F.collect_list("prose")).alias("prose"),
        )
    )


def _is_varying(block_hash: Column) -> Column:
    return ~F.coalesce(F.array_contains("template", block_hash), F.lit(False))


def _is_prose(block: Column) -> Column:
    return (F.length(block["text"]) >= _MIN_PROSE_CHARS) | block["text"].rlike(
        _SENTENCE_END_PATTERN
    )


def _innermost_container(block: Column) -> Column:
    """Return the path of the block's innermost container."""
    return F.rtrim(block["slot"], F.lit("0123456789."))


def _block_hash(block: Column) -> Column:
    return F.xxhash64(block["slot"], block["is_declared"], block["text"])


@dataclass
class _PageOutline:
    """A DOM node, its ``shape``, and the run of child nodes represented by each child of the shape."""

    node: Node
    shape: LabelledTree
    runs: list[list[_PageOutline]]

    @staticmethod
    def of(node: Node, recurring: Container[int]) -> _PageOutline:
        if node.text:
            mark = xxh64_intdigest(node.text) if recurring else 0
            return _PageOutline(
                node, LabelledTree("", (), mark if mark in recurring else 0), []
            )
        children = enumerate(
            _PageOutline.of(child, recurring) for child in node.children
        )

        def get_run_key(indexed_child: tuple[int, _PageOutline]) -> LabelledTree | int:
            index, child = indexed_child
            return child.shape if child.node.tag in _REPEATING_TAGS else index

        runs = [
            [child for _, child in run] for _, run in groupby(children, get_run_key)
        ]
        return _PageOutline(
            node, LabelledTree(node.label, tuple(run[0].shape for run in runs)), runs
        )


class _SiteMatcher:
    """Matches pages against their host's pattern.

    A slot is a path of child indices through the pattern. Container segments end in a slash, so
    each prefix ending in a slash identifies an area that contains the slot.
    """

    def __init__(self, pattern: str, matcher: TreeMatcher) -> None:
        self._pattern = (
            LabelledTree.of(json.loads(pattern)) if pattern else LabelledTree("body")
        )
        self._recurring = set(_iter_tree_marks(self._pattern))
        self._matcher = matcher

    def blocks(self, html: str) -> list[tuple[str, str, bool, bool]]:
        """Return ``(slot, text, is_headline, is_declared)`` for blocks not excluded by the markup."""
        tree = parse(html)
        candidates: list[tuple[str, tuple[str, str, bool, bool]]] = []
        char_counts: Counter[str] = Counter()

        def walk(
            outline: _PageOutline, pattern: LabelledTree | None, slot: str, scope: str
        ) -> None:
            tag = outline.node.tag
            scope = tag if tag in ("article", "main") and scope != "article" else scope
            matches = self._matcher.partners(pattern, outline.shape) if pattern else {}
            for index, run in enumerate(outline.runs):
                match_index = matches.get(index)
                child_pattern = (
                    None if match_index is None else pattern.children[match_index]
                )
                child_slot = (
                    slot
                    if match_index is None
                    else slot + _slot_path_segment(match_index, run[0].node, slot)
                )
                for child in run:
                    if tag != "h1" and _is_boilerplate(child.node, scope, tree):
                        continue
                    if text := child.node.text:
                        candidates.append(
                            (scope, (child_slot, text, tag == "h1", bool(scope)))
                        )
                        char_counts[scope] += len(text)
                    else:
                        walk(child, child_pattern, child_slot, scope)

        walk(_PageOutline.of(tree, self._recurring), self._pattern, "/", "")
        if char_counts["main"] > char_counts["article"] and not any(
            b[2] for s, b in candidates if s == "article"
        ):
            # Treat short articles without a headline as fragments of the main content.
            return [block for scope, block in candidates if scope]
        return [
            block
            for scope, block in candidates
            if scope == "article" or not char_counts["article"]
        ]


def _is_boilerplate(node: Node, scope: str, page: Node) -> bool:
    """Return whether the node is marked up as boilerplate or is a menu.

    An article's own header is exempt, as is a node containing the headline and most of the page.
    """
    if node.has_headline and (scope == "article" or 2 * node.chars > page.chars):
        return False
    return node.is_furniture or (not scope and _is_menu(node))


def _is_menu(node: Node) -> bool:
    """Return whether the node is mostly links, excluding containers of both a menu and other text."""
    is_innermost = all(child.text for child in node.children) or node.tag in (
        "ul",
        "ol",
    )
    return (
        is_innermost
        and not node.has_headline
        and node.link_chars >= _MENU_LINK_DENSITY * node.chars
    )


def _slot_path_segment(index: int, node: Node, parent_slot: str) -> str:
    is_area = node.tag in _CONTAINER_TAGS and parent_slot.endswith("/")
    return f"{index}/" if is_area else f"{index}."


def _prune_tree(shape: LabelledTree) -> LabelledTree:
    """Prune the deepest levels of ``shape`` until it fits the pattern size limits."""
    pruned_trees = (shape.pruned(depth, _MOST_SIBLINGS) for depth in range(32, 0, -1))
    return next(tree for tree in pruned_trees if tree.size() <= _MOST_SLOTS)


def _iter_text_marks(node: Node) -> Iterator[int]:
    if node.text:
        yield xxh64_intdigest(node.text)
    for child in node.children:
        yield from _iter_text_marks(child)


def _iter_tree_marks(shape: LabelledTree) -> Iterator[int]:
    if shape.mark:
        yield shape.mark
    for child in shape.children:
        yield from _iter_tree_marks(child)
