"""Extract the main text of web pages by removing boilerplate that repeats across a site.

Each page is parsed once into text blocks and hashes of its element subtrees. Spark counts the subtrees per host, and
those that appear on many of a host's pages form its template (Gibson, Punera and Tomkins, "The Volume and Evolution of
Web Page Templates", 2005). Frequency counts cannot detect boilerplate that differs on every page, such as adverts and
reader comments, so elements that the markup identifies as boilerplate are removed as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tabvote.llm.documents import staged, join_aggregate
from tabvote.llm.html_outline import outline
from tabvote.llm.text_arrays import CHUNK_BYTES, chunk_rows
from tabvote.operators.lookup import lookup_join

HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
OUTLINE_SCHEMA = (
    "page_id long, url string, blocks array<string>, "
    "subtrees array<struct<hash: long, first: int, last: int, in_article: boolean>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (``pages``) and fraction (``share``) of a host's distinct pages that must contain a template.

    ``share`` is ignored once the count reaches ``enough_pages``, because a large host has many sections, each with
    its own boilerplate.
    """

    pages: int
    share: float
    enough_pages: float = math.inf

    def holds(self, n_pages: Column, n_host_pages: Column) -> Column:
        return (n_pages >= self.pages) & (
            (n_pages >= self.share * n_host_pages) | (n_pages >= self.enough_pages)
        )


def extract_main_text(
    pages: DataFrame,
    default_thresholds: TemplateThresholds = TemplateThresholds(3, 0.1, 30),
    article_thresholds: TemplateThresholds = TemplateThresholds(5, 0.8),
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_template_blocks`` per row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space in
    page order. Subtrees inside the article are removed only if they meet the stricter ``article_thresholds``. Pages
    with identical text are counted once, so an article served under many URLs is not mistaken for a template.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A page whose URL is
    null or has no host has no template. Duplicate rows are preserved, ids may be null or non-unique, other columns are
    not read, and empty input gives an empty result.
    """
    raw = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
    )
    key_cols = {
        "host": nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")),
        "content": xxhash64("blocks"),
    }
    outlines = staged(
        raw.mapInArrow(_parse_outlines, OUTLINE_SCHEMA).withColumns(key_cols),
        "page-outlines",
    )
    templates = staged(
        _find_templates(outlines, default_thresholds, article_thresholds),
        "site-templates",
    )
    outlines = outlines.withColumn("outline", xxhash64("host", "subtrees.hash"))
    joined = lookup_join(
        outlines,
        staged(_group_templates_by_outline(outlines, templates), "page-templates"),
        ["outline"],
    )

    template_subtrees = F.filter(
        "subtrees", lambda subtree: array_contains("template", subtree["hash"])
    )
    template_indices = flatten(
        transform(
            template_subtrees,
            lambda subtree: sequence(subtree["first"], subtree["last"]),
        )
    )
    joined = joined.withColumn(
        "kept",
        array_except(transform("blocks", lambda _, index: index), template_indices),
    )
    text = array_join(transform("kept", lambda index: get("blocks", index)), " ")
    n_template_blocks = (size("blocks") - size("kept")).cast("long")
    return joined.select(
        "page_id",
        "url",
        text.alias("text"),
        n_template_blocks.alias("n_template_blocks"),
    )


def _find_templates(
    outlines: DataFrame,
    default_thresholds: TemplateThresholds,
    article_thresholds: TemplateThresholds,
) -> DataFrame:
    """Return the ``host`` and ``hash`` of every template subtree. The number of templates per host is unbounded."""
    eligible_pages = outlines.where(isnotnull("host") & (size("subtrees") > 0))
    host_counts = eligible_pages.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    subtrees = eligible_pages.select("host", "content", inline("subtrees"))
    counts = subtrees.groupBy("host", "hash").agg(
        count_distinct("content").alias("pages"),
        (2 * count_if("in_article") > count("*")).alias("in_article"),
    )
    counts = join_aggregate(
        counts.where(
            col("pages") >= min(default_thresholds.pages, article_thresholds.pages)
        ),
        host_counts,
        "host",
    )
    count_cols = col("pages"), col("host_pages")
    is_template = when(
        col("in_article"), article_thresholds.holds(*count_cols)
    ).otherwise(default_thresholds.holds(*count_cols))
    return counts.where(is_template).select("host", "hash")


def _group_templates_by_outline(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the ``template`` hashes of each ``outline`` that has any.

    Grouping by outline bounds each array by the number of subtrees on a page.
    """
    subtrees = outlines.select(
        "outline", "host", explode("subtrees.hash").alias("hash")
    )
    template_subtrees = subtrees.join(templates, ["host", "hash"], "left_semi")
    return template_subtrees.groupBy("outline").agg(
        collect_set("hash").alias("template")
    )


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtree_type = pa.struct(
        {
            "hash": pa.int64(),
            "first": pa.int32(),
            "last": pa.int32(),
            "in_article": pa.bool_(),
        }
    )
    for batch in batches:
        for rows in chunk_rows(batch["html"], 4 * CHUNK_BYTES):
            blocks, subtrees = zip(*map(outline, batch["html"][rows].to_pylist()))
            parsed = batch.drop_columns("html")[rows].append_column(
                "blocks", pa.array(blocks, pa.list_(pa.string()))
            )
            yield parsed.append_column(
                "subtrees", pa.array(subtrees, pa.list_(subtree_type))
            )
