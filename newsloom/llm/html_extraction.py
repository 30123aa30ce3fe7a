"""Extract the main text of web pages by removing site templates and boilerplate.

Each element's subtree is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed. This detects menus and notices regardless of their markup.
Boilerplate that varies between pages, such as ads and comments, is detected by its markup instead.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.functions.numbers import sum_or_zero
from newsloom.llm.columns import sanitize_text
from newsloom.llm.html_page import Page
from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.workspace import materialize_as_parquet, materialize_with_metrics

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_BYTES_PER_SUBTREE = 32
_SUBTREE = pa.struct({"digest": pa.int64(), "in_article": pa.bool_()})
_PASSAGE = pa.struct(
    {"subtree": _SUBTREE, "alone": pa.bool_(), "start": pa.int64(), "stop": pa.int64()}
)
_OUTLINE = pa.struct({"subtrees": pa.list_(_SUBTREE), "passages": pa.list_(_PASSAGE)})
# Passages can be nested, so count only the characters past the largest end offset seen so far.
_COVERED_CHARS = """aggregate(
    sort_array(found), named_struct('chars', 0L, 'reach', 0L),
    (seen, next) -> named_struct(
        'chars', seen.chars + greatest(next.stop - greatest(next.start, seen.reach), 0L),
        'reach', greatest(next.stop, seen.reach))).chars"""


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree qualifies if it occurs on at least `pages` of a host's pages and on more than `share`
    of them. A host can have many layouts, so a subtree that occurs with `articles` distinct articles
    only needs to exceed `least_share`. In that case it is removed unless it is part of a sentence.
    """

    pages: int
    share: float
    articles: int
    least_share: float = 0.0

    def holds(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages > self.share * host_pages)

    def enough_articles(self, host_pages: Column) -> Column:
        return greatest(lit(self.articles), floor(self.least_share * host_pages) + 1)


AROUND_ARTICLE = TemplateThresholds(pages=3, share=0.5, articles=8)
# Articles legitimately share quotations and stock phrases, so thresholds are stricter inside them.
# Such repeats grow with the host's page count, so only a ratio can distinguish them from a template.
INSIDE_ARTICLE = TemplateThresholds(pages=8, share=0.9, articles=50, least_share=0.5)


def extract_main_text(
    pages: DataFrame,
    around_article: TemplateThresholds = AROUND_ARTICLE,
    inside_article: TemplateThresholds = INSIDE_ARTICLE,
) -> DataFrame:
    """Return page_id, url and the full article `text` for each (page_id, url, html) row.

    Character references are decoded, and whitespace, including block boundaries, is collapsed to a
    single space. A null html or a page without an article yields an empty string. Template detection
    is skipped if the url is null or has no host. Pages are deduplicated before counting, so copies
    never cause their article to be classified as a template. Every input row produces one output
    row, including duplicates and rows with a null page_id.
    """
    keyed_df = pages.select(
        "page_id", "url", _extract_host(col("url")).alias("host"), sanitize_text("html")
    )
    keyed_df = keyed_df.withColumn("page", xxhash64("html"))
    n_subtrees = size("template") + size("blocks")
    templates_df, size_metrics = materialize_with_metrics(
        detect_page_templates(keyed_df, around_article, inside_article),
        rows=F.count("*"),
        text_bytes=sum_or_zero(octet_length("host") + n_subtrees * _BYTES_PER_SUBTREE),
    )
    text = arrow_udf(_extract_main_text_batch, "string")(
        "html", "template", "blocks"
    ).alias("text")
    return lookup(
        keyed_df,
        apply_join_hint(templates_df, **size_metrics),
        ["host", "page"],
        "left",
    ).select("page_id", "url", text)


def detect_page_templates(
    pages: DataFrame,
    around_article: TemplateThresholds = AROUND_ARTICLE,
    inside_article: TemplateThresholds = INSIDE_ARTICLE,
) -> DataFrame:
    """Find template subtrees that the markup heuristics miss, given (host, page, html) rows.

    Returns one row per (`host`, `page`) with subtrees to remove. `template` lists the
    (digest, in_article) pairs that meet the page share threshold, and `blocks` those that meet only
    the article count threshold. Both contain only the page's own subtrees, so row size does not grow
    with the host's page count.
    """
    outline = arrow_udf(_extract_outlines, from_arrow_type(_OUTLINE))("html").alias(
        "outline"
    )
    parsed_df = pages.where("host IS NOT NULL").select("host", "page", outline)
    # Filter after materializing; otherwise predicate pushdown would parse every page twice.
    outlines_df = materialize_as_parquet(
        parsed_df.select("host", "page", "outline.*"), "outlines"
    ).where("size(subtrees) > 0")
    recurring_df, size_metrics = materialize_with_metrics(
        _find_recurring_subtrees(outlines_df, around_article, inside_article),
        rows=F.count("*"),
        text_bytes=sum_or_zero(octet_length("host")),
    )
    passages_df = outlines_df.select(
        "host",
        "page",
        xxhash64("subtrees").alias("content"),
        array_max("passages.stop").alias("page_chars"),
        "passages",
    ).select("host", "page", "content", "page_chars", inline("passages"))
    candidates_df = lookup(
        passages_df, apply_join_hint(recurring_df, **size_metrics), ["host", "subtree"]
    ).where("by_share OR alone")
    candidates_df = materialize_as_parquet(candidates_df, "recurring-passages")
    enriched_df = lookup(
        candidates_df,
        _count_republished_pages(candidates_df).hint("merge"),
        ["host", "subtree"],
        "left",
    )
    n_articles = col("count") - zeroifnull("republished")
    to_remove_df = enriched_df.where(col("by_share") | (n_articles >= col("enough")))
    return to_remove_df.groupBy("host", "page").agg(
        collect_set(when(col("by_share"), col("subtree"))).alias("template"),
        collect_set(when(~col("by_share"), col("subtree"))).alias("blocks"),
    )


def _find_recurring_subtrees(
    outlines_df: DataFrame,
    around_article: TemplateThresholds,
    inside_article: TemplateThresholds,
) -> DataFrame:
    """Return the (host, subtree) pairs whose distinct page `count` meets either template threshold.

    `by_share` flags pairs that meet the page share threshold. `enough` is the minimum article count.
    """
    deduped_df = outlines_df.select("host", "subtrees").distinct()
    host_totals_df = deduped_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    counts_df = (
        deduped_df.withColumn("subtree", explode("subtrees"))
        .groupBy("host", "subtree")
        .count()
    )
    min_count = min(
        around_article.pages,
        around_article.articles,
        inside_article.pages,
        inside_article.articles,
    )
    repeated_df = lookup(
        counts_df.where(col("count") >= min_count), host_totals_df, ["host"]
    )
    count = col("count")
    host_pages = col("host_pages")
    in_article = col("subtree.in_article")
    meets_share = when(in_article, inside_article.holds(count, host_pages)).otherwise(
        around_article.holds(count, host_pages)
    )
    min_articles = when(
        in_article, inside_article.enough_articles(host_pages)
    ).otherwise(around_article.enough_articles(host_pages))
    flagged_df = repeated_df.select(
        "host",
        "subtree",
        "count",
        meets_share.alias("by_share"),
        min_articles.alias("enough"),
    )
    return flagged_df.where("by_share OR count >= enough")


def _count_republished_pages(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct pages per (host, subtree) whose text is more than 75% recurring.

    These are near-duplicates, `republished` with minor edits, so they are not evidence of a template.
    """
    passages = collect_set(struct("start", "stop", "subtree")).alias("found")
    pages_df = candidates_df.groupBy("host", "content", "page_chars").agg(passages)
    near_duplicates_df = pages_df.where(
        f"4 * (page_chars - {_COVERED_CHARS}) < page_chars"
    )
    subtrees_df = near_duplicates_df.select(
        "host", explode(array_distinct("found.subtree")).alias("subtree")
    )
    return subtrees_df.groupBy("host", "subtree").agg(F.count("*").alias("republished"))


def _extract_host(url: Column) -> Column:
    return nullif(lower(regexp_extract(trim(url), _HOST, 1)), lit(""))


def _extract_outlines(pages: pa.Array) -> pa.Array:
    parsed_pages = (Page(html.as_py()) for html in pages)
    return pa.array(
        [(sorted(set(page.subtrees())), page.passages()) for page in parsed_pages],
        _OUTLINE,
    )


def _extract_main_text_batch(
    pages: pa.Array, templates: pa.Array, blocks: pa.Array
) -> pa.Array:
    texts = [
        Page(html.as_py()).main_text(
            _to_subtree_set(template), _to_subtree_set(page_blocks)
        )
        for html, template, page_blocks in zip(pages, templates, blocks)
    ]
    return pa.array(texts, pa.string())


def _to_subtree_set(subtrees: pa.ListScalar) -> set[tuple[int, bool]]:
    return {tuple(subtree.values()) for subtree in subtrees.as_py() or ()}
