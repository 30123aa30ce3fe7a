"""Reports on the posts that were assigned to headlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, stack, struct, when, zeroifnull

from newsloom.functions.numbers import saturating_add, sum_or_zero
from newsloom.functions.times import HOUR, to_micros
from newsloom.operators.assignment import PostMatches, match_sort_order
from newsloom.operators.joins import lookup
from newsloom.operators.ranking import first_per_group, top_overall
from newsloom.operators.scoring import aggregate_engagement
from newsloom.workspace import materialize


def find_headlines_without_posts(stored: DataFrame, matches: PostMatches) -> DataFrame:
    """Return stored headlines with no assigned post. `lost_posts` counts matching posts assigned elsewhere."""
    matches = matches.materialized()
    match_counts = matches.per_headline_vector("post_id").groupBy("vector").count()
    assigned_keys = matches.assigned().select("headline_key").distinct()
    unassigned = matches.headlines.drop("bag").join(
        assigned_keys, "headline_key", "left_anti"
    )
    lost_post_counts = lookup(unassigned, match_counts, ["vector"], "left").select(
        col("headline_key").alias("_id"), zeroifnull("count").alias("lost_posts")
    )
    return stored.join(lost_post_counts, "_id")


def build_leaderboard(
    stored: DataFrame, assigned: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top headlines by `total`: the stored score, counted once, plus their posts' scores."""
    totals = aggregate_engagement(assigned).withColumnRenamed("headline_key", "_id")
    scored = stored.filter(col("score").isNotNull()).join(totals, "_id", "left")
    scored = scored.withColumns(
        {
            "posts": zeroifnull("posts"),
            "total": saturating_add(col("score"), zeroifnull("engagement")),
        }
    )
    top_headlines = top_overall(scored, [desc("total"), "_id"], limit)
    return top_headlines.select(
        "rank", "_id", "original_text", "source", "posts", "total"
    )


def rank_by_decayed_engagement(
    stored: DataFrame,
    assigned: DataFrame,
    now: Column,
    half_life: int = 6 * HOUR,
    limit: int = 100,
) -> DataFrame:
    """Return the top headlines by `heat`: engagement as of `now`, decayed exponentially with `half_life`."""
    age = to_micros(now) - to_micros("sent_at")
    decayed = assigned.withColumn("heat", col("score") * F.pow(0.5, age / half_life))
    totals = decayed.groupBy("headline_key").agg(
        count("*").alias("posts"),
        F.sum("score").alias("engagement"),
        F.sum("heat").alias("heat"),
    )
    top_headlines = top_overall(totals, [desc("heat"), "headline_key"], limit)
    texts = stored.select(col("_id").alias("headline_key"), "original_text")
    return texts.join(top_headlines, "headline_key").select(
        "headline_key", "rank", "original_text", "posts", "engagement", "heat"
    )


def compute_resend_inflation(matches: PostMatches, period: str) -> DataFrame:
    """Compare each headline's post count and engagement when deduplicated globally and per `period`."""
    per_period = materialize(matches.assigned(within=[period]))
    unique_totals = aggregate_engagement(
        first_per_group(per_period, ["post_id"], match_sort_order())
    )
    inflated_totals = aggregate_engagement(per_period).toDF(
        "headline_key", "counted_posts", "counted_engagement"
    )
    return unique_totals.join(inflated_totals, "headline_key", "right").fillna(
        0, ["posts", "engagement"]
    )


def compute_trend_coverage(posts: DataFrame, assigned: DataFrame) -> DataFrame:
    """Report the matched post count and top headline for each trend in `posts` (post_id, trend, score)."""
    joined = posts.join(assigned.select("post_id", "headline_key"), "post_id", "left")
    totals = aggregate_engagement(joined, within=["trend"])
    is_matched = col("headline_key").isNotNull()
    top_headline = F.min(when(is_matched, struct(-col("posts"), "headline_key")))
    return totals.groupBy("trend").agg(
        F.sum("posts").alias("posts"),
        sum_or_zero(when(is_matched, col("posts"))).alias("matched_posts"),
        sum_or_zero(when(~is_matched, col("engagement"))).alias("unmatched_engagement"),
        top_headline["headline_key"].alias("top_headline_key"),
    )


def rollup_category_totals(archive: DataFrame, assigned: DataFrame) -> DataFrame:
    """Aggregate assigned posts per source and category, per source and overall, labelled by `level`."""
    per_headline = assigned.groupBy("headline_id").agg(
        count("*").alias("posts"),
        lit(1).alias("headlines"),
        F.sum("score").alias("engagement"),
    )
    levels = stack(
        lit(3),
        *(lit("category"), "source", "category"),
        *(lit("source"), "source", lit(None)),
        *(lit("all"), lit(None), lit(None)),
    )
    group_keys = ["level", "source", "category"]
    measures = ["posts", "headlines", "engagement"]
    df = per_headline.join(archive, "headline_id").select(
        levels.alias(*group_keys), *measures
    )
    # Unlike a rollup, this produces the grand total row even if no post was assigned.
    grand_total = archive.sparkSession.range(1).select(lit("all").alias("level"))
    df = df.unionByName(grand_total, allowMissingColumns=True)
    return df.groupBy(*group_keys).agg(
        *[sum_or_zero(name).alias(name) for name in measures]
    )
