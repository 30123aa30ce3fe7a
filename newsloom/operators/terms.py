"""Text tokenization, term vectors and term statistics."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    spark_partition_id,
    sqrt,
    struct,
    unix_date,
    unwrap_udt,
    zeroifnull,
)

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.text import TextCleaner, has_nonempty_segment, tokens
from newsloom.functions.vectors import (
    to_bag_of_words,
    digest,
    squared_norm,
    term_counts,
)
from newsloom.operators.ranking import top_per_group
from newsloom.sources.messages import has_text_fields

HASH_BUCKETS = 2**18
_SKETCHES_PER_MERGE = 1024


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with an _id, a source and at least one non-empty text segment."""
    return df.filter(has_text_fields() & has_nonempty_segment("text"))


def clean_pieces(df: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Explode usable rows into one row per `segment`, with its cleaned `text` and `original_text`."""
    valid_rows = df.filter(has_text_fields()).withColumnRenamed("text", "original_text")
    return valid_rows.select("*", inline(cleaner.pieces("original_text")))


def with_bag(df: DataFrame, words: Column) -> DataFrame:
    """Add `bag`, the bag of words for the token array `words`, and `vector`, its hash key."""
    return df.withColumn("bag", evaluate_once(to_bag_of_words(words))).withColumn(
        "vector", digest("bag")
    )


def build_headline_bags(headlines: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Return the usable headlines with a `bag` and `vector` built from all their text segments."""
    return with_bag(filter_usable_rows(headlines), cleaner.tokens("text"))


def deduplicate_vectors(
    bags: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Deduplicate bags for a similarity join: one row per `keys` and `vector`, with its `terms`.

    `aggregates` are computed over each group of duplicates.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = bags.filter(col("bag") != "").groupBy(*keys, "vector", "bag")
    return groups.agg(*agg_exprs, term_counts("bag").alias("terms")).drop("bag")


def compute_term_weights(bags: DataFrame) -> DataFrame:
    """Return one row per input row and `term`, with its frequency `tf` and L2-normalized `weight`."""
    vectors = bags.withColumn("terms", term_counts("bag")).withColumn(
        "terms", evaluate_once(col("terms"))
    )
    vectors = vectors.withColumn("length", sqrt(squared_norm("terms")))
    return vectors.select("*", explode("terms").alias("term", "tf")).select(
        *bags.columns,
        "term",
        col("tf").cast("bigint"),
        (col("tf") / col("length")).alias("weight"),
    )


def compute_hashed_weights(
    bags: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return one row per input row and hash `bucket`, with its L2-normalized `weight`."""
    vectors = _with_hashed_counts(bags, num_buckets).withColumn(
        "length", sqrt(squared_norm("cells"))
    )
    return vectors.select("*", explode("cells").alias("bucket", "weight")).select(
        *bags.columns, "bucket", (col("weight") / col("length")).alias("weight")
    )


def hash_bag_tokens(bags: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace each token in each bag with the index of its hash bucket."""
    repeated_buckets = F.expr(
        "transform(map_entries(cells), cell -> array_repeat(string(cell.key), int(cell.value)))"
    )
    return with_bag(
        _with_hashed_counts(bags, num_buckets), flatten(repeated_buckets)
    ).select(*bags.columns)


def _with_hashed_counts(bags: DataFrame, num_buckets: int) -> DataFrame:
    """Add `cells`, a map from hash bucket to term frequency.

    The empty token's bucket is excluded, so the vectors match those produced by splitting untrimmed
    text on single spaces and giving empty tokens zero weight.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_buckets
    )
    empty_bucket = hashing_tf.indexOf("")
    counts = unwrap_udt("counts")
    bucket_counts = map_from_arrays(counts["indices"], counts["values"])
    hashed = hashing_tf.transform(bags.withColumn("words", tokens("bag")))
    return hashed.withColumn(
        "cells",
        evaluate_once(
            map_filter(bucket_counts, lambda bucket, _: bucket != empty_bucket)
        ),
    )


def find_bucket_collisions(
    bags: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the hash buckets shared by multiple terms: bucket, terms, occurrences, top_term."""
    terms = bags.select(explode(tokens("bag")).alias("term")).groupBy("term").count()
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_buckets
    )
    hashed = hashing_tf.transform(terms.withColumn("words", array("term")))
    bucket_stats = hashed.groupBy(
        unwrap_udt("counts")["indices"][0].alias("bucket")
    ).agg(
        count("*").alias("terms"),
        F.sum("count").alias("occurrences"),
        F.min(struct(-col("count"), "term"))["term"].alias("top_term"),
    )
    return bucket_stats.filter(col("terms") > 1)


def find_daily_term_bursts(
    bags: DataFrame, cleaner: TextCleaner, limit: int = 20
) -> DataFrame:
    """For each `seen_at` date, return the lowercased terms with the highest day-over-day growth in headline count."""
    words = cleaner.content_words(array_distinct(tokens(lower("bag"))))
    occurrences = bags.select(
        col("seen_at").cast("date").alias("day"), explode(words).alias("term")
    )
    daily_counts = occurrences.groupBy("day", "term").agg(count("*").alias("headlines"))
    # Aggregation leaves one row per term and day, so frequent terms do not skew the window.
    previous_day = (
        Window.partitionBy("term").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    daily_growth = daily_counts.withColumn(
        "previous", zeroifnull(F.max("headlines").over(previous_day))
    ).withColumn("growth", (col("headlines") + 1) / (col("previous") + 1))
    order_by = [desc("growth"), desc("headlines"), "term"]
    top_terms = top_per_group(daily_growth, ["day"], order_by, limit)
    return top_terms.select("day", "rank", "term", "headlines", "previous", "growth")


def find_frequent_terms(segments: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find terms that make up at least `min_support` of all tokens, using one fixed-size sketch per task.

    The frequency error is less than `min_support / 4`, so no term below `min_support / 2` is reported.
    """
    terms = segments.select(explode(tokens("text")).alias("term"))
    # The sketch's count error is at most 3.5 / max_items_tracked of the total token count.
    top_k = int(2 / min_support)
    max_items_tracked = int(16 / min_support)
    # Merge in two stages so that no single task receives a sketch from every partition.
    groups = terms.withColumn(
        "merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    ).groupBy("merge")
    sketch = F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})")
    partial_sketches = groups.agg(sketch.alias("sketch"), count("*").alias("tokens"))
    estimates = partial_sketches.groupBy(lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
        F.sum("tokens").alias("tokens"),
    )
    counts = estimates.select("tokens", inline("top").alias("term", "occurrences"))
    return counts.filter(
        col("occurrences") >= col("tokens") * (0.75 * min_support)
    ).drop("tokens")
