"""Trend analytics: consecutive runs on trend lists, headline search and reach estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    lower,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.text import TextCleaner, split_camel_case, tokens
from newsloom.operators.joins import lookup, tiled_join
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.ranking import first_per_group
from newsloom.operators.terms import with_bag
from newsloom.workspace import materialize

# 2**14 registers per sketch give a standard error below 1%.
_HLL_PRECISION = 14
_HLL_REGISTER_COUNT = 2**_HLL_PRECISION


def find_trend_runs(trends: DataFrame) -> DataFrame:
    """Find runs of consecutive list appearances per place and name in the output of `extract_trends`."""
    list_key = ["place_id", "fetched_at", "fetch_id"]
    entries = trends.groupBy(*list_key, "name").agg(F.min("position").alias("position"))
    entries = materialize(entries)
    running_count = running_sum(lit(1))
    lists = entries.select(*list_key).distinct()
    numbered_lists = with_running_aggregates(
        lists, ["place_id"], list_key[1:], list_number=running_count
    )
    entries = lookup(entries, numbered_lists, list_key)

    # Gaps and islands: the number of earlier lists without the name is constant within a run.
    name_key = ["place_id", "name"]
    entries = with_running_aggregates(
        entries, name_key, ["list_number"], listings=running_count
    )
    runs = entries.groupBy(
        *name_key, (col("list_number") - col("listings")).alias("missed")
    )
    runs = runs.agg(
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
        count("*").alias("lists"),
        F.min("position").alias("best_position"),
        F.max("list_number").alias("last_list"),
    )
    runs = with_running_aggregates(
        runs, name_key, ["missed"], earlier_runs=running_count
    )
    return lookup(runs, lists.groupBy("place_id").count(), ["place_id"]).select(
        *name_key,
        (col("earlier_runs") + 1).cast("int").alias("run"),
        "first_listed_at",
        "last_listed_at",
        "lists",
        "best_position",
        (col("last_list") + 1 == col("count")).alias("still_listed"),
    )


def search_headlines(
    trends: DataFrame, bags: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """For each trend name, count the headlines containing all its words and return the earliest one."""
    names = trends.groupBy("name").agg(F.min("fetched_at").alias("first_listed_at"))
    name_words = transform(
        cleaner.tokens(split_camel_case("name")), lambda word: lower(word)
    )
    names = materialize(with_bag(names, array_distinct(name_words)))
    documents = with_bag(bags, array_distinct(tokens(lower("bag")))).groupBy(
        "vector", "bag"
    )
    documents = documents.agg(
        count("*").alias("headlines"),
        F.min(struct("seen_at", "headline_id")).alias("first"),
    )
    hits = _match_all_terms(
        names.select("vector", "bag").distinct(), materialize(documents)
    )
    hit_stats = hits.groupBy("vector").agg(
        F.sum("headlines").alias("headlines"), F.min("first").alias("first")
    )
    return lookup(names, hit_stats, ["vector"], "left").select(
        "name",
        "first_listed_at",
        zeroifnull("headlines").alias("headlines"),
        col("first.headline_id").alias("first_headline_id"),
        col("first.seen_at").alias("first_seen_at"),
    )


def _match_all_terms(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per query `vector` and document containing all of the query's terms.

    Candidates are generated by joining on each query's rarest term only.
    """
    word = explode(tokens("bag")).alias("word")
    query_terms = queries.select("*", word)
    postings = (
        documents.withColumnRenamed("vector", "text").select("*", word).drop("bag")
    )
    postings = materialize(
        lookup(postings, query_terms.select("word").distinct(), ["word"])
    )
    query_terms = lookup(
        query_terms, postings.groupBy("word").count(), ["word"], "left"
    )
    rarest_terms = first_per_group(
        query_terms, ["vector"], [asc_nulls_first("count"), "word"]
    )

    candidates = tiled_join(
        materialize(rarest_terms), postings.select("word", "text"), ["word"]
    )
    required_terms = candidates.select(
        "vector", "text", size(tokens("bag")).alias("words"), word
    )
    matched_terms = lookup(required_terms, postings, ["text", "word"]).drop("word")
    return (
        matched_terms.groupBy(*matched_terms.columns)
        .count()
        .filter(col("count") == col("words"))
    )


def build_daily_reach_sketches(results: DataFrame) -> DataFrame:
    """Build HyperLogLog `registers` (kind, register, rank) of posts and users for each trend and day.

    Each register is a plain maximum over hashes. Unlike with Spark's built-in sketches, the estimate
    therefore depends only on the set of ids, not on duplicates or merge order.
    """
    ids = results.selectExpr(
        "trend",
        "date(polled_at) AS day",
        "stack(2, 'posts', id, 'users', user_id) AS (kind, id)",
    )
    remaining_bits = shiftrightunsigned(xxhash64("id"), _HLL_PRECISION)
    register = (
        pmod(xxhash64("id"), lit(_HLL_REGISTER_COUNT))
        .cast("smallint")
        .alias("register")
    )
    ranks = ids.filter("id IS NOT NULL").groupBy("trend", "day", "kind", register)
    ranks = ranks.agg(
        F.max(bit_count(remaining_bits.bitwiseXOR(remaining_bits - 1)))
        .cast("tinyint")
        .alias("rank")
    )
    registers = collect_list(struct("kind", "register", "rank"))
    return ranks.groupBy("trend", "day").agg(registers.alias("registers"))


def estimate_total_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into each trend's number of `days` and estimated distinct `posts` and `users`."""
    registers = sketches.select("trend", inline("registers")).groupBy(
        "trend", "kind", "register"
    )
    merged = registers.agg(F.max("rank").alias("rank")).groupBy("trend")
    estimates = merged.agg(
        *[_estimate_distinct_count(kind).alias(kind) for kind in ("posts", "users")]
    )
    return (
        sketches.groupBy("trend").agg(count("*").alias("days")).join(estimates, "trend")
    )


def _estimate_distinct_count(kind: str) -> Column:
    """Apply the HyperLogLog estimator (Flajolet et al., 2007), using linear counting if many registers are empty."""
    rank = when(col("kind") == kind, col("rank"))
    empty_registers = _HLL_REGISTER_COUNT - count(rank)
    harmonic_sum = empty_registers + zeroifnull(F.sum(F.pow(0.5, rank)))
    raw_estimate = (
        0.7213
        / (1 + 1.079 / _HLL_REGISTER_COUNT)
        * _HLL_REGISTER_COUNT**2
        / harmonic_sum
    )
    linear_estimate = when(
        (raw_estimate <= 2.5 * _HLL_REGISTER_COUNT) & (empty_registers > 0),
        _HLL_REGISTER_COUNT * log(_HLL_REGISTER_COUNT / empty_registers),
    )
    return F.round(coalesce(linear_estimate, raw_estimate)).cast("bigint")
