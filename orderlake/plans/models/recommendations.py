"""Product recommendations based on consecutive purchases.

Consecutive pairs grow linearly with the number of orders, whereas all pairs of a customer's
products would grow quadratically. Each product has a ranked candidate list (``chart``) of products
bought directly before or after it, and a global list ranks all products by popularity. A product's
score for a customer is its highest probability in the global list or in the list of a product they
bought, the latter weighted by the square root of their purchase count.

Lists are scanned in rank order, a few pages at a time, and a customer's scan stops only once the
remaining entries cannot enter their top k (the threshold algorithm of Fagin, Lotem and Naor). This
gives exact results without joining every buyer of a best seller to the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.operators.dedup import top_per_group
from orderlake.operators.frames import stack_rows, union_all
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.plans.models.networks import build_purchase_transitions
from orderlake.sources.tables import read_table

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Added to each list's buyer count, so that a single transition for a rare product is not overrated.
_SHRINKAGE_BUYERS = 5
_PAGE_ENTRIES = 16
_PAGE_GROWTH_FACTOR = 8


def recommend(silver: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` highest-scoring products that each customer has not ordered.

    Ties are broken by ascending product id.
    """
    history = silver.filter(isnotnull("product_id"))
    purchases = scratch.materialize(
        history.groupBy(*_CUSTOMER_PRODUCT_KEY).count(), "owned"
    )
    product_scans = purchases.select("customer_id", "product_id", sqrt("count"))
    global_scans = purchases.select("customer_id", lit(None), lit(1.0)).distinct()
    scans = product_scans.union(global_scans).toDF("customer_id", "chart", "weight")
    scans = scratch.materialize(scans, "readers")
    pages = _build_candidate_pages(history, purchases, scans)

    top_dfs, first_page, last_page = [], 1, 1
    while not top_dfs or not scans.isEmpty():
        requests = scans.withColumn(
            "page", explode(sequence(lit(first_page), lit(last_page)))
        )
        batch = lookup(
            requests, pages, ["chart", "page"], "inner", spread_by="customer_id"
        )
        batch = scratch.materialize(batch, "pages-read")
        top_dfs = [
            scratch.materialize(
                _select_top_candidates(batch, top_dfs, purchases, top_k), "best"
            )
        ]
        scans = _filter_unfinished_customers(
            batch.filter(col("page") == last_page), top_dfs[0], top_k
        )
        first_page = last_page + 1
        last_page = last_page * _PAGE_GROWTH_FACTOR
    return top_dfs[0].select("customer_id", "place", "product_id")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Recommend up to ten new products per customer from silver orders before ``cutoff``."""
    silver = read_table(spark, data_dir, "silver_orders")
    return recommend(silver.filter(col("order_date") < cutoff))


def _build_candidate_pages(
    history: DataFrame, purchases: DataFrame, scans: DataFrame
) -> DataFrame:
    """Rank and paginate each candidate list. The global list has a null ``chart``."""
    directions = [
        {"chart": col("source"), "product_id": col("target")},
        {"chart": col("target"), "product_id": col("source")},
    ]
    edges = (
        build_purchase_transitions(history)
        .select("customer_id", stack_rows(directions))
        .distinct()
    )
    support = edges.unionByName(
        purchases.select(*_CUSTOMER_PRODUCT_KEY), allowMissingColumns=True
    )
    support = support.groupBy("chart", "product_id").agg(
        (-count("*")).alias("descending")
    )
    support = scratch.materialize(support, "votes")
    buyer_counts = scans.groupBy("chart").agg(
        (count("*") + _SHRINKAGE_BUYERS).alias("audience")
    )
    ranked = with_running_values(
        support, ["chart"], ["descending", "product_id"], sums={"rank": lit(1)}
    )
    ranked = lookup(
        ranked, buyer_counts, ["chart"], spread_by="product_id", like=support
    )

    probability = (-col("descending") / col("audience")).alias("chance")
    entries = sort_array(collect_list(struct("rank", "product_id", probability)))
    page = ceil_div(col("rank"), _PAGE_ENTRIES).cast("int").alias("page")
    return scratch.materialize(
        ranked.groupBy("chart", page).agg(entries.alias("entries")), "pages"
    )


def _select_top_candidates(
    batch: DataFrame, top_dfs: list[DataFrame], purchases: DataFrame, top_k: int
) -> DataFrame:
    """Merge ``batch`` with earlier results and keep each customer's top unpurchased products."""
    entries = batch.select("customer_id", "weight", inline("entries"))
    scored = entries.withColumn("score", col("weight") * col("chance"))
    candidates = union_all(
        df.select(*_CUSTOMER_PRODUCT_KEY, "score") for df in (scored, *top_dfs)
    )
    candidates = candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.max("score").alias("score")
    )
    unpurchased = candidates.join(purchases, _CUSTOMER_PRODUCT_KEY, "left_anti")
    return top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], top_k
    )


def _filter_unfinished_customers(
    last_pages: DataFrame, top_candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return the scans whose last page is full and ends above the customer's k-th result, if any."""
    thresholds = top_candidates.filter(col("place") == top_k).drop("place")
    full_pages = last_pages.filter(size("entries") == _PAGE_ENTRIES)
    last_entry = element_at("entries", -1)
    threshold = col("score")
    score = col("weight") * last_entry["chance"]
    ranks_higher = (score > threshold) | (score == threshold) & (
        last_entry["product_id"] < col("product_id")
    )
    active = lookup(full_pages, thresholds, ["customer_id"], spread_by="chart").filter(
        threshold.isNull() | ranks_higher
    )
    return scratch.materialize(
        active.select("customer_id", "chart", "weight"), "readers"
    )
