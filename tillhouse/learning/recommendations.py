"""Product recommendations based on peer group purchases.

A customer's peers are those who share their favourite product. A product's score is the number of
peers who bought it, plus its overall popularity as a fraction, which breaks ties and is the fallback
for customers with few peers. Every step is linear in the number of purchases: no product pairs are
generated, and no customer is scored against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from tillhouse.frames import union_all
from tillhouse.functions.time import timestamp_literal
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.customers import BUSINESS_KEY, join_customer_attributes
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

GLOBAL_PEER_GROUP = "everyone"
RANKS_PER_BLOCK = 256


def recommend_products(
    sales: DataFrame, customers: DataFrame, cutoff: date, count: int = 5
) -> DataFrame:
    """Return each customer's top `count` products not bought before the cutoff, flagging those bought later."""
    is_before_cutoff = col("order_datetime") < timestamp_literal(cutoff)
    purchases = (
        sales.where(col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(
            count_if(is_before_cutoff).alias("past_lines"),
            bool_or(~is_before_cutoff).alias("bought_later"),
        )
    )
    purchases = join_customer_attributes(purchases, customers).withColumnRenamed(
        "customer_id", BUSINESS_KEY
    )
    purchases = materialize(purchases, "purchases")
    profiles, rankings = _build_profiles_and_rankings(
        purchases.where(col("past_lines") > 0).drop("bought_later")
    )

    candidate_ranks = _get_candidate_ranks(profiles, count)
    candidates = lookup_join(candidate_ranks, rankings, ["peer_group", "place"]).select(
        BUSINESS_KEY, "product_id", "score"
    )
    eligible = (
        union_all([candidates, purchases])
        .groupBy(BUSINESS_KEY, "product_id")
        .agg(
            F.max("score").alias("score"),
            (count_if("bought_later") > 0).alias("bought_later"),
            (count_if(col("past_lines") > 0) > 0).alias("is_owned"),
        )
        .where(col("score").isNotNull() & ~col("is_owned"))
    )
    top_n = get_top_n_per_key(
        eligible,
        [BUSINESS_KEY],
        [desc("score"), asc("product_id")],
        count,
        "product_rank",
    )
    return top_n.select(
        BUSINESS_KEY, "product_rank", "product_id", "score", "bought_later"
    )


def _get_candidate_ranks(profiles: DataFrame, count: int) -> DataFrame:
    """Return the ranks in the peer group and global rankings that can hold each customer's top products.

    At least `count` of a ranking's first `owned + count` products are new to the customer, and no
    lower-ranked product can beat those, so the result stays exact. Ranks are repartitioned in blocks
    before being exploded to avoid skew, since one customer may own most of the catalogue.
    """
    max_rank = col("owned") + (count - 1)
    blocks = profiles.select(
        BUSINESS_KEY,
        "owned",
        explode(array("peer_group", lit(GLOBAL_PEER_GROUP))).alias("peer_group"),
        explode(sequence(lit(0), max_rank, lit(RANKS_PER_BLOCK))).alias("first_place"),
    ).repartition(
        get_shuffle_partitions(profiles.sparkSession), BUSINESS_KEY, "first_place"
    )
    ranks = sequence(
        "first_place", least(col("first_place") + (RANKS_PER_BLOCK - 1), max_rank)
    )
    return blocks.select(BUSINESS_KEY, "peer_group", explode(ranks).alias("place"))


def _build_profiles_and_rankings(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build customer profiles (`peer_group` and `owned` product count) and each group's product ranking."""
    buyer_count = F.count("*")
    popularity = history.groupBy("product_id").agg(
        buyer_count.alias("buyers"), (1 - 1 / log2(buyer_count + 1)).alias("popularity")
    )
    popularity = materialize(popularity, "product-popularity")

    # Weighting by buyer count favours popular products, whose peer groups are large enough to learn from.
    favourite_product = F.max(struct(col("past_lines") * col("buyers"), "product_id"))[
        "product_id"
    ]
    profiles = (
        lookup_join(history, popularity, "product_id")
        .groupBy(BUSINESS_KEY)
        .agg(
            concat(lit("buyers of "), favourite_product).alias("peer_group"),
            F.count("*").alias("owned"),
        )
    )
    profiles = materialize(profiles, "customer-profiles")

    peer_counts = (
        lookup_join(history, profiles, BUSINESS_KEY)
        .groupBy("peer_group", "product_id")
        .agg(buyer_count.alias("peers"))
    )
    scores = union_all(
        [
            lookup_join(peer_counts, popularity, "product_id"),
            popularity.withColumns(
                {"peer_group": lit(GLOBAL_PEER_GROUP), "peers": lit(0)}
            ),
        ]
    ).select(
        "peer_group", "product_id", (col("peers") + col("popularity")).alias("score")
    )
    scores = materialize(scores, "product-scores").withColumn(
        "negated_score", -col("score")
    )
    ordered_scores = OrderedGroups.of(
        scores, ["peer_group"], ["negated_score", "product_id"]
    )
    ranked = ordered_scores.with_sum_before("place", lit(1)).rows.drop("negated_score")
    return profiles, materialize(ranked, "product-rankings")
