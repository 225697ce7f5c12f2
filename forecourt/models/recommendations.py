"""Recommend the car models an existing buyer is most likely to purchase next.

Most buyers have only one or two purchases, too few to learn model-level preferences, but they tend
to be loyal to a brand. A model's probability is therefore estimated as the brand's smoothed share
of the buyer's purchases times the model's share of that brand's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct

from forecourt.operators.facts import with_normalized_names
from forecourt.operators.joins import join_group_aggregates
from forecourt.operators.ordering import top_per_group
from forecourt.workspace import checkpoint

NUM_RECOMMENDATIONS = 5
# Weight of the global popularity prior, as an equivalent number of the buyer's own purchases.
PRIOR_PURCHASES = 1.5


def recommend_models(sales: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the `top_n` likeliest models per buyer in `sales`, which needs `brand` and `model`.

    The top results are always bestsellers, either overall or within a brand the buyer has
    purchased, so only those candidates are scored.
    """
    purchases = checkpoint(
        with_normalized_names(sales).select("buyer_id", "brand", "model")
    )
    model_sales = checkpoint(
        purchases.groupBy("brand", "model").agg(count("*").alias("sold"))
    )
    sales_order = [desc("sold"), "brand", "model"]
    prior = col("sold") * PRIOR_PURCHASES / max(purchases.count(), 1)

    brand_sales = model_sales.groupBy("brand").agg(F.sum("sold").alias("brand_sold"))
    top_by_brand = top_per_group(
        model_sales, ["brand"], sales_order, top_n, "place"
    ).join(brand_sales, "brand")
    buyer_brand_counts = purchases.groupBy("buyer_id", "brand").agg(
        count("*").alias("bought")
    )
    personalized_score = col("bought") * col("sold") / col("brand_sold") + prior
    brand_candidates = join_group_aggregates(
        buyer_brand_counts, top_by_brand, ["brand"]
    ).select("buyer_id", "brand", "model", personalized_score.alias("score"))

    bestsellers = model_sales.orderBy(*sales_order).limit(top_n)
    bestseller_list = bestsellers.agg(
        collect_list(struct("brand", "model", prior.alias("score")))
    )
    global_candidates = (
        purchases.select("buyer_id")
        .distinct()
        .withColumn("bestsellers", bestseller_list.scalar())
        .select("buyer_id", inline("bestsellers"))
    )

    scored = (
        brand_candidates.unionByName(global_candidates)
        .groupBy("buyer_id", "brand", "model")
        .agg(F.max("score").alias("score"))
    )
    score_order = [desc("score"), "brand", "model"]
    recommendations = top_per_group(
        scored, ["buyer_id"], score_order, top_n, "pick_rank"
    )
    return recommendations.select("buyer_id", "pick_rank", "brand", "model")
