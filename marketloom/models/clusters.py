"""K-means clustering of companies by investment style."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from marketloom.operators.factors import filter_finite
from marketloom.operators.ordering import RankSpec, with_average_ranks
from marketloom.runtime import materialize


def assign_style_clusters(
    companies: DataFrame, factors: Sequence[str], cluster_count: int, seed: int
) -> DataFrame:
    """Return percentile ranks (``<factor>_share``) and a ``cluster_no`` for each company with finite ``factors``.

    Unlike raw values, percentile ranks put all factors on one scale and stop outliers from skewing the centroids.
    """
    rank_specs = {f"{factor}_share": RankSpec(factor) for factor in factors}
    factor_values = filter_finite(companies, factors).select("company_id", *factors)
    company_count = factor_values.count()
    ranked = with_average_ranks(factor_values, ["company_id"], rank_specs)
    percentiles = materialize(
        ranked.select(
            "company_id",
            *((col(name) / max(company_count, 1)).alias(name) for name in rank_specs),
        )
    )
    if company_count == 0:
        return percentiles.withColumn("cluster_no", lit(0))

    features_df = percentiles.withColumn(
        "features", array_to_vector(array(*rank_specs))
    )
    model = KMeans(
        k=cluster_count, seed=seed, maxIter=25, tol=0.005, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
