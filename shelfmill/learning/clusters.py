"""Unsupervised clustering of shops into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfmill.learning.factorization import embed
from shelfmill.learning.features import build_shop_features
from shelfmill.sources.scratch import materialize_with_metrics

# Separating k clusters takes about k dimensions; the extra ones capture components common to all shops.
_EXTRA_DIMENSIONS = 8


def cluster_shops(word_counts: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Run k-means on latent semantic vectors of the word counts and return ``(shop_id, word_count, cluster_no)``.

    Most shops share too few words to be compared directly; the embedding places related words close together.
    """
    vectors = embed(
        build_shop_features(word_counts), k + _EXTRA_DIMENSIONS, seed=seed
    ).toDF("shop_id", "vector")
    embeddings = vectors.join(
        word_counts.groupBy("shop_id").agg(F.sum("cnt").alias("word_count")), "shop_id"
    )
    shops, metrics = materialize_with_metrics(embeddings, shops=count("*"))
    if metrics["shops"] < 2:
        return shops.select("shop_id", "word_count", lit(0).alias("cluster_no"))
    features = shops.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=k, seed=seed, tol=0.005, predictionCol="cluster_no").fit(features)
    return model.transform(features).select("shop_id", "word_count", "cluster_no")
