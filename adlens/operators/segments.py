"""Audience segments: users grouped by the similarity of their tag profiles.

Each user's profile becomes a sparse vector: every tag is hashed into one of ``dims``
slots and contributes the number of binary digits of its weight, so a few heavy tags (or
a placeholder user's huge counts) do not swamp the rest. Vectors are scaled to unit
length, which makes k-means on them group users by cosine similarity.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEGMENTS = 8
DEFAULT_DIMS = 1 << 17


def profile_vectors(profiles: DataFrame, dims: int = DEFAULT_DIMS) -> DataFrame:
    """(user_key, features): hashed, damped, unit-length tag vectors."""
    repeats = F.length(F.bin(F.greatest("weight", F.lit(1)))).cast("int")
    tags = profiles.groupBy("user_key").agg(F.flatten(F.collect_list(F.array_repeat("tag", repeats))).alias("tags"))
    counted = HashingTF(numFeatures=dims, inputCol="tags", outputCol="raw").transform(tags)
    return Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(counted).select("user_key", "features")


def segment_users(profiles: DataFrame, k: int = DEFAULT_SEGMENTS, dims: int = DEFAULT_DIMS,
                  seed: int = 42, max_iter: int = 30) -> DataFrame:
    """(user_key, segment): each user's k-means segment over its tag profile."""
    vectors = profile_vectors(profiles, dims)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("user_key", F.col("segment").cast("int").alias("segment"))
