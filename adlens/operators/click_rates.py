"""Click rates: learn from past ads how likely an ad is to be clicked, and score later impressions.

A logistic regression tells clicks from impressions by what both say about the ad and its surroundings.
Its odds are the number of clicks per impression, that is the click rate, so clicks need not be traced back
to their impressions. Rows that agree in all features are counted first: the model is fitted on the counts,
whose number follows the variety of ads rather than the length of the log.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.measures import measure_conditions
from adlens.functions.times import event_time
from adlens.operators.clicks import advertiser
from adlens.session import run_folder

FEATURES = ["advertisersid", "adplatformproviderid", "adspacetype", "client", "networkmannername", "ispname", "provincename", "hour"]
DIMS = 1 << 16


def _ads(log: DataFrame) -> DataFrame:
    """Effective impressions and clicks with a valid time, their features as text."""
    is_a = measure_conditions()
    own = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f"_{f}") for f in FEATURES if f != "hour"]
    return (log.where((is_a["impressions"] | is_a["clicks"]) & event_time().isNotNull())
            .select("sessionid", primary_user_id().alias("user_key"), advertiser(), event_time().alias("shown_at"),
                    is_a["clicks"].cast("double").alias("label"), F.substring("requestdate", 1, 10).alias("day"),
                    *own, F.substring("requestdate", 12, 2).alias("_hour")))


def click_rates(log: DataFrame, first_day: str, regularization: float = 1e-2) -> DataFrame:
    """(sessionid, user_key, advertisersid, shown_at, click_rate) for every effective impression from ``first_day`` on.

    Only impressions and clicks before ``first_day`` (yyyy-MM-dd) are learnt from, so no score depends on a later
    row. Rates lie between 0 and 1. If nothing was clicked before, all are 0; without earlier impressions they are null.
    """
    names = [f"_{f}" for f in FEATURES]
    ads, path = _ads(log), run_folder(log.sparkSession, "ad_counts")
    ads.where(F.col("day") < first_day).groupBy("label", *names).agg(F.count(F.lit(1)).cast("double").alias("n")).write.parquet(path)
    counts = log.sparkSession.read.parquet(path)
    past = {r.label for r in counts.select("label").distinct().collect()}
    later = ads.where((F.col("day") >= first_day) & (F.col("label") == 0)).drop("label")
    if past == {0.0, 1.0}:
        hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=DIMS)
        model = LogisticRegression(weightCol="n", regParam=regularization, standardization=False).fit(hasher.transform(counts))
        later = model.transform(hasher.transform(later))
        clicked = F.get(vector_to_array("probability"), F.lit(1))
        rate = F.when(clicked < 0.5, clicked / (1 - clicked)).otherwise(1.0)
    else:
        rate = F.lit(0.0 if 0.0 in past else None).cast("double")
    return later.select("sessionid", "user_key", "advertisersid", "shown_at", rate.alias("click_rate"))
