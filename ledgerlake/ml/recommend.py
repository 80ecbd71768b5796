"""Offer recommendations from unrated user-offer interactions.

Interactions are counted per (user, offer) and fed to Spark ML's ALS in
implicit-feedback mode (Hu, Koren and Volinsky, ICDM 2008). Text ids are
mapped to dense integer ids by their order, with DataFrame operations only: no id
dictionary is collected on the driver, and the mapping is the same on every run.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType

from ledgerlake.workspace import new_work_dir

INTERACTIONS_SCHEMA = StructType([
    StructField("user_id", StringType(), True),
    StructField("item_id", StringType(), True),
    StructField("ts", LongType(), True),
])


def import_interactions(df: DataFrame) -> DataFrame:
    """Validate the three-field schema and drop rows with any field missing.

    Values are kept as given (no trimming or case change); repeated rows are
    kept, each being a separate interaction.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in ("user_id", "item_id"):
        if not isinstance(types.get(name), StringType):
            raise ValueError(f"interactions.{name} must be text, found {types.get(name)}")
    if not isinstance(types.get("ts"), IntegralType):
        raise ValueError(f"interactions.ts must be whole epoch seconds, found {types.get('ts')}")
    return (df.select("user_id", "item_id", F.col("ts").cast("long").alias("ts"))
            .dropna(subset=["user_id", "item_id", "ts"]))


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV (USER_ID, ITEM_ID, TIMESTAMP) read against the fixed schema."""
    return import_interactions(spark.read.schema(INTERACTIONS_SCHEMA).option("header", True)
                               .option("mode", "DROPMALFORMED").csv(path))


def index_ids(df: DataFrame, col: str, idx: str, folder: str) -> DataFrame:
    """Dense integer ids for the distinct values of ``col``, in their order.

    The sorted distinct values are written once; each file's rows are then numbered
    and shifted by the rows of the files before, so no task sees all values.
    """
    path = f"{folder}/distinct_{col}"
    df.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col).write.parquet(path)
    values = df.sparkSession.read.parquet(path).withColumn("file", F.input_file_name())
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = (values.groupBy("file").agg(F.count("*").alias("n"), F.min(col).alias("first"))
              .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("file").orderBy(col)) - 1
    indexed = (values.withColumn("place", place).join(starts, "file")
               .select(col, (F.col("start") + F.col("place")).cast("int").alias(idx)))
    indexed.write.parquet(f"{folder}/{idx}")
    return df.sparkSession.read.parquet(f"{folder}/{idx}")


class Recommender:
    """A fitted ALS model with its id mappings."""

    def __init__(self, model: ALSModel, users: DataFrame, items: DataFrame):
        self.model, self.users, self.items = model, users, items

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/als")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.items.write.mode("overwrite").parquet(f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                   spark.read.parquet(f"{path}/items"))

    def item_factors(self) -> DataFrame:
        return (self.model.itemFactors.withColumnRenamed("id", "item_idx")
                .join(self.items, "item_idx").select("item_id", "features"))

    def recommend(self, users: DataFrame, n: int = 10) -> DataFrame:
        """user_id, rank (1 = best), item_id, score for each requested user."""
        subset = users.select("user_id").distinct().join(self.users, "user_id") \
            .select(F.col("user_idx"))
        recs = self.model.recommendForUserSubset(subset, n)
        flat = recs.select("user_idx", F.posexplode("recommendations").alias("pos", "rec"))
        return (flat.join(self.users, "user_idx")
                .join(self.items, F.col("rec.item_idx") == F.col("item_idx"))
                .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                        "item_id", F.col("rec.rating").cast("double").alias("score")))


def fit(interactions: DataFrame, seed: int = 42, rank: int = 16, max_iter: int = 15,
        reg: float = 0.05, alpha: float = 20.0) -> Recommender:
    """Train implicit-feedback ALS on interaction counts per (user, offer)."""
    folder = new_work_dir(interactions.sparkSession, "recommender-ids")
    users = index_ids(interactions, "user_id", "user_idx", folder)
    items = index_ids(interactions, "item_id", "item_idx", folder)
    counts = (interactions.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
              .join(users, "user_id").join(items, "item_id")
              .select("user_idx", "item_idx", F.col("n").cast("float").alias("n")))
    als = ALS(userCol="user_idx", itemCol="item_idx", ratingCol="n", implicitPrefs=True,
              rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
              nonnegative=True, coldStartStrategy="drop")
    return Recommender(als.fit(counts), users, items)


def most_popular(interactions: DataFrame, n: int) -> DataFrame:
    """The ``n`` offers with the most interactions; among equals, the first by id."""
    return (interactions.groupBy("item_id").agg(F.count("*").alias("times"))
            .orderBy(F.desc("times"), "item_id").limit(n).select("item_id"))


def evaluate(interactions: DataFrame, split: int, n: int = 10, seed: int = 42) -> dict:
    """How many of ``n`` recommended offers users took later, against the most popular ones.

    A model learns from what happened before ``split`` (epoch seconds) and is tested on
    what happened from then on, for users who are in both parts. A user and an offer
    count once. Without such users, precisions are None.
    """
    before, later = interactions.filter(F.col("ts") < split), interactions.filter(F.col("ts") >= split)
    tested = later.select("user_id", "item_id").distinct().join(before.select("user_id").distinct(), "user_id", "left_semi")
    users = tested.select("user_id").distinct()
    count = users.count()
    if not count:
        return {"users": 0, "model_hits": 0, "popular_hits": 0, "model_precision": None, "popular_precision": None}
    model_hits = fit(before, seed=seed).recommend(users, n).join(tested, ["user_id", "item_id"], "left_semi").count()
    popular_hits = tested.join(most_popular(before, n), "item_id", "left_semi").count()
    return {"users": count, "model_hits": model_hits, "popular_hits": popular_hits,
            "model_precision": model_hits / (n * count), "popular_precision": popular_hits / (n * count)}
