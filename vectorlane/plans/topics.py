"""What the article collection covers, compared with what people ask for."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import default_embedder
from vectorlane.operators.kmeans import kmeans
from vectorlane.operators.nearest_groups import nearest_groups
from vectorlane.plans.search import distinct_requests, embed_prompt_texts
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table


def topic_demand_report(
    spark: SparkSession, data_dir: str, embedder=None, topics: int = 16, max_steps: int = 20, words_per_topic: int = 10
) -> DataFrame:
    """Per topic, how many articles it has and how many requests have their nearest article in it.

    Topics are k-means clusters of the stored article vectors.  Each is named by the
    French words nearest to the mean of its vectors, or to its centroid if it lost
    them all.  A prompt is searched once, however many requests repeat it.
    """
    articles = read_table(spark, data_dir, "article_emb", ["pageid", "embedding"]).where(F.col("embedding").isNotNull())
    assigned, centroids = kmeans(articles, "pageid", "embedding", k=topics, max_steps=max_steps)
    members = materialize(assigned.select("pageid", F.col("cluster").alias("topic")))
    # One row a topic: their number is fixed, so they are small enough for the driver.
    every = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "topic int, centroid array<double>")
    means = articles.join(members, "pageid").groupBy("topic").agg(
        F.count("*").alias("articles"), vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias("mean")
    )
    centres = materialize(every.join(means, "topic", "left").select("topic", F.coalesce("articles", F.lit(0)).alias("articles"), F.coalesce("mean", "centroid").alias("centre")))

    words = nearest_groups(
        read_table(spark, data_dir, "word_emb", ["word", "embedding"]), centres, k=words_per_topic,
        group="word", member="word", vector="embedding", query_key="topic", query_vector="centre",
    )
    names = words.groupBy("_query").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("named"))

    requests = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "target"]).where("target = 'rmes'"))
    asked = requests.groupBy("prompt").agg(F.count("*").alias("requests"))
    nearest = nearest_groups(
        articles, embed_prompt_texts(requests, embedder or default_embedder()), k=1,
        group="pageid", member="pageid", vector="embedding", query_key="prompt", query_vector="_qvec",
    )
    demand = nearest.join(asked, F.col("_query") == F.col("prompt")).join(members, "pageid").groupBy("topic").agg(F.sum("requests").alias("requests"))
    return centres.join(demand, "topic", "left").join(names, F.col("topic") == F.col("_query"), "left").select(
        "topic", "articles", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("named.word", F.array().cast("array<string>")).alias("words")
    )
