"""The topic report equals counts and means taken directly."""

import os
from collections import Counter

import numpy as np

from vectorlane.functions.embedding import HashingTrigramEmbedder
from vectorlane.plans.topics import topic_demand_report


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_counts_and_names(spark, workdir):
    embedder = HashingTrigramEmbedder(64)
    vector = lambda text: [float(x) for x in embedder.embed_one(text)]
    # Made-up ids: the first two start the topics, the third is a copy of the first.
    texts = {"1": "forest tree", "2": "silver coin", "3": "forest tree", "4": "forest trees", "5": "silver coins", "6": None}
    words = ["forest", "tree", "silver", "coin", "river"]
    prompts = [(1, "rmes", "a forest"), (1, "rmes", "a forest"), (2, "rmes", "a forest"), (3, "rmes", "coin"), (4, "mtg", "coin"), (5, "rmes", None)]
    write(spark, workdir, "article_emb", [(i, t and vector(t)) for i, t in texts.items()], "pageid string, embedding array<float>")
    write(spark, workdir, "word_emb", [*((w, vector(w)) for w in words), ("none", None)], "word string, embedding array<float>")
    write(spark, workdir, "search_prompts", prompts, "query_id long, target string, prompt string")

    rows = {r.topic: r for r in topic_demand_report(spark, workdir, embedder, topics=2, words_per_topic=2).collect()}
    topic = {"1": 0, "3": 0, "4": 0, "2": 1, "5": 1}
    assert {t: r.articles for t, r in rows.items()} == Counter(topic.values())
    assert {t: r.requests for t, r in rows.items()} == {0: 2, 1: 1}
    for t, row in rows.items():
        mean = np.mean([vector(texts[i]) for i in topic if topic[i] == t], axis=0)
        distance = {w: round(float(np.linalg.norm(np.array(vector(w)) - mean)), 6) for w in words}
        assert row.words == sorted(words, key=lambda w: (distance[w], w))[:2]


def test_empty_tables(spark, workdir):
    write(spark, workdir, "article_emb", [], "pageid string, embedding array<float>")
    write(spark, workdir, "word_emb", [], "word string, embedding array<float>")
    write(spark, workdir, "search_prompts", [], "query_id long, target string, prompt string")
    assert topic_demand_report(spark, workdir).count() == 0
