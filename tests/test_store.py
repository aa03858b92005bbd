import os
import sys
import tempfile
import uuid

import numpy as np
import pytest
from pyspark import cloudpickle

from vectorlane.functions.embedding import HashingTrigramEmbedder
from vectorlane.store.spec import ARTICLE_EMB, WORD_EMB

# The embedders below are defined here and must reach the executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggedCalls(HashingTrigramEmbedder):
    """Notes in a folder how many texts each call embedded, and in which process."""

    def __init__(self, folder):
        super().__init__(1024)
        self.folder = folder

    def embed(self, texts):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            out.write(f"{os.getpid()} {len(texts)}")
        return [self.embed_one(t) for t in texts]

    def calls(self):
        return [tuple(map(int, open(os.path.join(self.folder, f)).read().split())) for f in os.listdir(self.folder)]


class NoCalls:
    """The same model as the loads below use, failing if it is ever asked for a vector."""

    dim = 1024
    name = "hashing-trigram-1024"

    def embed(self, texts):
        raise AssertionError(f"model called for {len(texts)} texts")


SMALL = HashingTrigramEmbedder(1024)

DICTIONARY = "line_no long, word string, pos string, definition string"


def dictionary(spark, rows):
    return spark.createDataFrame(rows, DICTIONARY)


CARDS = "uuid string, name string, language string, type string, manaCost string, manaValue double, text string"


class StopAfterFirst(RuntimeError):
    pass


class ShortVectors(HashingTrigramEmbedder):
    """Gives one text a vector of the wrong length."""

    def embed(self, texts):
        return [self.embed_one(t)[: 3 if t.startswith("bad") else None] for t in texts]


def test_only_words_may_lose_trailing_spaces(spark):
    from vectorlane.store import spec

    vector = [0.0] * 1024
    word = spark.createDataFrame([("w" * 30 + "  ", "fr", vector)], "word string, language string, embedding array<float>")
    assert spec.normalize(word, spec.WORD_EMB).first().word == "w" * 30
    article = spark.createDataFrame([("s1234 ", vector)], "pageid string, embedding array<float>")
    assert spec.violations(spec.normalize(article, spec.ARTICLE_EMB), spec.ARTICLE_EMB).count() == 1
