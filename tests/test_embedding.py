import hashlib
import json
import re

import numpy as np
import pytest

from vectorlane.functions.embedding import HashingTrigramEmbedder, RemoteEmbedder, SentenceModelEmbedder, embed_column
from vectorlane.plans.embedding_jobs import embed_texts


def brute_force(text, dim):
    """The hashing rule spelled out one trigram at a time."""
    v = np.zeros(dim)
    for token in re.findall(r"[A-Za-z0-9]+", text):
        word = "#" + token.lower() + "#"
        for i in range(len(word) - 2):
            h = int(hashlib.md5(word[i : i + 3].encode()).hexdigest()[:8], 16)
            v[h % dim] += 1.0 if (h // dim) % 2 == 0 else -1.0
    n = np.sqrt((v * v).sum())
    return (v / n if n > 0 else v).astype(np.float32)


ODD_TEXTS = [
    "",
    "   ",
    "!!! ???",
    "a",
    "Cat cat CAT",
    "İstanbul ﬁne café naïve",  # non-ASCII letters split tokens
    "x1 2y zz9 0",
    "line one\r\nline two\ttabbed",
    "word " * 5000,
]


@pytest.mark.parametrize("dim", [64, 1024])
def test_hashing_matches_the_rule(dim):
    e = HashingTrigramEmbedder(dim)
    for text in ODD_TEXTS:
        np.testing.assert_array_equal(e.embed_one(text), brute_force(text, dim))


def test_hashing_properties():
    e = HashingTrigramEmbedder(1024)
    assert e.embed_one(None) is None
    assert not e.embed_one("...").any()
    v = e.embed_one("The quick brown fox")
    assert v.dtype == np.float32 and v.shape == (1024,)
    assert abs(float(np.linalg.norm(v.astype(np.float64))) - 1.0) < 1e-6
    np.testing.assert_array_equal(e.embed_one("Fox"), e.embed_one("fox"))
    long_text = "alpha " * 100 + "omega"
    assert not np.array_equal(e.embed_one(long_text), e.embed_one("alpha " * 100))


def test_embed_column_in_spark(spark):
    e = HashingTrigramEmbedder(64)
    df = spark.createDataFrame([(1, "hello world"), (2, None), (3, "")], "id int, text string")
    rows = {r.id: r.v for r in embed_column(df, "text", "v", e).collect()}
    assert rows[2] is None
    assert rows[3] == [0.0] * 64
    np.testing.assert_allclose(rows[1], e.embed_one("hello world"))


class FakeServer:
    """Stands in for a model endpoint; the token below is made up for the test."""

    def __init__(self, dim, fail_first=0):
        self.dim = dim
        self.calls = []
        self.fail_first = fail_first

    def __call__(self, url, body, headers):
        self.calls.append((url, json.loads(body), headers))
        if self.fail_first:
            self.fail_first -= 1
            raise OSError("temporary failure")
        inputs = json.loads(body)["input"]
        return json.dumps({"embeddings": [[float(len(t))] * self.dim for t in inputs]}).encode()


def test_remote_embedder_batches_and_token(monkeypatch):
    monkeypatch.setenv("EMBED_TOKEN_FOR_TEST", "made-up-token")
    server = FakeServer(4, fail_first=1)
    e = RemoteEmbedder("http://model.invalid", "some-model", dim=4, token_env="EMBED_TOKEN_FOR_TEST", batch_size=2, retries=2, transport=server)
    e.retries = 2
    out = e.embed(["a", None, "bbb", "cc", "d"])
    assert out[1] is None
    assert [v[0] for i, v in enumerate(out) if i != 1] == [1.0, 3.0, 2.0, 1.0]
    bodies = [c[1] for c in server.calls]
    assert all(b["model"] == "some-model" for b in bodies)
    assert max(len(b["input"]) for b in bodies) <= 2
    assert server.calls[0][0] == "http://model.invalid/api/embed"
    assert server.calls[-1][2]["Authorization"] == "Bearer made-up-token"


def test_remote_embedder_rejects_wrong_length():
    server = FakeServer(3)
    e = RemoteEmbedder("http://model.invalid", "m", dim=4, transport=server, retries=0)
    with pytest.raises(ValueError):
        e.embed(["abc"])


def test_sql_form_of_the_embedder_matches():
    import duckdb
    from hypothesis import given, settings, strategies as st

    from vectorlane.functions.embedding import hashing_embedding_sql

    model = HashingTrigramEmbedder(1024)

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.text(min_size=0, max_size=80), min_size=1, max_size=5))
    def check(texts):
        con = duckdb.connect()
        con.execute("CREATE TABLE t(s VARCHAR)")
        con.executemany("INSERT INTO t VALUES (?)", [(x,) for x in texts])
        rows = con.execute("WITH " + hashing_embedding_sql("SELECT s FROM t") + " SELECT txt, vec FROM emb").fetchall()
        for text, vec in rows:
            np.testing.assert_array_equal(np.asarray(vec, dtype=np.float32), model.embed_one(text))

    check()


def test_local_model_reads_texts_longer_than_its_window(tmp_path, monkeypatch):
    # A made-up model: the vector of a token marks its id, so a text's vector counts its tokens.
    import onnxruntime
    from tokenizers import Tokenizer, models, pre_tokenizers

    class CountingModel:
        def __init__(self, path):
            pass

        def run(self, names, inputs):
            assert inputs["input_ids"].shape[0] <= 2 and inputs["input_ids"].shape[1] <= 3
            return [np.eye(4, dtype=np.float32)[inputs["input_ids"]]]

    monkeypatch.setattr(onnxruntime, "InferenceSession", CountingModel)
    tokenizer = Tokenizer(models.WordLevel({"a": 0, "b": 1, "c": 2, "d": 3}, unk_token="a"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    embedder = SentenceModelEmbedder("model", str(tmp_path / "words.json"), dim=4, max_tokens=3, batch_size=2)
    texts = ["a b c d d d d d", None, "", "b", "c c a"]
    counts = np.array([[1, 1, 1, 5], [0, 0, 0, 0], [0, 1, 0, 0], [1, 0, 2, 0]])
    found = embedder.embed(texts)
    assert found[1] is None
    expected = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    np.testing.assert_allclose([v for v in found if v is not None], expected, rtol=1e-6)


def test_texts_are_joined_without_passing_through_the_driver(spark, tiny):
    joined = embed_texts(spark, tiny, HashingTrigramEmbedder(8))
    assert joined.collect()
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
