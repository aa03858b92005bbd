"""Embedders and the Spark functions that run them on executors.

An embedder is a picklable object with a ``name``, a ``dim`` and an
``embed(texts)`` method that maps a list of strings (or None) to a list of
float32 vectors (or None).  Spark ships it to the Python workers, where it is
called once per Arrow batch, never once per row.

Two embedders are provided:

* :class:`HashingTrigramEmbedder` - a deterministic stand-in for a neural
  model.  It hashes lower-cased character trigrams of every alphanumeric token
  into a signed count vector and scales it to unit length, so texts that share
  spelling land close together.  It needs no weights or network.
* :class:`RemoteEmbedder` - posts batches of texts to a model server's
  ``/api/embed`` endpoint, with an optional bearer token read from the
  environment, bounded retries and a timeout.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

VECTOR_TYPE = T.ArrayType(T.FloatType())

# Token pattern and trigram alphabet of the hashing embedder: tokens are runs of
# ASCII letters and digits, lower-cased and wrapped in '#'.
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_ALPHABET = "#0123456789abcdefghijklmnopqrstuvwxyz"
_BASE = len(_ALPHABET)
_CODES = np.full(256, 0, dtype=np.int64)
for _i, _c in enumerate(_ALPHABET):
    _CODES[ord(_c)] = _i
    _CODES[ord(_c.upper())] = _i

_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _trigram_tables(dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Component and sign of every possible trigram, from the MD5 rule."""
    if dim not in _TABLES:
        n = _BASE**3
        comp = np.empty(n, dtype=np.int64)
        sign = np.empty(n, dtype=np.float64)
        for tri in range(n):
            gram = _ALPHABET[tri // (_BASE * _BASE)] + _ALPHABET[(tri // _BASE) % _BASE] + _ALPHABET[tri % _BASE]
            h = int(hashlib.md5(gram.encode("ascii")).hexdigest()[:8], 16)
            comp[tri] = h % dim
            sign[tri] = 1.0 if (h // dim) % 2 == 0 else -1.0
        _TABLES[dim] = (comp, sign)
    return _TABLES[dim]


class HashingTrigramEmbedder:
    """Signed feature hashing of character trigrams (Weinberger et al., 2009).

    For every token matching ``[A-Za-z0-9]+`` in the whole text, the token is
    lower-cased and wrapped in ``#``; each of its character trigrams ``g`` adds
    +1 to component ``h % dim`` when ``h // dim`` is even and -1 otherwise,
    where ``h`` is the first eight hex digits of ``md5(g)``.  The count vector is
    divided by its Euclidean norm in double precision and stored as float32; a
    text without letters or digits gives the zero vector.
    """

    def __init__(self, dim: int = 1024):
        self.dim = int(dim)
        self.name = f"hashing-trigram-{self.dim}"

    def embed_one(self, text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        comp, sign = _trigram_tables(self.dim)
        tokens = _TOKEN.findall(text)
        if not tokens:
            return np.zeros(self.dim, dtype=np.float32)
        joined = "#" + "##".join(tokens) + "#"
        codes = _CODES[np.frombuffer(joined.encode("ascii"), dtype=np.uint8)]
        middle = codes[1:-1]
        tri = (codes[:-2] * _BASE + middle) * _BASE + codes[2:]
        # A '#' in the middle only occurs across two tokens, never inside one.
        tri = tri[middle != 0]
        counts = np.bincount(comp[tri], weights=sign[tri], minlength=self.dim)
        norm = float(np.sqrt(np.dot(counts, counts)))
        if norm > 0.0:
            counts = counts / norm
        return counts.astype(np.float32)

    def embed(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        return [self.embed_one(t) for t in texts]


class RemoteEmbedder:
    """Embeddings from a model server over HTTP, in batches.

    Posts ``{"model": model, "input": [texts]}`` to ``{host}/api/embed`` and
    reads ``embeddings`` from the reply.  The bearer token, if any, is read on
    the executor from the environment variable ``token_env``.  ``transport``
    replaces the HTTP call, for tests and custom clients.
    """

    def __init__(
        self,
        host: str,
        model: str,
        dim: int = 1024,
        token_env: str | None = None,
        batch_size: int = 32,
        timeout: float = 60.0,
        retries: int = 3,
        transport: Callable[[str, bytes, dict], bytes] | None = None,
        max_parallel_tasks: int | None = None,
    ):
        self.host = host.rstrip("/")
        self.model = model
        self.dim = int(dim)
        self.name = f"{model}@{self.host}"
        self.token_env = token_env
        self.batch_size = int(batch_size)
        self.timeout = float(timeout)
        self.retries = int(retries)
        self.transport = transport
        # Rows are spread over at most this many tasks before embedding, which
        # bounds the number of requests the model server sees at once.
        self.max_parallel_tasks = max_parallel_tasks

    def _post(self, body: bytes, headers: dict) -> bytes:
        if self.transport is not None:
            return self.transport(f"{self.host}/api/embed", body, headers)
        request = urllib.request.Request(f"{self.host}/api/embed", data=body, headers=headers, method="POST")
        with urllib.request.urlopen(request, timeout=self.timeout) as reply:
            return reply.read()

    def _embed_batch(self, texts: list[str]) -> list[np.ndarray]:
        headers = {"Content-Type": "application/json"}
        token = os.environ.get(self.token_env) if self.token_env else None
        if token:
            headers["Authorization"] = f"Bearer {token}"
        body = json.dumps({"model": self.model, "input": texts}).encode("utf-8")
        for attempt in range(self.retries + 1):
            try:
                reply = json.loads(self._post(body, headers))
                break
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(min(2.0**attempt, 30.0))
        vectors = [np.asarray(v, dtype=np.float32) for v in reply["embeddings"]]
        if len(vectors) != len(texts):
            raise ValueError(f"model returned {len(vectors)} vectors for {len(texts)} texts")
        for v in vectors:
            if v.shape != (self.dim,):
                raise ValueError(f"model returned a vector of length {v.shape[0]}, expected {self.dim}")
        return vectors

    def embed(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        out: list[np.ndarray | None] = [None] * len(texts)
        present = [i for i, t in enumerate(texts) if t is not None]
        for start in range(0, len(present), self.batch_size):
            chunk = present[start : start + self.batch_size]
            for i, v in zip(chunk, self._embed_batch([texts[i] for i in chunk])):
                out[i] = v
        return out


class SentenceModelEmbedder:
    """A local multilingual sentence-embedding model run on executors.

    Loads an ONNX export of the model with its tokenizer once per Python
    worker.  ``model_path`` and ``tokenizer_path`` must be visible on every
    executor; the model's output is mean-pooled over tokens and scaled to unit
    length.  A text of more than ``max_tokens`` tokens is read in consecutive
    windows, and the mean is taken over the tokens of all of them.
    """

    def __init__(self, model_path: str, tokenizer_path: str, dim: int = 1024, max_tokens: int = 8192, batch_size: int = 16):
        self.model_path = model_path
        self.tokenizer_path = tokenizer_path
        self.dim = int(dim)
        self.max_tokens = int(max_tokens)
        self.batch_size = int(batch_size)
        self.name = f"onnx:{os.path.basename(model_path)}"
        self._session = None
        self._tokenizer = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_session"] = None
        state["_tokenizer"] = None
        return state

    def _load(self):
        if self._session is None:
            import onnxruntime
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self.tokenizer_path)
            self._tokenizer.enable_truncation(self.max_tokens)
            self._tokenizer.no_padding()
            self._session = onnxruntime.InferenceSession(self.model_path)

    def embed(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        self._load()
        out: list[np.ndarray | None] = [None] * len(texts)
        for i, text in enumerate(texts):
            if text is not None:
                out[i] = np.zeros(self.dim)
        windows = self._windows(texts)
        while batch := list(itertools.islice(windows, self.batch_size)):
            longest = max(len(ids) for _, ids in batch)
            ids, mask = np.zeros((2, len(batch), longest), dtype=np.int64)
            for row, (_, tokens) in enumerate(batch):
                ids[row, : len(tokens)] = tokens
                mask[row, : len(tokens)] = 1
            hidden = self._session.run(None, {"input_ids": ids, "attention_mask": mask})[0]
            if hidden.shape[2] != self.dim:
                raise ValueError(f"model returned a vector of length {hidden.shape[2]}, expected {self.dim}")
            for (i, _), total in zip(batch, (hidden * mask[:, :, None]).sum(axis=1)):
                out[i] += total
        # The mean and the sum over tokens point the same way, so scaling to unit length makes them equal.
        return [None if v is None else (v / (np.linalg.norm(v) or 1.0)).astype(np.float32) for v in out]

    def _windows(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list[int]]]:
        """``(number of the text, token ids)`` of each window of each text."""
        for i, text in enumerate(texts):
            if text is not None:
                first = self._tokenizer.encode(text)
                yield from ((i, window.ids) for window in (first, *first.overflowing) if window.ids)


def default_embedder(dim: int = 1024) -> HashingTrigramEmbedder:
    return HashingTrigramEmbedder(dim)


def embedding_udf(embedder) -> Callable[[Column], Column]:
    """A vectorised Spark function ``text -> array<float>`` backed by ``embedder``.

    The embedder is pickled once into the UDF and used for whole Arrow
    batches.  The function is marked non-deterministic so that the optimizer
    neither duplicates nor re-orders it around filters, which would call the
    model twice for a row.
    """

    @F.pandas_udf(VECTOR_TYPE)
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.tolist()
            yield pd.Series(embedder.embed([None if v is None else str(v) for v in values]), dtype=object)

    return embed.asNondeterministic()


def _spread(df: DataFrame, embedder) -> DataFrame:
    """Deal the rows out evenly: small inputs arrive in few partitions, and embedding costs far more than moving texts."""
    tasks = getattr(embedder, "max_parallel_tasks", None) or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartition(int(tasks))


def embed_column(df: DataFrame, text_col: str, out_col: str, embedder) -> DataFrame:
    """Add ``out_col`` = embedding of ``text_col`` for every row of ``df``."""
    from vectorlane.session import ship_library

    ship_library(df.sparkSession)
    df = _spread(df, embedder)
    return df.withColumn(out_col, embedding_udf(embedder)(F.col(text_col)))


def embed_columns(df: DataFrame, columns: dict[str, str], embedder) -> DataFrame:
    """Add one embedding column per ``{out_col: text_col}`` entry, in one projection."""
    from vectorlane.session import ship_library

    ship_library(df.sparkSession)
    df = _spread(df, embedder)
    fn = embedding_udf(embedder)
    return df.select("*", *[fn(F.col(src)).alias(dst) for dst, src in columns.items()])


def hashing_embedding_sql(texts_sql: str, name: str = "emb", dim: int = 1024) -> str:
    """DuckDB common table expressions computing the hashing embedding of a set of texts.

    ``texts_sql`` selects one text column; the last expression, ``name``, holds
    ``(txt, vec)`` for every distinct non-NULL text, with the same float32
    values as :class:`HashingTrigramEmbedder`.  Used as reference SQL in tests.
    """
    return f"""{name}_texts AS (SELECT DISTINCT txt FROM ({texts_sql}) AS s(txt) WHERE txt IS NOT NULL),
{name}_tokens AS (SELECT txt, unnest(regexp_extract_all(txt, '[A-Za-z0-9]+')) AS tok FROM {name}_texts),
{name}_grams AS (
    SELECT txt, unnest(list_transform(range(1, length(tok) + 1), lambda i: substr('#' || lower(tok) || '#', i, 3))) AS g
    FROM {name}_tokens),
{name}_hashes AS (SELECT txt, CAST('0x' || substr(md5(g), 1, 8) AS BIGINT) AS h FROM {name}_grams),
{name}_counts AS (
    SELECT txt, h % {dim} AS c, sum(CASE WHEN (h // {dim}) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM {name}_hashes GROUP BY txt, h % {dim}),
{name}_norms AS (SELECT txt, sqrt(sum(CAST(v AS DOUBLE) * CAST(v AS DOUBLE))) AS n FROM {name}_counts GROUP BY txt),
{name}_dense AS (
    SELECT t.txt, d.c,
        CAST(CASE WHEN coalesce(nr.n, 0) > 0 THEN CAST(coalesce(ct.v, 0) AS DOUBLE) / nr.n ELSE 0 END AS FLOAT) AS x
    FROM {name}_texts t CROSS JOIN range({dim}) AS d(c)
    LEFT JOIN {name}_counts ct ON ct.txt = t.txt AND ct.c = d.c
    LEFT JOIN {name}_norms nr ON nr.txt = t.txt),
{name} AS (SELECT txt, list(x ORDER BY c) AS vec FROM {name}_dense GROUP BY txt)"""
