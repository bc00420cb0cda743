"""Embedding texts with a pluggable encoder, and a TF-IDF fallback.

An encoder is any picklable callable ``encode(texts: list[str]) ->
sequence of vectors``, or a zero-argument factory that returns one, so that
a model can be loaded once per task instead of once per row.  Texts are sent
in batches; a failed batch is retried with growing pauses, and texts that
still fail get a zero vector and ``embed_failed = true`` rather than failing
the job.  The result should be written out before reuse, since re-running an
external encoder is costly and may not be deterministic.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from folio.session import ship_code
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators import tfidf

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]

_TOKEN = re.compile(r"[^\W_][\w]+|_\w+", re.UNICODE)


class HashingEncoder:
    """A deterministic, offline text encoder: signed feature hashing of tokens.

    Each lower-cased token of two or more word characters adds ±1 to one of
    ``dim`` slots chosen by an MD5 of the token; the vector is L2-normalised.
    It stands in for a remote embedding model wherever none is reachable.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            for tok in re.findall(r"\w\w+", (text or "").lower()):
                h = int.from_bytes(hashlib.md5(tok.encode("utf-8")).digest()[:8], "little")
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 == 0 else -1.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
        return out


def _resolve(encoder) -> Encoder:
    if isinstance(encoder, type):
        return encoder()
    return encoder


def _encode_partition(
    encoder, dim: int, batch_size: int, attempts: int, backoff: float, id_col: str, text_col: str
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = _resolve(encoder)
        for pdf in batches:
            texts = pdf[text_col].fillna("").astype(str).tolist()
            vecs: list[list[float]] = []
            failed: list[bool] = []
            for s in range(0, len(texts), batch_size):
                chunk = texts[s : s + batch_size]
                result = None
                for attempt in range(attempts):
                    try:
                        result = np.asarray(enc(chunk), dtype=np.float32)
                        if result.shape != (len(chunk), dim):
                            fixed = np.zeros((len(chunk), dim), dtype=np.float32)
                            w = min(dim, result.shape[1] if result.ndim == 2 else 0)
                            if w:
                                fixed[:, :w] = result[:, :w]
                            result = fixed
                        break
                    except Exception:
                        result = None
                        if attempt + 1 < attempts:
                            time.sleep(backoff * (2**attempt))
                if result is None:
                    vecs.extend([[0.0] * dim for _ in chunk])
                    failed.extend([True] * len(chunk))
                else:
                    vecs.extend(result.tolist())
                    failed.extend([False] * len(chunk))
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "embedding": vecs, "embed_failed": failed})

    return run


def embed_texts(
    docs: DataFrame,
    encoder=None,
    dim: int = 64,
    id_col: str = "book_id",
    text_col: str = "text",
    batch_size: int = 10,
    attempts: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """``(id, embedding array<float>, embed_failed)`` for every document.

    One encoder instance per task; concurrency is bounded by the number of
    partitions.  Three attempts with 1 s then 2 s pauses by default.
    """
    encoder = encoder if encoder is not None else HashingEncoder(dim)
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("embed_failed", T.BooleanType()),
        ]
    )
    ship_code()
    fn = _encode_partition(encoder, dim, batch_size, attempts, backoff, id_col, text_col)
    return docs.select(id_col, text_col).mapInPandas(fn, schema)


def encoder_available(encoder, probe_text: str = "probe") -> bool:
    """Call the encoder once on the driver with a one-word text."""
    try:
        out = np.asarray(_resolve(encoder)([probe_text]))
        return out.ndim == 2 and out.shape[0] == 1
    except Exception:
        return False


def dense_tfidf(postings: DataFrame, vocabulary: DataFrame, ids: DataFrame, id_col: str = "book_id") -> DataFrame:
    """Dense TF-IDF vectors over the vocabulary in term order (width = vocabulary size).

    The vocabulary is at most ``max_features`` terms, so its index is a
    broadcast table; each document gathers only its own postings.
    """
    from pyspark.sql import Window

    index = vocabulary.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("_i"))
    # One number (at most max_features) comes back to the driver to fix the width.
    width = int(vocabulary.count())
    none = F.array().cast("array<struct<_i:int,weight:float>>")
    weights = postings.join(F.broadcast(index), "term").select(id_col, F.struct("_i", F.col("weight").cast("float").alias("weight")).alias("_w"))
    cells = weights.groupBy(id_col).agg(F.array_sort(F.collect_list("_w")).alias("_cells"))
    zero = F.lit(0.0).cast("float")
    # Each weight follows the zeros since the one before it; the end of the vector closes the last gap.
    gaps = F.arrays_zip(F.col("_cells").alias("cell"), F.concat(F.array(F.lit(-1)), F.col("_cells._i")).alias("before"))
    filled = F.flatten(
        F.transform(
            gaps,
            lambda gap: F.concat(
                F.array_repeat(zero, F.coalesce(gap["cell"]["_i"], F.lit(width)) - gap["before"] - 1),
                F.when(gap["cell"].isNotNull(), F.array(gap["cell"]["weight"])).otherwise(F.array().cast("array<float>")),
            ),
        )
    )
    rows = ids.select(id_col).join(cells, id_col, "left").withColumn("_cells", F.coalesce("_cells", none))
    return rows.select(id_col, filled.alias("embedding"))


def embed_with_fallback(
    docs: DataFrame,
    encoder=None,
    dim: int = 64,
    id_col: str = "book_id",
    text_col: str = "text",
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Embed with the encoder, or with TF-IDF vectors for the whole job if it is unavailable.

    The choice is made once per job, so one table never mixes vector spaces;
    ``embedding_method`` records it.
    """
    encoder = encoder if encoder is not None else HashingEncoder(dim)
    if encoder_available(encoder):
        out = embed_texts(docs, encoder, dim, id_col, text_col)
        return out.withColumn("embedding_method", F.lit("encoder"))
    model = tfidf.fit_transform(docs, id_col, text_col, "provider", stop_words)
    dense = dense_tfidf(model.postings, model.vocabulary, docs, id_col)
    return dense.withColumn("embed_failed", F.lit(False)).withColumn("embedding_method", F.lit("tfidf"))
