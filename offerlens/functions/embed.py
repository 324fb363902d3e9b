"""Text embedders: turn a text column into a fixed-width float vector.

The default ``LexicalEmbedder`` is a deterministic lexical stand-in for a
sentence model, so that indexing and search run offline and can be checked
exactly.  Tokens are maximal runs of ASCII letters and digits after
lower-casing; each token adds one to bucket ``int(md5(token)[:8], 16) % 384``
and the counts are divided by their Euclidean length (a text without tokens
gives all zeros).  Token extraction and hashing are Spark expressions; only
the final counting and scaling of the bucket lists runs in Python, on whole
Arrow batches (``mapInArrow``), because building a 384-wide array with
nested Spark lambdas is two orders of magnitude slower.

It does not reproduce a neural model's semantic quality.  ``PandasEmbedder``
runs a caller's model on the executors instead, loading it once per Python
worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.models import loaded, model_key
from offerlens.functions.text import TOKEN_PATTERN, tokens

VECTOR_TYPE = T.ArrayType(T.FloatType())
DEFAULT_DIM = 384


class Embedder:
    """Base class.  ``name`` and ``dim`` are recorded with a vector table."""

    name = "abstract"
    dim = DEFAULT_DIM

    def embed(self, df: DataFrame, text: str, out: str) -> DataFrame:
        raise NotImplementedError


def token_buckets(text, dim: int = DEFAULT_DIM, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of bucket numbers, one per token, from the token's MD5 digest."""
    return F.transform(
        tokens(text, pattern),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"),
                         F.lit(dim)).cast("int"))


def _dense_batches(bucket_col: str, out: str, dim: int):
    """Arrow batch function: bucket lists to L2-normalised count vectors.

    All rows of a batch are counted at once with one scatter-add into an
    ``(rows, dim)`` matrix; the result is handed back as one flat float
    buffer with fixed offsets, so no Python object is made per row.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    def run(batches):
        for batch in batches:
            col = batch.column(bucket_col)
            n = batch.num_rows
            counts = np.zeros((n, dim), dtype=np.float64)
            if n:
                lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy()
                values = col.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                rows = np.repeat(np.arange(n), lengths)
                np.add.at(counts, (rows, values), 1.0)
            norms = np.sqrt(np.einsum("ij,ij->i", counts, counts))
            norms[norms == 0] = 1.0
            flat = (counts / norms[:, None]).astype(np.float32).ravel()
            vectors = pa.ListArray.from_arrays(
                pa.array(np.arange(0, n * dim + 1, dim, dtype=np.int32)), pa.array(flat),
                mask=col.is_null())
            names = [f for f in batch.schema.names if f != bucket_col]
            yield pa.RecordBatch.from_arrays([batch.column(f) for f in names] + [vectors],
                                             names=names + [out])
    return run


class LexicalEmbedder(Embedder):
    """Hashed token counts, L2-normalised (see the module notes)."""

    def __init__(self, dim: int = DEFAULT_DIM, pattern: str = TOKEN_PATTERN):
        self.dim, self.pattern = dim, pattern
        self.name = f"lexical-md5-{dim}"

    def embed(self, df: DataFrame, text: str, out: str) -> DataFrame:
        bucket_col = "__buckets"
        staged = df.drop(out) if out in df.columns else df
        staged = staged.withColumn(bucket_col, token_buckets(text, self.dim, self.pattern))
        schema = T.StructType([f for f in staged.schema.fields if f.name != bucket_col]
                              + [T.StructField(out, VECTOR_TYPE, True)])
        return staged.mapInArrow(_dense_batches(bucket_col, out, self.dim), schema)


class PandasEmbedder(Embedder):
    """Runs a caller's model on the executors.

    ``load`` is called once per Python worker and returns a function that
    maps a list of texts to an array of shape ``(len(texts), dim)``.
    """

    def __init__(self, load: Callable[[], Callable[[Sequence[str]], np.ndarray]],
                 name: str, dim: int = DEFAULT_DIM):
        self.load, self.name, self.dim = load, name, dim

    def embed(self, df: DataFrame, text: str, out: str) -> DataFrame:
        load, key, dim, name = self.load, model_key(self.load), self.dim, self.name

        @F.pandas_udf(VECTOR_TYPE)
        def run(texts: pd.Series) -> pd.Series:
            model = loaded(key, load)
            mask = texts.notna().to_numpy()
            result = [None] * len(texts)
            if mask.any():
                vecs = np.asarray(model(list(texts[mask])), dtype=np.float32)
                if vecs.ndim != 2 or vecs.shape[1] != dim:
                    raise ValueError(f"embedder {name} returned shape {vecs.shape}, "
                                     f"expected (n, {dim})")
                for pos, vec in zip(np.nonzero(mask)[0], vecs):
                    result[pos] = vec
            return pd.Series(result)

        return df.withColumn(out, run(F.col(text)))


class CachedEmbedder(Embedder):
    """Keeps the vectors of ``embedder`` under ``root`` and embeds only texts not seen before.

    Vectors are stored by the embedder's name and the SHA-256 of the text, so jobs and
    runs that share ``root`` share them, and each distinct text costs one model call.
    ``embed`` stores new vectors at once and reads ``df`` twice.  Worth it for models
    that cost more than a join; the default embedder does not.
    """

    def __init__(self, embedder: Embedder, root: str):
        self.embedder, self.name, self.dim = embedder, embedder.name, embedder.dim
        self.path = f"{root.rstrip('/')}/{quote(embedder.name, safe='')}"

    def vectors(self, spark: SparkSession) -> DataFrame:
        """All stored vectors: text_hash, vector."""
        schema = "text_hash string, vector array<float>"
        try:
            stored = spark.read.schema(schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
        return stored.dropDuplicates(["text_hash"])  # two jobs may have met a new text at once

    def embed(self, df: DataFrame, text: str, out: str) -> DataFrame:
        spark, text_hash = df.sparkSession, F.sha2(F.col(text), 256)
        texts = df.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), text_hash.alias("text_hash"))
        new = texts.distinct().join(self.vectors(spark), "text_hash", "left_anti")
        self.embedder.embed(new, "text", "vector").select("text_hash", "vector").write.mode("append").parquet(self.path)
        vectors = self.vectors(spark).select(F.col("text_hash").alias("_text_hash"), F.col("vector").alias("_vector"))
        return df.join(vectors, text_hash == F.col("_text_hash"), "left").withColumn(out, F.col("_vector")).drop(
            "_text_hash", "_vector")


DEFAULT_EMBEDDER = LexicalEmbedder()


def check_same_embedder(embedder: Embedder, properties: dict) -> None:
    """Raise when a vector table was built by another embedder or width."""
    name, dim = properties.get("embedder"), properties.get("dimension")
    if name is not None and name != embedder.name:
        raise ValueError(f"vectors were built by {name!r}, requests use {embedder.name!r}")
    if dim is not None and int(dim) != embedder.dim:
        raise ValueError(f"vectors have width {dim}, requests use {embedder.dim}")
