"""Label scorers: how well an offer text fits each of its candidate labels.

A scorer adds an ``array<double>`` column of positive weights aligned with
a candidate-label array.  The categoriser normalises the weights per text,
as a zero-shot classifier's softmax does, so scores over a text sum to one.

The default scorer is a deterministic lexical stand-in written in Spark
expressions: weight = 1 + 4 x (distinct tokens shared by text and label).
It exercises the whole data flow offline but does not reproduce a neural
model's judgement.  ``PandasLabelScorer`` runs a caller's model on the
executors through an Arrow-batched pandas UDF, loading it once per worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.models import loaded, model_key
from offerlens.functions.text import TOKEN_PATTERN, tokens


class LabelScorer:
    """Base class: ``weights(df, text, labels, out)`` adds the weight array."""

    name = "abstract"
    integer_weights = False

    def weights(self, df: DataFrame, text: str, labels: str, out: str) -> DataFrame:
        raise NotImplementedError


class TokenOverlapScorer(LabelScorer):
    """Default scorer: 1 + 4 x shared distinct tokens, in Spark expressions."""

    name = "token-overlap"
    integer_weights = True

    def __init__(self, base: int = 1, per_token: int = 4, pattern: str = TOKEN_PATTERN):
        self.base, self.per_token, self.pattern = base, per_token, pattern

    def weight_column(self, text: str, labels: str) -> Column:
        weight = lambda own, lab: (F.lit(self.base) + F.lit(self.per_token) * F.size(
            F.array_intersect(own, tokens(lab, self.pattern)))).cast("long")
        # an array of one binds the text's tokens, which each label would split again
        return F.get(F.transform(F.array(tokens(text, self.pattern)), lambda own: F.transform(
            F.col(labels), lambda lab: weight(own, lab))), F.lit(0))

    def weights(self, df: DataFrame, text: str, labels: str, out: str) -> DataFrame:
        return df.withColumn(out, self.weight_column(text, labels))


class PandasLabelScorer(LabelScorer):
    """Runs a caller's scoring model on the executors.

    ``load`` is called once per Python worker and returns a function
    ``score(texts, label_lists) -> list of weight lists``.  Weights must be
    positive, for example the exponentials of a classifier's logits.
    """

    def __init__(self, load: Callable[[], Callable[[Sequence[str], Sequence[Sequence[str]]],
                                                   Sequence[Sequence[float]]]],
                 name: str = "model"):
        self.load, self.name = load, name

    def weights(self, df: DataFrame, text: str, labels: str, out: str) -> DataFrame:
        load, key = self.load, model_key(self.load)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def score(texts: pd.Series, label_lists: pd.Series) -> pd.Series:
            result = loaded(key, load)(list(texts), [list(x) for x in label_lists])
            return pd.Series([[float(w) for w in row] for row in result])

        return df.withColumn(out, score(F.col(text), F.col(labels)))


DEFAULT_SCORER = TokenOverlapScorer()
