"""Multi-hot encoding of string arrays as Spark ML feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode


def fit_presence_encoder(df: DataFrame, column: str) -> CountVectorizerModel:
    """Fit an encoder from an array column to binary ``features``, one per distinct value."""
    vocab_size = df.select(explode(column)).distinct().count()
    encoder = CountVectorizer(
        inputCol=column, outputCol="features", binary=True, vocabSize=vocab_size
    )
    return encoder.fit(df)
