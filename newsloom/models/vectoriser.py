"""Convert texts to fixed-width feature vectors that MLlib estimators accept directly."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    unwrap_udt,
)

from newsloom.operators.terms import HASH_BUCKETS


@dataclass(frozen=True)
class Vectoriser:
    """Converts tokens to hashed, L2-normalized TF-IDF vectors."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, texts: DataFrame, tokens: Column, num_buckets: int = HASH_BUCKETS
    ) -> "Vectoriser":
        """Fit on the `tokens` array of every row. If the input is empty, every bucket gets weight 0."""
        documents = texts.select(tokens.alias("_words"))
        idf = IDF(inputCol="_counts", outputCol="_weights")
        if texts.isEmpty():
            # MLlib cannot fit on empty input, but gives zero weight to buckets below `minDocFreq`.
            documents = texts.sparkSession.sql(
                "SELECT CAST(array() AS array<string>) AS _words"
            )
            idf.setMinDocFreq(1)
        hashing_tf = HashingTF(
            inputCol="_words", outputCol="_counts", numFeatures=num_buckets
        )
        normalizer = Normalizer(inputCol="_weights", outputCol="features")
        return cls(Pipeline(stages=[hashing_tf, idf, normalizer]).fit(documents))

    def save(self, path: str) -> None:
        self.model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectoriser":
        return cls(PipelineModel.read().session(spark).load(path))

    def with_features(self, texts: DataFrame, tokens: Column) -> DataFrame:
        """Add the sparse `features` vector of `tokens`. Rows are independent, so this also works on streams."""
        return self.model.transform(texts.withColumn("_words", tokens)).select(
            *texts.columns, "features"
        )


def unpack_sparse_vector(vector_column: str) -> list[Column]:
    """Return a sparse vector's `size`, non-zero indices (`buckets`) and their values (`weights`)."""
    fields = unwrap_udt(vector_column)
    nonzero = map_filter(
        map_from_arrays(fields["indices"], fields["values"]),
        lambda _, weight: weight != 0,
    )
    buckets = map_keys(nonzero).alias("buckets")
    weights = map_values(nonzero).alias("weights")
    return [fields["size"].alias("size"), buckets, weights]
