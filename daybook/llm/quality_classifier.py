"""Document quality scoring with a small neural network over pooled word vectors."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns, block_udf
from daybook.llm.fitting import sample_labelled_documents, lot, to_matrix
from daybook.llm.network import Network
from daybook.llm.word_vectors import POOLED_SIZE, WordVectors


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size model of word vectors and a network. Scores depend only on the text."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, sample_size: int = 10_000
    ) -> "QualityClassifier":
        """Train word vectors on all texts, and the network on at most ``sample_size`` labels.

        Null and conflicting labels are ignored. If no labels remain, every score is 0.5.
        """
        vectors = WordVectors.fit(documents)
        sample = (
            sample_labelled_documents(documents, labels, sample_size)
            .select(
                lot("doc_id").alias("lot"),
                "quality",
                vectors.pooled("text").alias("vector"),
            )
            .toArrow()
            .sort_by("lot")
        )
        inputs = to_matrix(sample["vector"].combine_chunks(), POOLED_SIZE)
        return cls(vectors, Network.fit(inputs, sample["quality"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Null and empty texts get the same score as any text with no words.
        """
        return block_udf(self._scores, "score double")(text)["score"]

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 or 0) per row, including duplicates."""
        scored = documents.select("doc_id", self.score("text").alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _scores(self, texts: pa.Array) -> Columns:
        return {"score": self.network.probabilities(self.vectors.pool(texts))}
