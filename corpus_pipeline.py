"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. The classifiers are trained on the labelled documents in
the data directory, so filtering in earlier stages does not remove their training examples.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.llm import jaccard, mixing, packing, quality, queries, toxicity
from airtally.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for their language and source."""
    return quality.drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain has its target share of tokens."""
    return mixing.mix_documents(
        docs, queries.domain_model(spark, sf_dir), queries.MIXTURE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence."""
    return packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage.

    The first stage drops null, empty and short texts, and the third drops duplicate rows. Long
    texts are not truncated, extra columns are preserved until packing, and an empty input table
    produces no rows.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
