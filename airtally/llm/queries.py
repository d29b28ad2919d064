"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` for a
subset of them (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and
``embeddings`` (``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import language, mixing, quality, sharding, toxicity, url_filter
from airtally.llm.html_text import extract_text
from airtally.llm.jaccard import similarity_classes
from airtally.llm.neighbours import find_nearest_neighbours
from airtally.llm.packing import pack_pieces
from airtally.llm.tokens import tokenize_pieces
from airtally.llm.url_filter import ALLOW, BLOCK

SEQUENCE_LENGTH = 4_096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 40
NEIGHBOURS = 20
QUERY_SPACING = 20
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Sample half of the tokens, downweighting English and never repeating a document.
MIXTURE = mixing.Mixture(
    {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, token_share=0.5, max_rate=1.0
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL that the tests compare the named query against."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth is ``held_out`` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    texts = documents.select("doc_id", "held_out", "text")
    return language.identify_languages(texts, model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source's rules."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "peers"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its rendered layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third is ``held_out`` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    texts = documents.select("doc_id", (_assign_fold(3) == 1).alias("held_out"), "text")
    return toxicity.score_toxicity(texts, toxicity_model(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, without its token ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and pages' declared links."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(
        pages, rules, url_filter.extract_declared_links(pages)
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    ``law`` names the balancing guarantee: shards are roughly equal in bytes. Adding a shard moves
    every boundary, so there is no stability guarantee and ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    ).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "cast(NULL AS int) AS grown_shard",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain and its sampling rate in ``MIXTURE``."""
    model = domain_model(spark, data_dir)
    plan = mixing.plan_mixture(read_table(spark, data_dir, "documents"), model, MIXTURE)
    posteriors = [
        F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(model.domains)
    ]
    argmax = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    domain = F.get(F.lit(model.domains).cast("array<string>"), argmax).alias("domain")
    return plan.select("doc_id", "n_tokens", domain, "rate", "copies", *posteriors)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def domain_model(spark: SparkSession, data_dir: str) -> mixing.DomainModel:
    """Train the domain classifier on documents labelled high quality, with language as domain."""
    documents = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    domains = documents.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "semi"
    )
    return mixing.fit_domain_model(documents, domains)


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with its ``ids`` and their checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
