"""Fit classifiers on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.llm.frames import deterministic_uniform
from airtally.llm.workers import configure_text_workers, release_memory, sanitize_utf8
from airtally.operators.lookup import broadcast_if_small
from airtally.scratch import staged

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample, both split equally across labels.

    Texts are never truncated. Any text over a quarter of its label's byte budget is skipped.
    """

    rows: int = 12_000
    text_bytes: int = 40 << 20


class TrainingExamples(NamedTuple):
    """Deterministically shuffled texts; ``labels`` are indexes into the sorted ``classes``."""

    texts: pa.Array
    labels: np.ndarray
    classes: list


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    fit: Callable[[TrainingExamples], Model],
) -> Model:
    """Fit a model on a stratified sample of the documents in ``labels`` (``doc_id``, ``label``).

    Ids are sampled first and broadcast, so only sampled texts are shuffled. A single task fits the
    sample, whose size is capped by ``limits``, and only the model is collected. The sample doesn't
    depend on the input partitioning. Duplicates count once; nulls and empty texts are dropped.
    """
    spark = labels.sparkSession
    sampled_ids, num_labels = _sample_ids_by_label(
        labels.select("doc_id", "label").dropna(), limits.rows
    )
    bytes_per_label = limits.text_bytes // num_labels
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
        .where(F.octet_length("text").between(1, bytes_per_label // 4))
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .withColumns(
            {"size": F.octet_length("text"), "place": F.xxhash64("text", "label")}
        )
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(_batches_to_examples(batches))
        release_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    with staged(spark, texts) as candidates:
        sizes = (
            candidates.drop("text")
            .toPandas()
            .sort_values("lot")
            .drop_duplicates("place")
        )
        if sizes.empty:
            return fit(
                TrainingExamples(pa.array([], pa.string()), np.empty(0, np.intp), [])
            )
        selected = sizes[
            sizes["size"].astype("int64").groupby(sizes["label"]).cumsum()
            <= bytes_per_label
        ]
        sample_keys = _to_dataframe(selected, candidates.select("lot", "place"))
        sample = candidates.join(
            F.broadcast(sample_keys), sample_keys.columns
        ).coalesce(1)
        configure_text_workers(spark)
        [model_row] = sample.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_row.model)


def _batches_to_examples(batches: Iterator[pa.RecordBatch]) -> TrainingExamples:
    """Sort the batches into training examples, freeing intermediate copies before the fit."""
    sample = pa.concat_batches([*batches]).sort_by("place")
    release_memory()
    labels = sample["label"].to_numpy(zero_copy_only=False)
    classes, label_indexes = np.unique(labels, return_inverse=True)
    return TrainingExamples(sample["text"], label_indexes, classes.tolist())


def _sample_ids_by_label(labels: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return the sampled ids and the number of labels.

    Each label gets an equal quota of ``max_rows``, filled by lowest random key (``lot``).
    """
    labels = labels.withColumn("lot", deterministic_uniform("doc_id"))
    with staged(labels.sparkSession, labels.groupBy("label").count()) as label_counts:
        num_labels = max(label_counts.count(), 1)
        if num_labels > max_rows:
            raise ValueError(
                f"A sample of {max_rows} rows can't hold {num_labels} labels"
            )
        quota = max_rows // num_labels
        # Downsample each label to about twice its quota, without shuffling rows by label.
        downsampled = (
            labels.join(broadcast_if_small(label_counts), "label")
            .where(F.col("lot") * F.col("count") < 2 * quota + 20)
            .distinct()
            .toPandas()
        )
    return (
        _to_dataframe(
            downsampled.sort_values("lot").groupby("label").head(quota), labels
        ),
        num_labels,
    )


def _to_dataframe(pandas_df: pd.DataFrame, template_df: DataFrame) -> DataFrame:
    table = pa.Table.from_pandas(
        pandas_df, to_arrow_schema(template_df.schema), preserve_index=False
    )
    return template_df.sparkSession.createDataFrame(table)
