"""Test the predefined queries and the corpus pipeline on realistic and empty tables."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airtally.concurrency import run_concurrently
from airtally.llm import queries
from airtally.scratch import materialize
from tests.builders import rows_of
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.llm.test_jaccard import reference_clusters
from tests.llm.test_neighbours import recall
from tests.llm.test_packing import get_sequence_lengths, tokenizer_path

TABLES = "documents", "labels", "pages", "embeddings"


@pytest.fixture(scope="module")
def tables(sample_dir) -> dict[str, pd.DataFrame]:
    return {name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in TABLES}


def test_identifies_languages_of_held_out_documents(spark, sample_dir, tables):
    result_pdf = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(tables["documents"])
    )
    assert len(result_pdf) == len(tables["documents"])
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97


def test_quality_rules_agree_with_labels(spark, sample_dir, tables):
    result_pdf = (
        queries.quality_verdicts(spark, sample_dir).toPandas().merge(tables["labels"])
    )
    keep_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.98


def test_page_texts_strip_markup_and_preserve_layout(spark, sample_dir, tables):
    texts = queries.page_texts(spark, sample_dir).toPandas().text
    assert len(texts) == len(tables["pages"])
    assert (
        texts.str.contains("\n\n").all() and not texts.str.contains("</p>|&copy;").any()
    )


def test_held_out_toxic_documents_score_higher_than_clean_ones(
    spark, sample_dir, tables
):
    result_pdf = (
        queries.toxicity_scores(spark, sample_dir).toPandas().merge(tables["labels"])
    )
    clean_pdf, toxic_pdf = (
        group for _, group in result_pdf[result_pdf.held_out].groupby("toxic")
    )
    assert np.mean(toxic_pdf.score.values[:, None] > clean_pdf.score.values) > 0.9
    assert toxic_pdf.predicted.mean() > 0.6 and clean_pdf.predicted.mean() < 0.02


def test_packed_piece_checksums_match_reference_tokenizer(spark, sample_dir, tables):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in zip(tables["documents"].doc_id, tables["documents"].text):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, n, zlib.crc32(ids[n : n + 4_096]))
            for n in range(0, len(ids), 4_096)
        ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert rows_of(packed_df, "doc_id", "start", "ids_crc32") == sorted(expected)
    sequence_lengths = get_sequence_lengths(
        rows_of(packed_df, "sequence_id", "offset", "length")
    )
    assert (
        max(sequence_lengths) <= 4_096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4_096 + 2
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir, tables):
    connection = duckdb.connect()
    connection.register("pages", tables["pages"])
    expected = connection.sql(
        queries.get_reference_sql("url_rule_verdicts")
    ).to_arrow_table()
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir).drop("inherited_rule"), expected
    )


def test_mixing_rates_produce_target_shares(spark, sample_dir):
    plan_pdf = queries.mixing_rates(spark, sample_dir).toPandas()
    for domain, weight in queries.MIXTURE.weights.items():
        share = (
            plan_pdf.rate * plan_pdf.n_tokens * plan_pdf[f"p_{domain}"]
        ).sum() / plan_pdf.n_tokens.sum()
        assert share == pytest.approx(weight * queries.MIXTURE.token_share, rel=0.01)


def test_nearest_embeddings_have_high_recall(spark, sample_dir, tables):
    vectors = np.stack(tables["embeddings"].sort_values("vec_id").embedding).astype(
        float
    )
    assert (
        recall(rows_of(queries.nearest_embeddings(spark, sample_dir)), vectors, 20)
        >= 0.9
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    assignments_pdf = queries.document_shards(spark, sample_dir).toPandas()
    shard_sizes, group_sizes = (
        assignments_pdf.groupby(key)["size"].sum() for key in ("shard", "text_crc32")
    )
    assert (
        len(shard_sizes) == 40
        and shard_sizes.max() <= shard_sizes.mean() + group_sizes.max()
    )


def test_near_duplicate_classes_match_reference_sql(spark, sample_dir, tables):
    connection = duckdb.connect()
    connection.register("documents", tables["documents"])
    expected = connection.sql(
        queries.get_reference_sql("near_duplicate_classes")
    ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, tables):
    source_df = queries.read_table(spark, sample_dir, "documents")
    null_rows_df = source_df.selectExpr(
        "-1 - doc_id", *["NULL"] * (len(source_df.columns) - 1)
    ).limit(2)
    dirty_df = source_df.union(source_df.where("doc_id < 20")).union(null_rows_df)
    docs_df = input_df = with_conflicting_columns(
        dirty_df, "kept", "score", "component_id", "rate", "length"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(docs_df.toArrow().to_pandas())
    high_quality, non_toxic, deduplicated, mixed, packed = stage_outputs

    labels = tables["labels"]
    assert (
        high_quality.text.notna().all()
        and high_quality.merge(labels).quality.mean() > 0.99
    )
    assert (
        non_toxic.merge(labels).toxic.sum()
        < 0.25 * high_quality.merge(labels).toxic.sum()
    )
    assert (non_toxic.merge(labels).toxic == 0).sum() > 0.98 * (
        high_quality.merge(labels).toxic == 0
    ).sum()
    dedup_input = non_toxic.drop_duplicates("doc_id").sort_values("doc_id")
    root_indices = [
        index
        for index, _, root, _ in reference_clusters(dedup_input.text.tolist())
        if index == root
    ]
    assert sorted(deduplicated.doc_id) == dedup_input.doc_id.iloc[root_indices].tolist()
    token_counts = Counter()
    for lang, text in zip(mixed.lang, mixed.text):
        token_counts[lang] += len(split_words(text))
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.MIXTURE.weights, abs=0.08)
    assert set(packed.doc_id) == set(mixed.doc_id) < set(deduplicated.doc_id)


def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    jobs = [
        queries.document_languages,
        queries.quality_verdicts,
        queries.page_texts,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.url_verdicts,
        queries.mixing_rates,
        queries.nearest_embeddings,
        queries.document_shards,
        queries.near_duplicate_classes,
        corpus_pipeline.run,
    ]

    def collect_rows(job) -> list:
        return job(spark, str(tmp_path)).collect()

    assert not any(
        run_concurrently(spark, [partial(collect_rows, job) for job in jobs])
    )
