"""Test the built-in corpus queries and the pipeline on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import pytest

import corpus_pipeline
from txnwatch.llm import queries
from txnwatch.runtime.workspace import materialize


def folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="module")
def texts(spark):
    documents_df = queries.read_table(spark, folder("sf0.01"), "documents")
    return dict(documents_df.select("doc_id", "text").collect())


def test_detects_license_families(spark, texts):
    family_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General Public License": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    licenses_df = queries.document_licenses(spark, folder("sf0.01")).select(
        "doc_id", "licenses"
    )
    assert dict(licenses_df.collect()) == {
        doc_id: sorted(
            family for marker, family in family_by_marker.items() if marker in text
        )
        for doc_id, text in texts.items()
    }


@cache
def held_out_f1(spark, scale):
    labels_df = queries.read_table(spark, folder(scale), "labels")
    rows = (
        queries.toxicity_scores(spark, folder(scale))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (row.predicted, row.toxic) for row in rows if row.held_out
    )
    true_positives = confusion_matrix[1, 1]
    errors = confusion_matrix[1, 0] + confusion_matrix[0, 1]
    return 2 * true_positives / (2 * true_positives + errors)


XFAIL_INSUFFICIENT_LABELS = pytest.mark.xfail(
    strict=True, reason="ambiguous stems need more than 3,000 labels"
)


@pytest.mark.parametrize(
    "scale, least",
    [
        ("sf0.01", 0.75),
        ("sf0.1", 0.93),
        pytest.param("sf0.1", 0.97, marks=XFAIL_INSUFFICIENT_LABELS),
    ],
)
def test_toxicity_meets_minimum_f1_on_held_out_labels(spark, scale, least):
    assert held_out_f1(spark, scale) >= least


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, folder("sf0.001"), name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
