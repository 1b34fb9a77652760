"""Test threshold-scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    is_native,
    random_words,
    with_conflicting_columns,
)
from txnwatch.llm import fingerprints
from txnwatch.llm.fingerprints import (
    containment,
    fingerprint,
    resemblance,
    with_fingerprints,
)

BOOK = random_words("book", 60_000)


def compare_fingerprints(spark, pairs, fraction=1 / 8):
    texts = spark.createDataFrame(pairs, "a string, b string")
    sketches = texts.select(
        *(fingerprint(column, 5, fraction).alias(column) for column in "ab")
    )
    return sketches.select(containment("a", "b"), resemblance("a", "b")).collect()


def test_scores_are_exact_without_sampling(spark):
    ((containment_score, jaccard),) = compare_fingerprints(
        spark, [(" ".join(BOOK[:104]), " ".join(BOOK[40:304]))], 1
    )
    assert (containment_score, jaccard) == (60 / 100, 60 / 300)


def test_containment_with_very_different_text_lengths(spark):
    parts = (
        BOOK[59_000:],
        BOOK[500:1500] + random_words("new", 1000),
        random_words("other", 500),
    )
    excerpt, half_overlap, unrelated = compare_fingerprints(
        spark, [(" ".join(part), " ".join(BOOK)) for part in parts]
    )
    assert excerpt[0] == 1 and excerpt[1] < 0.03
    assert half_overlap[0] == pytest.approx(0.5, abs=0.1)
    assert tuple(unrelated) == (0, 0)


def test_short_and_null_texts(spark):
    pairs = [
        (None, ""),
        ("Hello, World", "hello world!"),
        ("one", "two"),
        (None, "two"),
    ]
    assert list(map(tuple, compare_fingerprints(spark, pairs))) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_sketch_scales_with_text_length_and_is_mergeable(spark):
    texts = [" ".join(words) for words in (BOOK[:20_004], BOOK[20_000:], BOOK)]
    sketches = spark.createDataFrame([texts], list("abc"))
    sketches = sketches.select(*(fingerprint(column).alias(column) for column in "abc"))
    merged, full_sketch = sketches.select(
        fingerprints.merge_fingerprints("a", "b"), "c"
    ).first()
    assert merged.hashes == full_sketch.hashes
    assert len(full_sketch.hashes) == pytest.approx(len(BOOK) / 8, rel=0.05)


def test_containment_in_merged_collection(spark):
    chapters = [(n, " ".join(BOOK[n : n + 1004])) for n in range(0, 5000, 1000)]
    queries = [
        (1, " ".join(BOOK[900:2100])),
        (2, " ".join(random_words("other", 300))),
        (None, None),
    ]
    dfs = (
        with_fingerprints(make_documents(spark, rows)) for rows in (queries, chapters)
    )
    assert dict(fingerprints.containment_in_collection(*dfs).collect()) == {
        1: 1,
        2: 0,
        None: 0,
    }


def test_edge_case_rows(spark):
    rows = [(1, " ".join(BOOK[:99]))] * 2 + [(None, None), (2, "")]
    result_df = with_fingerprints(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    )
    assert is_native(result_df) and result_df.columns == [
        "doc_id",
        "text",
        "fingerprint",
        "odd.name",
    ]
    first, duplicate, null, empty = result_df.select(
        fingerprints.fingerprint_to_hex(F.col("fingerprint"))
    ).collect()
    assert first == duplicate != null == empty
    assert with_fingerprints(make_documents(spark, [])).collect() == []
