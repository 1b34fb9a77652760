"""Test line, paragraph and passage deduplication against sequential reference implementations."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    random_words,
    random_sentence,
    with_conflicting_columns,
)
from txnwatch.llm.repeated_lines import PARAGRAPH_SEPARATOR, remove_repeated_text

LINE = "The first line is long enough to count as a unit."


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    line_pool = (
        [random_sentence(n, n % 15) for n in range(400)] + [LINE] * 200 + [""] * 20
    )
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 12))) for _ in range(150)
    ]
    texts.append("\n".join(rng.choices(line_pool, k=20_000)))
    line_counts = Counter(line for text in texts for line in text.splitlines())
    seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        retained_lines, removed_spans, start = [], [], 0
        for line in text.splitlines(keepends=True):
            first_occurrence = seen.setdefault(line.strip(), (doc_id, start))
            is_short_and_rare = (
                len(line.strip()) < 40 and line_counts[line.strip()] < 10
            )
            if (
                not line.strip()
                or is_short_and_rare
                or first_occurrence == (doc_id, start)
            ):
                retained_lines.append(line)
            else:
                removed_spans.append((start, start + len(line), *first_occurrence))
            start += len(line)
        expected.append((doc_id, "".join(retained_lines), removed_spans))
    deduped_df = remove_repeated_text(
        make_documents(spark, enumerate(texts)), passage_words=None
    )
    assert sorted(deduped_df.collect()) == expected


def test_deduplicates_short_lines_at_frequency_threshold(spark):
    rows = [
        (n, f"Share this page\n\nown {n}\nMenu\n" + "Yes." * (n < 9)) for n in range(10)
    ]
    # The duplicate row must not count as a tenth occurrence of its last line.
    input_df = make_documents(spark, [*rows, rows[0]])
    actual = [row.text for row in sorted(remove_repeated_text(input_df).collect())]
    assert actual == [rows[0][1]] * 2 + [
        f"\nown {n}\n" + "Yes." * (n < 9) for n in range(1, 10)
    ]
    actual = [
        row.text
        for row in sorted(remove_repeated_text(input_df, common_uses=2).collect())
    ]
    assert actual == [rows[0][1]] * 2 + [f"\nown {n}\n" for n in range(1, 10)]


def test_removes_only_duplicate_passages_within_lines(spark):
    rows, insertions = [], {}
    for doc_id in range(300):
        passage = random_words(("passage", doc_id % 100), 50 + doc_id % 100 // 50 * 250)
        prefix, suffix = (
            " ".join(random_words((side, doc_id), doc_id % 7 * 9)) for side in "ab"
        )
        inserted = " ".join(passage) if doc_id % 3 else "  ".join(passage).upper()
        rows.append((doc_id, f"🦜{doc_id}{prefix} {inserted} {suffix}"))
        insertions[doc_id] = rows[-1][1].index(inserted), inserted
    rows += [(900, random_sentence("clean", 5000)), (901, "again " * 5000)]
    *deduped_rows, clean, periodic = sorted(
        remove_repeated_text(make_documents(spark, rows)).collect()
    )
    assert not clean.removed and len(periodic.text.split()) < 50
    assert not any(row.removed for row in deduped_rows[:100])
    for row in deduped_rows[100:]:
        (span,), (start, inserted), text = (
            row.removed,
            insertions[row.doc_id],
            rows[row.doc_id][1],
        )
        removed_words = text[span.start : span.end].lower().split()
        size = len(inserted.split())
        assert start <= span.start and span.end <= start + len(inserted)
        assert len(removed_words) > max(size / 2, size - 50)
        assert row.text == text[: span.start] + text[span.end :]
        assert span.first_doc_id in range(row.doc_id % 100, row.doc_id, 100)
        assert (
            rows[span.first_doc_id][1][span.first_start :]
            .lower()
            .split()[: len(removed_words)]
            == removed_words
        )


def test_passage_boundaries_match_sliding_window_reference(spark):
    rng = random.Random(1)
    source = [f"é{word}" for word in random_words("source", 1500)]
    source[200:280], source[600:690] = ["again"] * 80, ["to", "and", "fro"] * 30
    rows, seen, expected = [], set(), []
    for doc_id in range(60):
        words = []
        for part in range(3):
            start = rng.randrange(1400)
            size = rng.choice([30, 49, 50, 51, 75, 130])
            words += (
                random_words((doc_id, part), rng.choice([0, 1, 40]))
                + source[start : start + size]
            )
        removed_indices = set()
        for i in range(len(words) - 49):
            if (window := tuple(words[i : i + 50])) in seen:
                removed_indices.update(range(i, i + 50))
            seen.add(window)
        rows.append((doc_id, " ".join(words)))
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    deduped = remove_repeated_text(
        make_documents(spark, [rows[0], *rows[:-1], (None, rows[-1][1])])
    )
    deduped = deduped.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [row.text.split() for row in deduped] == [expected[0], *expected]


def test_lines_are_normalised_and_offsets_count_code_points(spark):
    variant = "  " + LINE.upper().replace("FI", "ﬁ").replace(" ", " \t") + "\r"
    rows = [(1, f"🦜é\n{LINE}"), (2, f"🦜\n{variant}\nend")]
    _, second = sorted(remove_repeated_text(make_documents(spark, rows)).collect())
    assert second == (2, "🦜\nend", [(2, 3 + len(variant), 1, 3)])


def test_rank_determines_which_duplicate_paragraph_is_retained(spark):
    rewrapped = LINE.replace(" enough ", "\nenough ")
    input_df = make_documents(
        spark, [(1, f"{LINE}\n\nown"), (2, rewrapped), (3, LINE), (4, LINE)]
    )
    rank = F.expr("CASE WHEN doc_id = 1 THEN 9 WHEN doc_id < 4 THEN 5 END")
    deduped_df = remove_repeated_text(input_df, PARAGRAPH_SEPARATOR, rank=rank)
    assert [row.text for row in sorted(deduped_df.collect())] == [
        "own",
        rewrapped,
        "",
        "",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, LINE),
        (1, LINE),
        (2, LINE),
        (2, "other"),
        (None, LINE),
        (3, None),
        (4, ""),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, rows), "removed", "version", "row", "start", "rank"
    )
    actual = remove_repeated_text(input_df).collect()
    expected = [
        (1, LINE),
        (1, LINE),
        (2, ""),
        (2, "other"),
        (None, ""),
        (3, None),
        (4, ""),
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert {row.version for row in actual} == {"extra"}
    assert remove_repeated_text(make_documents(spark, [])).collect() == []
