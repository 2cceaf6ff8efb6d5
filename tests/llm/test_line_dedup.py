import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    has_python_stage,
)
from waystone.llm import queries
from waystone.llm.line_dedup import delete_repeated_runs, winnow


def reference_line_dedup(rows, min_lines, min_words):
    """Deduplicate by brute force, tracking line runs of every length in corpus order."""
    seen_runs, deduped_texts = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_lines = [
            (index, line.encode().strip())
            for index, line in enumerate(lines)
            if line.encode().strip()
        ]
        removed_indices = set()
        for start, (first_index, _) in enumerate(nonblank_lines):
            run, word_count = (), 0
            for last_index, line in nonblank_lines[start:]:
                run = (*run, line)
                word_count = word_count + len(line.split())
                if run in seen_runs and (
                    len(run) >= min_lines or word_count >= min_words
                ):
                    removed_indices.update(range(first_index, last_index + 1))
                seen_runs.add(run)
        deduped_texts[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduped_texts


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 6), (5, 50)])
def test_matches_brute_force_reference(any_spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b b", "c\tc c", "d d d d d d", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(80)
    ]
    deduped_df = delete_repeated_runs(
        create_documents_df(any_spark, rows), min_lines, min_words
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == reference_line_dedup(
        rows, min_lines, min_words
    )


def test_detects_duplicate_run_whose_lines_first_occurred_elsewhere(spark):
    rows = [
        (1, "z\ny\nx\nw"),
        (2, "w\nx\ny\nz"),
        (3, "own\nw\nx\n\ny\nz\nx"),
        (4, generate_text(0, 50)),
        (5, generate_text(0, 50)),
    ]
    deduped_df = delete_repeated_runs(create_documents_df(spark, rows))
    changed_df = deduped_df.filter("removed_lines > 0").select(
        "doc_id", "text", "removed_lines", "removed_runs"
    )
    assert sorted(changed_df.collect()) == [
        (3, "own\nx", 5, [(1, 5)]),
        (5, "", 1, [(0, 0)]),
    ]
    assert not has_python_stage(deduped_df)


def test_exact_duplicate_is_emptied_only_if_it_meets_min_run_length(spark):
    texts = ["a\nb", generate_text(1, 49), "c\nd\ne", generate_text(2, 50)]
    deduped_df = delete_repeated_runs(create_documents_df(spark, enumerate(texts * 2)))
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        *texts,
        *texts[:2],
        "",
        "",
    ]


def test_winnowing_is_sparse_and_covers_every_window(spark):
    positions_df = winnow(
        create_documents_df(spark, [(1, "\n".join(map(str, range(2000))))]),
        min_lines=9,
        min_words=50,
    )
    line_indices = sorted(
        row.line for row in positions_df.select("place.line").collect()
    )
    assert 300 < len(line_indices) < 500
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *line_indices], [*line_indices, 2000])
        )
        <= 9
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, no_documents):
    long_text = "\n".join(map(str, range(150_000)))
    deduped_rows = delete_repeated_runs(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (8, long_text), (None, long_text)])
    ).collect()
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        [*EDGE_CASE_ROWS, (8, long_text), (None, "")]
    )
    assert {row[name] for row in deduped_rows for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }
    assert delete_repeated_runs(no_documents).count() == 0


def test_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    deduped_texts = dict(
        queries.deduplicated_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert (
        deduped_texts == reference_line_dedup(sample_rows, 3, 50) != dict(sample_rows)
    )
