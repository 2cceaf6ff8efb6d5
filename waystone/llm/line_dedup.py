"""Deleting runs of lines that the corpus has already had, with built-in functions only.

After Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003):

1. From each line, a window reaches just far enough to be worth deleting. Its smallest line hash is a
   fingerprint. That choice depends on the window's content alone, so all copies of a run share a fingerprint.
2. The positions of the fingerprints are joined. One that is alone with its fingerprint is done.
3. The others are extended backwards and forwards over the neighbouring hashes, which they carry along.
4. Positions that still agree after an extension are copies, and all but the earliest are deleted. Overlapping
   extensions add up to runs of any length.

Positions are compared through the earliest of their group and never pair by pair, so a line that a third of
all documents share costs no more per copy than any other. Lines and runs are known by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waystone.llm.tables import document_identity, unwrap_rows, wrap_rows
from waystone.operators.columns import computed_once, alias_columns
from waystone.operators.skew import column_salted_join
from waystone.sources.scratch import release_staged, staged

_WHITESPACE_CHARS = " \t\r\v\f"


def delete_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Delete every run of lines that also starts at an earlier place, by `doc_id` and then line.

    A run counts if it has `min_lines` lines or `min_words` words, so a stock phrase alone stays and a copied
    paragraph goes. A shorter repeat stays however frequent it is, so a full copy of a document becomes empty only
    if it is that long. Lines are compared without ASCII white space at their ends. Blank lines are skipped in the
    comparison, and go only from inside a run.

    Returns every row with all its columns, the shortened `text`, the number of `removed_lines`, and the
    `removed_runs` as `first_line` and `last_line` of the old text, from 0. Input columns of those names are
    replaced. A null text stays null, and texts of any length are read whole. Repeats of a row are one document
    and get the same result. Null ids come last, and no rows give no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    if min_lines == 1:
        # The same runs count, but only an extension over two lines covers the blank lines between them.
        min_lines, min_words = 2, 1
    positions = staged(winnow(documents, min_lines, min_words))
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = staged(
        _extend_to_runs(
            column_salted_join(positions, shared, ["fingerprint"], "place"),
            min_lines,
            min_words,
        )
    )
    release_staged(positions)
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"))
    repeated = column_salted_join(runs, earliest, ["run"], "place").filter(
        "place > earliest"
    )
    removals = staged(
        repeated.selectExpr(
            "place.document", "explode(sequence(place.line, last_line)) AS line"
        )
        .distinct()
        .groupBy("document")
        .agg(sort_array(collect_list("line")).alias("removed"))
    )
    release_staged(runs)
    return _remove_lines(documents, removals)


def winnow(documents: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Each `fingerprint` with its `place` (document and line) and the hashed lines `around` it."""
    lines = col("lines")

    def window_minimum(start: Column) -> Column:
        windows = (
            F.slice(lines, start["index"] + 1, length)
            for length in range(1, min_lines + 1)
        )
        minima = (
            when(_meets_min_length(window, min_lines, min_words), array_min(window))
            for window in windows
        )
        return coalesce(*minima)["index"]

    def position(index: Column) -> Column:
        first = greatest(index - (min_lines - 1), lit(0))
        place = struct("document", lines[index]["line"].alias("line"))
        around = F.slice(lines, first + 1, index - first + min_lines)
        return struct(
            *alias_columns(
                fingerprint=lines[index]["hash"],
                place=place,
                around=around,
                centre=index - first,
            )
        )

    hashed = computed_once(
        documents.select("doc_id", "text"),
        document=document_identity(),
        lines=_non_blank_lines(min_words),
    )
    minima = array_distinct(array_compact(transform(lines, window_minimum)))
    # Positions are made before they become rows, since a row would get its own copy of all the document's lines.
    return hashed.select(inline(transform(minima, position)))


def _non_blank_lines(min_words: int) -> Column:
    """The lines of `text` that are not blank: `hash`, `index` among these, `line` among all, and `words`.

    Counting stops at `min_words`, since more words decide nothing.
    """
    trimmed = transform(
        split("text", "\n"),
        lambda text, line: struct(
            *alias_columns(text=btrim(text, lit(_WHITESPACE_CHARS)), line=line)
        ),
    )

    def hashed(entry: Column, index: Column) -> Column:
        words = size(split(entry["text"], r"\s+", min_words))
        return struct(
            *alias_columns(
                hash=xxhash64(entry["text"]),
                index=index,
                line=entry["line"],
                words=words,
            )
        )

    return transform(F.filter(trimmed, lambda entry: entry["text"] != ""), hashed)


def _meets_min_length(run: Column, min_lines: int, min_words: int) -> Column:
    words = aggregate(run, lit(0), lambda total, line: total + line["words"])
    return (size(run) >= min_lines) | (words >= min_words)


def _extend_to_runs(positions: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Each way to extend a position to a long enough run of at most `min_lines` lines.

    Longer matches need no extension of their own: each of their windows has a fingerprint.
    """
    reaches = [
        struct(*alias_columns(back=lit(back), ahead=lit(ahead)))
        for back in range(min_lines)
        for ahead in range(min_lines - back)
    ]
    return (
        positions.select("*", inline(array(*reaches)))
        .filter("back <= centre AND centre + ahead < size(around)")
        .transform(
            computed_once,
            lines=expr("slice(around, centre - back + 1, back + 1 + ahead)"),
        )
        .filter(_meets_min_length(col("lines"), min_lines, min_words))
        .selectExpr(
            "xxhash64(lines.hash) AS run",
            "struct(place.document AS document, lines[0].line AS line) AS place",
            "element_at(lines, -1).line AS last_line",
        )
    )


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply the sorted line numbers `removed` of each `document`. A hash join spares sorting the texts."""
    joined = wrap_rows(documents, document=document_identity()).join(
        removals.hint("shuffle_hash"), "document", "left"
    )
    edited = computed_once(
        joined, lines=expr(r"IF(removed IS NULL, NULL, split(row.text, '\n'))")
    )
    kept = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    firsts, lasts = (
        f"filter(removed, (line, i) -> NOT get(removed, i {to} 1) <=> line {to} 1)"
        for to in "-+"
    )
    runs = f"zip_with({firsts}, {lasts}, (head, tail) -> named_struct('first_line', head, 'last_line', tail))"
    return unwrap_rows(
        edited,
        text=expr(rf"IF(removed IS NULL, row.text, array_join({kept}, '\n'))"),
        removed_lines=expr("coalesce(array_size(removed), 0)"),
        removed_runs=expr(f"coalesce({runs}, array())"),
    )
