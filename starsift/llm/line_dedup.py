"""Removing repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Of every ``min_run`` consecutive lines, the one with the least hash is a fingerprint. The choice depends only on those
lines, so two copies of a run that long are certain to share one. Positions that share a fingerprint are extended both
ways to all the windows around them, and a window that is also found at an earlier position is deleted. Overlapping
windows make up the longer runs. Comparing the extensions by hash, rather than pair by pair, keeps a line that a third
of all documents hold from costing more than any other, and misses no match among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.documents import (
    KEY_COLUMNS,
    WHITESPACE_CHARS,
    join_results,
    key_columns,
    sanitized_text,
    remove_ranges,
)
from starsift.llm.occurrences import OCCURRENCE_KEY_COLUMNS, match_first_occurrence
from starsift.scratch import materialize

RUNS_SCHEMA = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_runs(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Delete from ``text`` every run of at least ``min_run`` lines that also begins at an earlier place.

    Earlier means in an earlier document or higher up in the same one, so the first occurrence of any line stays. Lines
    are compared without the white space around them. Blank lines neither count nor interrupt a run, and go with a run
    that they lie inside. Adds ``removed_runs``, as first and last line numbers from 0, and ``n_removed_lines``.
    By default one line is a run, so boilerplate goes even where it stands alone among a document's own lines.

    Every row is returned: a null text stays null, and one that loses all its lines becomes empty. Rows equal in id
    and text get the same result. The work per text is in proportion to its length.
    """
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    hashed = materialize(
        docs.select(*key_columns(), _hash_lines().alias("lines")), "line-hashes"
    )
    hashed = hashed.filter(size("lines") >= min_run)

    repeats = match_first_occurrence(_find_candidate_windows(hashed, min_run))
    windows = sort_array(collect_set(struct("position", "first_line", "last_line")))
    runs = repeats.groupBy(*KEY_COLUMNS).agg(windows.alias("windows"))
    runs = materialize(
        runs.select(
            *KEY_COLUMNS, _merge_windows(col("windows"), min_run).alias("runs")
        ),
        "line-runs",
    )
    return join_results(docs, runs, _remove_duplicate_runs)


def _hash_lines() -> Column:
    """The number and hash of each line that is not blank."""

    def describe(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(btrim(line, lit(WHITESPACE_CHARS))).alias("hash"),
        )

    lines = transform(split(sanitized_text(), "\n"), describe)
    return F.filter(lines, lambda line: line["hash"] != xxhash64(lit("")))


def _find_candidate_windows(hashed: DataFrame, width: int) -> DataFrame:
    """The windows that may repeat. One of a single line is its own fingerprint, so it need not be matched twice."""
    lines = col("lines")
    if width == 1:
        return hashed.select(
            *KEY_COLUMNS,
            inline(_extend_to_windows(lines, sequence(lit(0), size(lines) - 1), width)),
        )
    matches = match_first_occurrence(
        hashed.select(*KEY_COLUMNS, inline(_fingerprints(lines, width)))
    )
    both_ends = matches.select(inline(array(struct(*OCCURRENCE_KEY_COLUMNS), "source")))
    shared = both_ends.groupBy(*KEY_COLUMNS).agg(
        collect_set("position").alias("positions")
    )
    extensions = _extend_to_windows(lines, col("positions"), width)
    return materialize(
        hashed.join(shared, KEY_COLUMNS).select(*KEY_COLUMNS, inline(extensions)),
        "line-windows",
    )


def _window_hashes(lines: Column, start: Column, width: int) -> Column:
    return F.slice(lines, start + 1, width)["hash"]


def _fingerprints(lines: Column, width: int) -> Column:
    """The hash and position of the leftmost minimum of every window."""

    def minimum(start: Column) -> Column:
        window = _window_hashes(lines, start, width)
        return start + array_position(window, array_min(window)).cast("int") - 1

    positions = array_distinct(
        transform(sequence(lit(0), size(lines) - width), minimum)
    )
    return transform(
        positions,
        lambda at: struct(lines[at]["hash"].alias("hash"), at.alias("position")),
    )


def _extend_to_windows(lines: Column, positions: Column, width: int) -> Column:
    """Every window that reaches up or down from one of the ``positions``."""

    def window(start: Column) -> Column:
        return struct(
            xxhash64(_window_hashes(lines, start, width)).alias("hash"),
            start.alias("position"),
            lines[start]["number"].alias("first_line"),
            lines[start + width - 1]["number"].alias("last_line"),
        )

    starts = array_distinct(
        flatten(transform(positions, lambda at: sequence(at - width + 1, at)))
    )
    return transform(
        F.filter(starts, lambda start: start.between(0, size(lines) - width)), window
    )


def _merge_windows(windows: Column, width: int) -> Column:
    """Join sorted windows that touch or overlap into maximal runs."""

    def apart(window: Column, neighbour: Column) -> Column:
        return coalesce(
            F.abs(window["position"] - neighbour["position"]) > width, lit(True)
        )

    opening = F.filter(
        windows, lambda window, index: apart(window, get(windows, index - 1))
    )
    closing = F.filter(
        windows, lambda window, index: apart(window, get(windows, index + 1))
    )
    return arrays_zip(opening["first_line"], closing["last_line"]).cast(RUNS_SCHEMA)


def _remove_duplicate_runs(found: Column) -> dict[str, Column]:
    runs = coalesce(found["runs"], array().cast(RUNS_SCHEMA))
    removed = aggregate(
        runs,
        lit(0),
        lambda total, run: total + run["last_line"] - run["first_line"] + 1,
    )
    remaining = remove_ranges(
        split(sanitized_text(), "\n"), runs["first_line"], runs["last_line"]
    )
    return {
        "text": when(found.isNull(), col("text")).otherwise(
            array_join(remaining, "\n")
        ),
        "removed_runs": runs,
        "n_removed_lines": removed.cast("long"),
    }
