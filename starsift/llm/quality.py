"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    exists,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm.documents import (
    WHITESPACE_CHARS,
    with_derived_columns,
    let,
    sanitized_text,
)


class QualityRule(NamedTuple):
    """One row of the threshold table: a measure and its inclusive bounds, either of which may be open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=2.5, at_most=15),
    QualityRule("symbol_ratio", at_most=0.15),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.6),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.5),
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

SYMBOL = "[#*$%&|<>]"
BULLET_LINE = r"^[ \t]*[-*•‣◦▪]"
ELLIPSES = ("...", "…")

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
REPEAT_WINDOW = 3


def apply_quality_rules(
    docs: DataFrame,
    rules: Iterable[tuple] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` of each text, the ``failed_rules`` among ``rules``, and ``kept`` if none.

    Only lines with a word count. ``n_dup_lines`` are those equal to an earlier line, and ``n_repeat_words`` are the
    words inside a three-word window that the text holds twice or more. Stop words match in any letter case.

    Every row is judged on its own, with no shuffle, so ids may be null or repeated. A null or empty text has counts
    and ratios of zero. A text of ``n`` words takes ``n log n`` steps, however repetitive it is.
    """
    rules = [QualityRule(*rule) for rule in rules]
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"Rules name unknown measures: {sorted(unknown)}")

    def verdict(counts: Column) -> dict[str, Column]:
        measures = {name: counts[name] for name in COUNTS}
        for name, (part, whole) in RATIOS.items():
            measures[name] = coalesce(try_divide(counts[part], counts[whole]), lit(0.0))
        breaches = [
            when(_violates_rule(rule, measures[rule.measure]), rule.measure)
            for rule in rules
        ]
        failed = array_compact(array(*breaches).cast("array<string>"))
        return {**measures, "failed_rules": failed, "kept": size(failed) == 0}

    # Exploding a single element keeps a later filter on ``kept`` from repeating the counting for each rule.
    return with_derived_columns(
        docs, explode(array(_text_counts(list(stop_words)))), verdict
    )


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    too_low = lit(False) if rule.at_least is None else value < rule.at_least
    too_high = lit(False) if rule.at_most is None else value > rule.at_most
    return too_low | too_high


def _text_counts(stop_words: list[str]) -> Column:
    def count(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(stop_words))
            ),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    def split(text: Column) -> Column:
        all_words = array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")
        worded_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        return let(
            all_words,
            lambda words: let(worded_lines, lambda lines: count(text, words, lines)),
        )

    return let(sanitized_text(), split)


def _ends_with_ellipsis(line: Column) -> Column:
    endings = [ellipsis + line_end for ellipsis in ELLIPSES for line_end in ("", "\r")]
    return exists(lit(endings), lambda ending: rtrim(line).endswith(ending))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by hash, take those that equal a neighbour, and measure the union of their words."""

    def window(start: Column) -> Column:
        content = xxhash64(*(words[start + step] for step in range(REPEAT_WINDOW)))
        return struct(content.alias("hash"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, index: Column) -> Column:
            before = get(windows, index - 1)
            after = get(windows, index + 1)
            return own["hash"].eqNullSafe(before["hash"]) | own["hash"].eqNullSafe(
                after["hash"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        steps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            steps, lit(0), lambda total, step: total + least(step, lit(REPEAT_WINDOW))
        )

    ordered = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), window)
    )
    return let(let(ordered, repeated_starts), words_covered)
