"""Threshold-based heuristic quality rules, compiled into a single projection without UDFs."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from candlemill.llm.frames import let

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
_ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*$"

# Common English, French, German and Spanish stop words.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())


class Rule(NamedTuple):
    """Inclusive lower and upper bounds for a metric. ``None`` means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: try_divide(counts[numerator], counts[denominator])


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    "repeated_word_ratio": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_ratio": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": _ratio("n_ellipsis_lines", "n_lines"),
}

PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=3, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.04),
    Rule("repeated_word_ratio", most=0.5),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace the ``quality`` struct with text ``counts`` and ``failed`` metric names.

    Each row is evaluated independently on its full text, without a shuffle. Null text has no words
    or lines. A ratio with a zero denominator never fails a rule. See :func:`text_counts` for the
    count definitions.
    """
    if unknown_metrics := [
        rule.measure for rule in rules if rule.measure not in METRICS
    ]:
        raise ValueError(
            f"unknown measure(s) {unknown_metrics}; choose from {list(METRICS)}"
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            when(_violates_rule(rule, counts), rule.measure) for rule in rules
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        return struct(counts.alias("counts"), failed.alias("failed"))

    return docs.withColumn(
        "quality", let(text_counts(col("text"), stop_words), evaluate_rules)
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = METRICS[rule.measure](counts)
    return (value < lit(rule.least)) | (value > lit(rule.most))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of counts, splitting the text into words and lines only once each.

    Words are split on ASCII whitespace, and stop word matching is exact and case-sensitive. Lines
    are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs
    more than once in the text.
    """
    text = coalesce(text, lit(""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams, sorting to find duplicates in subquadratic time."""

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        indices = sequence(lit(1), size(trigrams) - 1)
        duplicate_idx = F.filter(
            indices, lambda i: trigrams[i]["words"] == trigrams[i - 1]["words"]
        )
        word_positions = transform(
            duplicate_idx,
            lambda i: array(
                *(trigrams[i - lag]["at"] + k for lag in range(2) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(word_positions)))

    sorted_trigrams = sort_array(
        transform(sequence(lit(0), size(words) - 3), build_trigram)
    )
    return when(size(words) > 3, let(sorted_trigrams, count_covered_words)).otherwise(0)
