"""Quality rules applied as a short-circuit cascade, ordered by rejection rate per unit cost."""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chainwright.llm.documents import (
    WHITESPACE_CHARS,
    let,
    text_or_empty,
    temp_column_name,
    words,
)
from chainwright.sources.workspace import staged

SYMBOL_CHAR_PATTERN = "[#*$%&|<>]"

# Cost floor, as a fraction of a baseline scan of the sample. Smaller costs are lost in timing noise.
MIN_COST = 0.1


class TokenizedText(NamedTuple):
    """A document's text and its words, tokenized once because nearly all rules need them."""

    raw: Column
    words: Column


def _n_dup_lines(text: TokenizedText) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _non_blank_lines(text: TokenizedText) -> Column:
    return F.filter(
        split(text.raw, "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS)) != ""
    )


def _n_repeat_words(text: TokenizedText) -> Column:
    """Count words in repeated trigrams, sorting by a short hash and comparing text only on a match."""

    def count_repeated_words(tokens: Column) -> Column:
        n_trigrams = greatest(size(tokens) - 2, lit(0))
        trigrams = arrays_zip(
            *(F.slice(tokens, start, n_trigrams) for start in (1, 2, 3))
        )
        hashed = transform(
            trigrams, lambda trigram, pos: shiftleft(xxhash64(trigram), 32) + pos
        )
        candidates = _find_duplicates(
            hashed, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
        )

        def resolve_phrase(candidate: Column) -> Column:
            pos = candidate.bitwiseAND(2**31 - 1).cast("int")
            phrase = array_join(F.slice(tokens, pos + 1, 3), " ")
            return struct(phrase.alias("phrase"), pos.alias("place"))

        repeats = _find_duplicates(
            transform(candidates, resolve_phrase),
            lambda a, b: a.phrase == b.phrase,
            "place",
        )
        spans = transform(repeats, lambda pos: array(pos, pos + 1, pos + 2))
        return size(array_distinct(flatten(spans)))

    return let(text.words, count_repeated_words)


def _find_duplicates(
    values: Column, is_match: Callable, field: str | None = None
) -> Column:
    """Return the distinct values (or their ``field``) that match an adjacent value when sorted."""

    def pair_if_match(a: Column, b: Column) -> Column:
        return when(is_match(a, b), array(a, b)[field] if field else array(a, b))

    def compare_adjacent(sorted_values: Column) -> Column:
        return zip_with(
            sorted_values, F.slice(sorted_values, 2, size(sorted_values)), pair_if_match
        )

    return array_distinct(
        flatten(array_compact(let(sort_array(values), compare_adjacent)))
    )


def _make_regex_counter(pattern: str) -> Callable[[TokenizedText], Column]:
    return lambda text: regexp_count(text.raw, lit(pattern))


# Text measures available to rules. All are counts, and are 0 for null or empty text.
MEASURES = {
    "n_words": lambda text: size(text.words),
    # Code points in words.
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": _make_regex_counter(SYMBOL_CHAR_PATTERN),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    # Words that contain no letters.
    "n_nonwords": _make_regex_counter(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": _n_dup_lines,
    # Words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words": _n_repeat_words,
}


class QualityRule(NamedTuple):
    """A named predicate over a document's ``MEASURES`` that rejects the document when true."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


class RuleEstimate(NamedTuple):
    """A rule's runtime on the sample, and the fraction of sampled rows it is the first to reject."""

    rule: QualityRule
    seconds: float
    rejects: float


BASE_RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
)

STANDARD_RULES = (
    *BASE_RULES,
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("many_nonwords", lambda m: 100 * m["n_nonwords"] > 30 * m["n_words"]),
    QualityRule(
        "many_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the measures named in ``report``, then ``rejected_by`` (a rule name or null) and ``kept``.

    Evaluation stops at a document's first failed rule, so later measures are computed only if
    reported. There is no shuffle. Rules are ordered by profiling ``sample_rows`` documents. Because
    the order depends on timing, ``rejected_by`` may vary between runs for a document that fails
    several rules; ``kept`` is deterministic. The standard rules reject null and empty texts.
    """
    measured, measures, word_column = _with_measures(docs, report)
    failed_rule = _first_failed_rule(
        plan_cascade(docs, rules, report, sample_rows), measures
    )
    evaluated = measured.withColumn("rejected_by", failed_rule).drop(word_column)
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    cascade = plan_cascade(docs, rules, (), sample_rows)
    failed_rule = let(
        words(text_or_empty()),
        lambda tokens: _first_failed_rule(cascade, _build_measure_columns(tokens)),
    )
    return docs.filter(failed_rule.isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule on a random sample, and order the rules by rejections per second."""
    fraction = min(1.0, 1.2 * sample_rows / max(docs.count(), 1))
    sampled_docs = docs.select("text").sample(fraction, seed=0).limit(sample_rows)
    measured, measures, _ = _with_measures(sampled_docs, report)
    with staged(measured) as sample:
        predicates = [coalesce(rule.fails(measures), lit(False)) for rule in rules]
        outcomes = sample.groupBy(array(*predicates)).count().collect()
        scan_time = _time_predicate(sample, octet_length("text") > measures["n_words"])
        costs = [
            max(_time_predicate(sample, predicate) - scan_time, MIN_COST * scan_time)
            for predicate in predicates
        ]
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[RuleEstimate]:
    """Greedily order rules by how many of the remaining documents they reject per unit cost.

    ``outcomes`` counts the sampled documents by which rules they fail. Ties go to the cheaper rule.
    """
    total = max(sum(count for _, count in outcomes), 1)
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        reject_counts = {
            i: sum(count for fails, count in outcomes if fails[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (reject_counts[i] / costs[i], -costs[i]))
        cascade.append(
            RuleEstimate(rules[best], costs[best], reject_counts[best] / total)
        )
        remaining.remove(best)
        outcomes = [(fails, count) for fails, count in outcomes if not fails[best]]
    return cascade


def _first_failed_rule(
    cascade: Sequence[RuleEstimate], measures: Mapping[str, Column]
) -> Column:
    failed_rule = when(lit(False), "")
    for rule, _, _ in cascade:
        failed_rule = failed_rule.when(rule.fails(measures), rule.name)
    return failed_rule


def _build_measure_columns(tokens: Column) -> dict[str, Column]:
    text = TokenizedText(text_or_empty(), tokens)
    return {name: measure(text).cast("long") for name, measure in MEASURES.items()}


def _with_measures(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column], str]:
    """Return ``docs`` with words and reported measures, all measure columns, and the word column name."""
    word_column = temp_column_name()
    measures = _build_measure_columns(col(word_column))
    tokenized = docs.withColumn(word_column, words(text_or_empty()))
    measured = tokenized.withColumns({name: measures[name] for name in report})
    return measured, measures | {name: col(name) for name in report}, word_column


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.select(predicate).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
