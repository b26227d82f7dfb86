"""Test quality metrics against reference counts, and rule ordering by rejections per unit cost."""

import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from chainwright.llm import quality_rules
from chainwright.llm.quality_rules import (
    MEASURES,
    STANDARD_RULES,
    RuleEstimate,
    QualityRule,
    evaluate_quality,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import (
    assert_native_plan,
    to_multiset,
    documents,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 30)} {prose(3, 59)} {prose(2, 30)}",
    "many_symbols": prose(4, 100).replace(" ", "# ", 11),
    "many_nonwords": " ".join(
        f"{word} {n + 100}" for n, word in enumerate(words_of(prose(5, 50)))
    ),
    "many_capitals": prose(6, 100).upper(),
    "repeated_lines": prose(7, 100) + "\nmenu" * 5,
    "short_words": prose(8, 100, [a + b for a in "abcdefg" for b in "hijklmn"]),
    "long_words": " ".join(word * 5 for word in words_of(prose(9, 100))),
}


def compute_expected_metrics(text: str | None) -> dict:
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_nonwords": sum(not any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_metrics_and_verdicts_match_reference(spark):
    valid_texts = [prose(10, 50), f"{prose(2, 30)} {prose(3, 60)} {prose(2, 30)}"]
    short_texts = [
        "a a",
        "a a a",
        "a a a a",
        "a b c\ta b\nc",
        "x\n \n \nx\nx\r\nX\nx",
        "ab c d a bc d",
    ]
    docs = add_colliding_columns(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), *valid_texts, *short_texts]),
        "kept",
        "n_words",
    )
    evaluated_df = evaluate_quality(docs, report=list(MEASURES))
    assert_native_plan(evaluated_df)
    rows = check_and_drop_colliding_columns(evaluated_df)
    for row in rows:
        expected = compute_expected_metrics(row["text"])
        failed_rules = [rule.name for rule in STANDARD_RULES if rule.fails(expected)]
        assert {name: row[name] for name in MEASURES} == expected
        assert row["rejected_by"] in (failed_rules or [None]) and row["kept"] == (
            not failed_rules
        )
    verdicts = {row["text"]: row["rejected_by"] for row in rows}
    assert [verdicts[text] for text in [*LOW_QUALITY_TEXTS.values(), *valid_texts]] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]

    filtered = check_and_drop_colliding_columns(filter_by_quality(docs))
    assert to_multiset(filtered, "doc_id", "text") == to_multiset(
        [r for r in rows if r["kept"]], "doc_id", "text"
    )
    assert {(row["kept"], row["n_words"]) for row in filtered} == {("mine", "mine")}


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("slow", "cheap", "twin", "idle")]
    outcomes = [([1, 1, 1, 0], 30), ([1, 0, 0, 0], 20), ([0, 0, 0, 0], 50)]
    cascade = order_rules(rules, [10, 1, 2, 0.5], outcomes)
    assert [(estimate.rule.name, estimate.rejects) for estimate in cascade] == [
        ("cheap", 0.3),
        ("slow", 0.2),
        ("idle", 0),
        ("twin", 0),
    ]


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    raising_rule = QualityRule(
        "trap", lambda m: when(m["n_words"] < 50, raise_error("reached")).isNotNull()
    )
    cascade = [RuleEstimate(rule, 1, 0) for rule in (STANDARD_RULES[0], raising_rule)]
    monkeypatch.setattr(quality_rules, "plan_cascade", lambda *_: cascade)
    docs = documents(spark, ["short", prose(0, 60)], odd=False)
    assert {row.rejected_by for row in evaluate_quality(docs).collect()} == {
        "too_few_words",
        None,
    }
    assert [row.doc_id for row in filter_by_quality(docs).collect()] == [1]
