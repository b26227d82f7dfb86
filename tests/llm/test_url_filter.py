"""Test URL parsing, rule matching and model-based classification of unmatched URLs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from chainwright.llm.calibration import calibrate
from chainwright.llm.queries import URL_RULES
from chainwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    count_ngrams,
    classify_urls,
    compute_log_ratios,
)
from chainwright.sources.workspace import materialize
from tests.helpers import create_df
from tests.llm.corpus import (
    assert_native_plan,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)

# All URLs here are synthetic test data.
URL_CASES = {
    "https://A.Example.COM/en/x?q=1": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
    "http://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/fr/\n://y": ("net", "/fr/\n://y", "net/fr/", BLOCK),
    "http://example.com": ("example.com", "", None),
    "http://example.com?/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://Ä.planet/es/😀": ("Ä.planet", "/es/😀", None),
    "http://a.org/" + "long/" * 20_000: ("a.org", "/" + "long/" * 20_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_parses_host_and_path_and_matches_rules(spark):
    pages = create_df(
        spark, [(None, url) for url in URL_CASES] * 2, "page_id bigint, url string"
    )
    classified_df = classify_urls(
        add_colliding_columns(pages, "host", "verdict"), URL_RULES
    )
    assert_native_plan(classified_df)
    rows = check_and_drop_colliding_columns(classified_df)
    assert len(rows) == 2 * len(URL_CASES)
    for row in rows:
        expected = URL_CASES[row["url"]]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected)
        ] == expected
        assert row["verdict"] in (ALLOW, BLOCK) and 0 <= row["block_chance"] <= 1


def test_log_ratios_match_reference_witten_bell(spark):
    rows = [(n, n, prose(n, 3), n % 3 == 0, n % 3 == 1) for n in range(60)]
    key_schema = "spelling_hash long, spelling_check long"
    spellings = create_df(
        spark, rows, f"{key_schema}, spelling string, allow boolean, block boolean"
    )

    def extract_ngrams(text):
        padded = f"\x02\x02{text}\x03"
        return [
            (padded[index - 2 : index], padded[index])
            for index in range(2, len(padded))
        ]

    def mean_log_likelihood(text, label_index):
        context_counts = defaultdict(Counter)
        for context, symbol in (
            ngram
            for row in rows
            if row[label_index]
            for ngram in extract_ngrams(row[2])
        ):
            for start in range(3):
                context_counts[context[start:]][symbol] += 1
        total = 0
        for context, symbol in extract_ngrams(text):
            prob = 1 / 256
            for counts in filter(
                None, (context_counts[context[start:]] for start in (2, 1, 0))
            ):
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total / (len(text) + 1)

    ratios = compute_log_ratios(spellings, count_ngrams(spellings, 2), 2, materialize)
    expected = {
        row[0]: mean_log_likelihood(row[2], 4) - mean_log_likelihood(row[2], 3)
        for row in rows
    }
    assert {row[0]: row.log_ratio for row in ratios.collect()} == pytest.approx(
        expected
    )


def test_unmatched_hosts_are_classified_by_ngram_model(spark):
    vocabularies = {
        ALLOW: ["news", "science", "library", "recipes"],
        BLOCK: ["bets", "jackpot", "xx9"],
    }
    rows = [
        (
            f"http://{prose(n, 2, vocab)}.{domain}/{prose(n + 500, 3, vocab)}".replace(
                " ", "-"
            ),
            label,
        )
        for label, vocab in vocabularies.items()
        for n in range(200)
        for domain in (f"{label[0]}.test", "other.test")
    ]
    rules = [UrlRule(verdict, f"{verdict[0]}.test", "/") for verdict in vocabularies]
    classified_df = classify_urls(
        create_df(spark, rows, "url string, truth string"), rules
    )
    unmatched_rows = classified_df.filter("rule IS NULL").collect()
    assert len(unmatched_rows) == 400 and all(
        row.verdict == row.truth for row in unmatched_rows
    )


def test_trains_on_labelled_urls_without_rules(spark):
    vocabularies = {
        ALLOW: ["news", "science", "library", "recipes"],
        BLOCK: ["bets", "jackpot", "xx9"],
    }

    def make_labelled_urls(domain, seeds):
        return [
            (
                f"http://{prose(n, 2, vocab)}.{domain}/{prose(n + 500, 3, vocab)}".replace(
                    " ", "-"
                ),
                label,
            )
            for label, vocab in vocabularies.items()
            for n in seeds
        ]

    edge_cases = [
        (None, ALLOW),
        ("", None),
        ("http://a.test/", "unsure"),
        ("b", ALLOW),
        ("b", BLOCK),
    ]
    labelled_df = create_df(
        spark,
        make_labelled_urls("listed.test", range(200)) + edge_cases,
        "url string, verdict string",
    )
    pages = create_df(
        spark,
        make_labelled_urls("other.test", range(200, 250)),
        "url string, truth string",
    )
    rows = classify_urls(pages, labelled=add_colliding_columns(labelled_df)).collect()
    assert len(rows) == 100
    assert all(row.rule is None and row.verdict == row.truth for row in rows)


def test_calibration_recovers_known_curve(spark):
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * np.arcsinh(margins)))
    examples = create_df(
        spark, zip(margins.tolist(), labels.tolist()), "margin double, label boolean"
    )
    curve = calibrate(examples, col("margin"), col("label"), scale=1.0)
    assert (curve.slope, curve.intercept) == pytest.approx((2, -1), abs=0.1)
    assert calibrate(examples.limit(0), col("margin"), col("label"), 1.0) == (
        1.0,
        0.0,
        0.0,
    )
