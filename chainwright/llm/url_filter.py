"""Rule-based URL filtering, falling back to the likelihood ratio of two character n-gram models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from chainwright.llm.calibration import calibrate
from chainwright.llm.documents import ascii_lower, left_join_lookup, text_or_empty
from chainwright.llm.scratch import Materializer, prepare_for_skew_join, working_tables
from chainwright.sources.workspace import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

# Groups 1 and 2 capture the host and the path.
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Sentinel characters that mark the start and end of a URL for the models.
START, END = "\x02", "\x03"

# Uniform character probability that both models back off to below order 0.
BASE_PROBABILITY = 1 / 256

# One fold of the labelled, normalized URLs is held out from training and used for calibration.
CALIBRATION_FOLDS = 5

# Margin, in nats per character, at which calibration starts to compress values.
MARGIN_SCALE = 0.05

# Salting spreads the occurrences of a hot n-gram, such as "https", over up to this many tasks.
NUM_SALTS = 256

SPELLING_KEY = ["spelling_hash", "spelling_check"]


class UrlRule(NamedTuple):
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    order: int = 4,
    block_threshold: float = 0.5,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_chance`` and ``verdict``.

    The longest rule matching the ``url`` sets the verdict, with ties going to the first rule.
    Matched URLs also train two character-level Markov models, one per verdict, which interpolate
    contexts of up to ``order`` characters with Witten-Bell smoothing. ``log_ratio`` is the block
    model's log-likelihood minus the allow model's, per character. It is calibrated on held-out URLs
    with known verdicts. A URL that matches no rule is blocked if its probability exceeds
    ``block_threshold``.

    ``labelled`` is additional training data of any size, with ``url`` and ``verdict`` columns, e.g.
    from allowlists and blocklists. It never overrides a rule or adds output rows. Rows with a null
    or unknown verdict are ignored in training, and a URL with both verdicts trains both models.

    A null URL, or one without ``://``, has an empty host and path and is classified by the models.
    Training URLs are deduplicated. Without training data, every probability is 0.5. Existing
    columns with the output names are overwritten. The rules compile to a single expression, which
    scales to hundreds of rules but not millions.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"a verdict is one of {VERDICTS}, not {invalid_verdicts}")
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    with_rules = parsed.withColumns(_first_matching_rule(rules))

    normalized_url = _normalize_url(text_or_empty("url"))
    join_key = {name: xxhash64(lit(name), normalized_url) for name in SPELLING_KEY}
    urls = with_rules.select("url", "verdict")
    if labelled is not None:
        urls = urls.union(labelled.select("url", "verdict"))
    distinct_urls = urls.groupBy(
        normalized_url.alias("spelling"),
        *(value.alias(name) for name, value in join_key.items()),
    ).agg(
        *(bool_or(col("verdict").eqNullSafe(label)).alias(label) for label in VERDICTS)
    )
    is_holdout = pmod(SPELLING_KEY[0], lit(CALIBRATION_FOLDS)) == 0
    with working_tables(pages.sparkSession) as checkpoint:
        distinct_urls = checkpoint(distinct_urls)
        counts = checkpoint(count_ngrams(distinct_urls.filter(~is_holdout), order))
        log_ratios = materialize(
            compute_log_ratios(distinct_urls, counts, order, checkpoint)
        )
        holdout = distinct_urls.filter(is_holdout & (col(ALLOW) != col(BLOCK)))
        calibration = calibrate(
            holdout.join(log_ratios, SPELLING_KEY),
            col("log_ratio"),
            col(BLOCK),
            MARGIN_SCALE,
        )

    block_prob = calibration.probability(col("log_ratio"))
    verdict = coalesce(
        "verdict", when(block_prob > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return left_join_lookup(with_rules, log_ratios, join_key).withColumns(
        {"block_chance": block_prob, "verdict": verdict}
    )


def count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each ``suffix`` of up to ``order`` + 1 characters per verdict."""
    labelled = urls.filter(col(ALLOW) | col(BLOCK))
    ngrams = labelled.select(*VERDICTS, _explode_ngrams(order)).groupBy("gram")
    top_order = ngrams.agg(*(count_if(label).alias(label) for label in VERDICTS))
    suffixes = top_order.select(*VERDICTS, _explode_suffixes(order)).groupBy("suffix")
    return suffixes.agg(*(F.sum(label).alias(label) for label in VERDICTS))


def compute_log_ratios(
    urls: DataFrame, counts: DataFrame, order: int, checkpoint: Materializer
) -> DataFrame:
    """Compute the mean ``log_ratio`` per normalized URL, scoring each distinct n-gram only once."""
    salt = pmod(SPELLING_KEY[1], lit(NUM_SALTS)).alias("salt")
    occurrences = urls.select(*SPELLING_KEY, salt, _explode_ngrams(order))
    salted_ngrams = checkpoint(occurrences.select("gram", "salt").distinct())
    salted_ratios = salted_ngrams.join(
        _ngram_log_ratios(salted_ngrams.select("gram").distinct(), counts, order),
        "gram",
    )
    return (
        occurrences.join(checkpoint(salted_ratios), ["gram", "salt"])
        .groupBy(*SPELLING_KEY)
        .agg(avg("log_ratio").alias("log_ratio"))
    )


def _ngram_log_ratios(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Compute the log-ratio of the two models' probabilities for each n-gram's last character."""
    context = left("suffix", length("suffix") - 1).alias("context")
    context_stats = counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in VERDICTS),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in VERDICTS),
    )
    levels = (
        ngrams.select("gram", _explode_suffixes(order))
        .join(counts, "suffix", "left")
        .withColumn("context", context)
        .join(prepare_for_skew_join(context_stats), "context", "left")
        .fillna(0)
    )
    level = struct(length("suffix"), *VERDICTS, *context_stats.columns[1:])
    backoff_chains = levels.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )

    def probability(label: str) -> Column:
        def interpolate(acc: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            num_distinct = level[f"{label}_kinds"]
            return coalesce(
                try_divide(level[label] + num_distinct * acc, total + num_distinct), acc
            )

        return aggregate("levels", lit(BASE_PROBABILITY), interpolate)

    return backoff_chains.select(
        "gram", log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> dict[str, Column]:
    """Return the longest matching ``rule`` and its ``verdict``, or nulls if no rule matches."""
    name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = in_domain & col("path").startswith(rule.path)
        name = name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return {"rule": name, "verdict": verdict}


def _normalize_url(url: Column) -> Column:
    """Lowercase the URL and replace every digit with 0, since the digits of an id carry no signal."""
    return translate(ascii_lower(url), "123456789", "0" * 9)


def _explode_ngrams(order: int) -> Column:
    padded_url = concat(lit(START * order), "spelling", lit(END))
    ngram_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded_url, ngram_pattern, 1)).alias("gram")


def _explode_suffixes(order: int) -> Column:
    suffixes = (right("gram", lit(size)) for size in range(1, order + 2))
    return explode(array(*suffixes)).alias("suffix")
