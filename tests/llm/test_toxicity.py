"""Test that the toxicity classifier generalizes to documents whose labels are held out."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chainwright.llm.queries import toxicity_scores
from chainwright.llm.toxicity import score_toxicity, train_toxicity
from chainwright.sources.tables import read_table
from tests.helpers import create_df
from tests.llm.corpus import (
    documents,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)

# Word stems used to generate synthetic insults.
STEMS = ("zwoggl", "quixv", "hyjjw")


def insulting(seed: int, count: int) -> str:
    words = words_of(prose(seed, count))
    rng = random.Random(seed)
    for index in rng.sample(range(count), 2 + count // 50):
        words[index] = rng.choice(STEMS) + rng.choice(["e", "ING!", "s,", f"o{seed}"])
    return " ".join(words)


def test_learns_synthetic_insults_despite_heavily_duplicated_example(spark):
    texts = [(insulting if n % 5 == 0 else prose)(n, 40 + n % 300) for n in range(800)]
    near_duplicates = [f"{insulting(0, 300)} tender gardening {n}" for n in range(300)]
    texts += [*near_duplicates, f"{prose(1, 30)} tender gardening"]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (800 + n, 1) for n in range(300)
    ]
    labels += [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (9008, 0),
        (9009, 0),
        (77_777, 1),
    ]
    docs = add_colliding_columns(documents(spark, texts), "score", "toxic", "is_toxic")
    model = train_toxicity(docs, create_df(spark, labels, "doc_id bigint, toxic int"))
    rows = check_and_drop_colliding_columns(score_toxicity(docs, model, threshold=0.3))

    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    predictions = {row["doc_id"]: row["predicted"] for row in rows}
    assert sum(predictions[n] != (n % 5 == 0) for n in range(500, 800)) <= 3
    assert [predictions[n] for n in (1100, 9001, 9002, -9011)] == [0] * 4


def test_held_out_f1_meets_threshold(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / F.sum(col("predicted") + col("toxic"))
    )
    assert labelled_df.agg(f1).first()[0] >= 0.8


def test_all_scores_are_one_half_without_labels(spark):
    docs = documents(spark)
    model = train_toxicity(docs, create_df(spark, [], "doc_id bigint, toxic int"))
    assert {row.score for row in score_toxicity(docs, model).collect()} == {0.5}
