"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last return the columns of ``documents``. Null ids, null sources, duplicate rows and extra
columns are handled as documented by the operators in ``chainwright.llm``. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from chainwright.llm.documents import WORD_PATTERN
from chainwright.llm.line_dedup import drop_common_lines
from chainwright.llm.minhash import MinHash
from chainwright.llm.mixing import assign_cyclic_weights, mix_sources
from chainwright.llm.near_dedup import drop_near_duplicates
from chainwright.llm.quality_rules import filter_by_quality
from chainwright.llm.queries import MIX_OPTIONS, SOURCE_WEIGHTS, tokenize
from chainwright.llm.scratch import working_tables
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents, then drop documents with no words left."""
    cleaned = drop_common_lines(docs, min_documents=10).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
