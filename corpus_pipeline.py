"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes (spark, documents, folder of input tables) and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet and reads it back for the next,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm.jobs import training_labels
from tagpulse.llm.line_chunks import remove_repeated_chunks
from tagpulse.llm.near_duplicates import near_duplicate_groups
from tagpulse.llm.packing import pack_by_length, token_lengths
from tagpulse.llm.personal_data import mask_personal_data, train_personal_data
from tagpulse.llm.storage import Workspace, unused_name
from tagpulse.llm.toxicity import train_toxicity, with_toxicity
from tagpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return with_toxicity(docs, model).where("toxicity_score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already holds."""
    return remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one that is stored first.

    Rows are told apart by a number of their own, so texts that share a doc_id, or have none, are
    documents like all others.
    """
    row = unused_name(docs, "row")
    numbered = Workspace(spark, "numbered").keep(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    return numbered.join(groups.where(~F.col("kept")).select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs, train_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which batch each token sequence of each document belongs to."""
    return pack_by_length(token_lengths(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
