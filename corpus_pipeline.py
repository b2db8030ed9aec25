"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root) and returns the documents that go on.  Its
result is written as Parquet in the session's checkpoint folder and read again as
the next stage's input, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import benchmark_overlap, exact_duplicates, near_duplicates, quality_selection, source_mixing
from lectern.llm.words import read_table
from lectern.session import new_workspace


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return quality_selection.drop_low_quality(docs, read_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row for each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates: four fifths of the phrases in common, or more."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: documents as often as their source's target takes them."""
    return source_mixing.write_out_mix(docs)


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the dataset's documents; returns the mix."""
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(path := f"{folder}/{place}")
        docs = spark.read.parquet(path)
    return docs
