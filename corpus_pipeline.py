"""From raw documents to training tokens: each stage works on all that the one before it kept."""

from pyspark.sql import DataFrame, SparkSession

from airlake.llm import decontamination, near_duplicates, passages, pieces, repeats, toxicity
from airlake.session import stage
from airlake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the toxic grade."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.harmless(docs, toxicity.fit(docs, toxicity.severity_grades(labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once."""
    return repeats.without_repeats(docs, passages.cut_texts(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode(docs, pieces.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
