"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Each result is
written to the shared work folder and read back, so a stage that fails can be
repeated from there and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.benchmark_overlap import without_contaminated
from visitlens.llm.language import UNKNOWN, identify, learn
from visitlens.llm.near_duplicates import keep_one_of_each_group
from visitlens.llm.packing import pack
from visitlens.llm.repeated_lines import without_repeated_lines
from visitlens.llm.tables import stored
from visitlens.llm.tokens import tokenizer_file
from visitlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all: NULL texts and those without a letter.

    Where no labelled document is there to learn from, the letters alone decide.
    """
    network = learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, network).where(F.col("language") != UNKNOWN).select("doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line; documents stay, with their new lengths."""
    cleaned = without_repeated_lines(docs).select("doc.*")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row for each piece of a document."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
