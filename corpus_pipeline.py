"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's rows as Parquet and gives them to the next one. All stages but the
last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm import bpe, contamination, language, personal_data, simhash
from chainlens.llm.jobs import TOKENIZER, table
from chainlens.session import remove_scratch, scratch_dir

_ROW = "_pipeline_row"


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Rows with equal id and text have equal keys; ids alone may repeat or be null."""
    return docs.withColumn(_ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    prototypes = language.learn_prototypes(docs)
    if not prototypes:  # no document is labelled, so no language can be told
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language.predict_language(F.col("text"), prototypes)
    return docs.where(guess["lang_pred"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    docs = _with_row_key(docs)
    groups = simhash.near_duplicates(docs, id_col=_ROW, shingle=3, distance=2)
    first = groups.where(F.col(_ROW) == F.col("component_id")).select(_ROW).distinct()
    once = F.row_number().over(Window.partitionBy(_ROW).orderBy(_ROW))
    return docs.join(first, _ROW, "left_semi").withColumn("_copy", once).where("_copy = 1").drop("_copy", _ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, whole or edited."""
    docs = _with_row_key(docs)
    found = contamination.contaminated(docs, table(spark, data_dir, "benchmark"), id_col=_ROW)
    return docs.join(found.select(_ROW).distinct(), _ROW, "left_anti").drop(_ROW)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind; n_chars follows the new text."""
    return docs.withColumn("text", personal_data.redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to its text."""
    coded = bpe.encode_column(F.col("text"), bpe.tokenizer_file(TOKENIZER))
    rows = docs.select("doc_id", "lang", "source", coded.alias("c"))
    return rows.select("doc_id", "lang", "source", F.size("c.ids").alias("n_tokens"), "c.ids", "c.lossless")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; returns what the last one gives."""
    docs, before = table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = path
    return docs
