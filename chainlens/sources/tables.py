"""Raw ledger tables stored as Parquet files under one folder.

Every reader applies a declared schema, so column pruning and filter pushdown
reach the Parquet scan and no schema is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainlens import schemas


class LedgerTables:
    """The five raw inputs of the ledger jobs, read from ``root/<name>.parquet``.

    * ``block_docs``    block documents, one per fetch
    * ``tx_docs``       decoded transaction documents
    * ``tx_json``       transaction documents as raw JSON text
    * ``block_feed``    messages read from the ledger topics
    * ``stored_blocks`` the block table as loaded before the documents
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def block_docs(self) -> DataFrame:
        return self.read("block_docs", schemas.BLOCK_DOC)

    def tx_docs(self) -> DataFrame:
        return self.read("tx_docs", schemas.TX_DOC)

    def tx_json(self) -> DataFrame:
        return self.read("tx_json", schemas.TX_JSON)

    def block_feed(self) -> DataFrame:
        return self.read("block_feed", schemas.FEED)

    def stored_blocks(self) -> DataFrame:
        return self.read("stored_blocks", schemas.BTC_BLOCK)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported JSON-lines documents with a declared schema.

    Lines that do not parse are kept in a ``_corrupt_record`` column so the
    caller can quarantine them instead of failing the job.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder that receives Parquet files, or one exported file.

    Spark's file source watches folders; a single file is addressed with a
    glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = path if fs.getFileStatus(hp).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(target)
