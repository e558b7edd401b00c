"""The text and vector jobs, each applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import bpe, chat, contamination, katz, language, lexical, licences, negatives, neighbours, personal_data, repeats, simhash, token_counts

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(language.remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    prototypes = language.learn_prototypes(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), prototypes).alias("p"))
    return rows.select("doc_id", "held_out", "p.lang_pred", "p.score")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    coded = bpe.round_trip(F.col("text"), bpe.tokenizer_file(TOKENIZER))
    return table(spark, folder, "documents").select("doc_id", coded.alias("c")).select("doc_id", "c.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    tokens = token_counts.count_tokens(F.col("text"), bpe.tokenizer_file(TOKENIZER))
    rows = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > 1024)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, plain or disguised."""
    found = personal_data.personal_data(F.col("text"))
    rows = table(spark, folder, "documents").select("doc_id", found.alias("p"))
    return rows.select("doc_id", *(f"p.n_{k}" for k in personal_data.KINDS), F.sha2("p.base", 256).alias("base_sha256"), "p.spans")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, whole or edited, and where."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document: one row for each."""
    found = F.explode(licences.find_licences(F.col("text"))).alias("l")
    return table(spark, folder, "documents").select("doc_id", found).select("doc_id", "l.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document has, as a digest."""
    rows = repeats.without_repeats(table(spark, folder, "documents"), window=13)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six of seven folds."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(language.remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    model = katz.fit(docs.where(~held_out))
    rows = katz.score(docs.select(F.col("doc_id").alias("id"), "text"), model).withColumnRenamed("id", "doc_id")
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, F.col("id") % 20 == 0, k=20).withColumnRenamed("id", "vec_id")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best by the words they share."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def labelled_hard_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the embeddings ``rows`` (vec_id, embedding, label)."""
    rows = rows.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and of its trained text, both read back from its training examples."""
    template = chat.Template()
    examples = chat.training_examples(turns, template)
    replies = F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("target", chat.trained_text(template).alias("text")))))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", F.length("text")).alias("text"), F.array_join(F.transform(replies, lambda r: r["text"]), "").alias("trained"), F.sum(F.length("text")).alias("formatted_chars")
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.withColumn("turns", template.read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
