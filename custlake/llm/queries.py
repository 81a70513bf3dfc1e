"""The text and vector operators over the tables of a folder, each over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import (
    bpe, class_lm, filter_audit, line_dedup, nearest, packing, secrets, simhash, token_counts,
    top_products, toxicity, warc, whitening,
)
from custlake.llm.common import read_table, tokenizer_file
from custlake.session import scratch_dir

RANKS = "byte_bpe_50k.tiktoken"


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report every record as read back."""
    pages = read_table(spark, tables_dir, "pages")
    path = scratch_dir(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType.simpleString()
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        warc.capture_key("record_id", kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", warc.capture_key("refers_to", kind).alias("refers_to"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(RANKS))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return token_counts.section_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file(RANKS))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones hold."""
    return line_dedup.delete_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "lines_deleted", "text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, by cosine."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 50 = 0"), nearest.build_index(rows))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    return top_products.top_products(rows, rows.where("vec_id % 50 = 0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and its component of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(key: str) -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_file(RANKS))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of the secrets in every document, counted by kind and by whether they look live."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    every = F.col("secrets")
    base = F.filter(every, lambda s: s["kind"].isin(*secrets.BASE))

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(every, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.BASE),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(every).alias("spans"),
        F.size(F.filter(every, lambda s: s["live"])).cast("long").alias("n_live"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a class language model learned from nine in ten."""
    docs, tenth = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    # Documents without an id are learned from.
    return class_lm.score(docs, class_lm.fit(docs.where(F.coalesce(~tenth, F.lit(True))))).select(
        "doc_id", tenth.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "perplexity")
