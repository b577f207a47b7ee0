"""The corpus operators applied to whole tables of a folder, with the columns their readers expect."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (bpe, class_model, decontaminate, language, license_scan, line_templates, ngram_join, phrases, secret_scan, sharding,
                            suffix_dedup, token_alignment, topk_search)
from storepulse.llm.pieces import read_ranks
from storepulse.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(3, 1))
    pieces = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    model = language.fit_languages(docs.where("not held_out"), pieces)
    return language.predict_language(docs, model, keep=["doc_id", "held_out"])


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    ids = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), definition)
    return bpe.decode_ids(ids.drop("text"), definition).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts by kind and lists of spans."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents"), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk_search.scaled_integers("embedding").alias("vector"))
    found = topk_search.search(vectors.where(F.col("vec_id") % 100 == 0), vectors)
    return found.select("query_id", "rank", "vec_id", "score")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return ngram_join.similar_documents(table(spark, folder, "documents"), size=4, percent=85)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents, with their place and how many words agree."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of all documents without boilerplate lines, with the number of lines dropped."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class model learnt from six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out(7, 2).alias("held_out"))
    model, counts = class_model.fit_classes(docs.where("not held_out"))
    return class_model.score_texts(docs, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that occur earlier, as counts and a digest."""
    cut = suffix_dedup.remove_repeated_strings(table(spark, folder, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept") + lost).cast("long").alias("n_bytes"), lost.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of two vocabularies stand for the same bytes, as counts and a digest of each document's groups."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), definition, model, keep=["doc_id"])
    n_links = F.size("links").cast("long")
    aligned = materialize(aligned.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"), "links"), "aligned")
    return token_alignment.weigh_links(aligned, token_alignment.count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The closest phrases of up to five words in every language of the documents."""
    return phrases.collocations(table(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or stated in every document, and where."""
    return license_scan.scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score")
