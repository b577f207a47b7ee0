"""Prepares a corpus of documents for language-model training, one stage after another.

Each stage takes the documents that the one before it kept. The stages' results are
written to the shared checkpoint folder, so a lost executor never repeats an earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, decontaminate, jobs, language, line_templates, ngram_join
from storepulse.llm.pieces import read_ranks
from storepulse.session import materialize

# Documents whose language is less certain are rejected.
LEAST_CERTAINTY = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language; texts without letters and undecided ones go."""
    model = language.fit_languages(docs, read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    found = language.predict_language(docs.select(F.struct("*").alias("document"), "text"), model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop recurring lines, and documents that consist of nothing else.

    Long lines that only a few documents share stay: those documents are mostly near copies,
    which the next stage finds and drops as a whole only while their text is complete.
    """
    kept = line_templates.drop_recurring_lines(docs.select(F.struct("*").alias("document"), "doc_id", "text"), long_lines=5)
    changed = F.col("n_dropped_lines") > 0
    n_chars = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars}
    return kept.where(~changed | (F.trim("text") != "")).select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    groups = ngram_join.similar_documents(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    leaks = decontaminate.benchmark_overlaps(docs, jobs.table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and their number, in place of columns named ``token_ids`` and ``n_tokens``."""
    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoded = bpe.encode_texts(docs, file.read())
    return encoded.withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
