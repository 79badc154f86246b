"""The corpus operators applied to the tables in a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.common import table
from spendscope.llm.decontamination import find_benchmark_items
from spendscope.llm.filter_audit import TEXT_FAILURES, audit_filters, mark_documents
from spendscope.llm.fuzzy_lines import dedupe_lines
from spendscope.llm.html_blocks import main_texts
from spendscope.llm.license_texts import license_texts
from spendscope.llm.near_duplicates import near_duplicates
from spendscope.llm.packing import pack
from spendscope.llm.phrases import mine_phrases
from spendscope.llm.repetition import judge_repetition
from spendscope.llm.secrets import find_secrets
from spendscope.llm.toxicity import score_toxicity
from spendscope.llm.url_templates import judge_urls

#: Openings of web addresses whose pages are never or always wanted.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the strong spans and all spans."""
    digest = F.sha2("secrets.base_spans", 256).alias("base_sha256")
    return find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex", digest, "secrets.spans"
    )


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is kept."""
    return judge_repetition(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one kept of each group."""
    return near_duplicates(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_texts(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_texts(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address is blocked or allowed, and by which rule."""
    judged = judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    columns = ("host", "path", "rule", "verdict", "template", "purity")
    return judged.select("page_id", *[f"address.{c}" for c in columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that every document holds, word for word or reworded."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, table(spark, tables_dir, "benchmark"))
    leaked = (F.size("contamination.item_ids") > 0).alias("leaked")
    return found.select("doc_id", "contamination.*", leaked)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document has too."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedupe_lines(docs).select("doc_id", "lines.*", "text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids never serve for learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return audit_filters(mark_documents(docs, table(spark, tables_dir, "labels")), [*TEXT_FAILURES, "E"])


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return mine_phrases(table(spark, tables_dir, "documents"))
