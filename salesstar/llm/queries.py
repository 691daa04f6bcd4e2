"""One function per operator, applying it to the tables of a folder.

Each takes ``(spark, base_dir)`` and returns a DataFrame over every row of the
tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm import language_id
from salesstar.llm.ann_index import nearest_vectors
from salesstar.llm.collocations import collocations as phrase_collocations
from salesstar.llm.fingerprints import compare_with_edits
from salesstar.llm.mixing import mix_sources
from salesstar.llm.near_duplicates import near_duplicates as near_duplicate_groups
from salesstar.llm.ngram_join import similar_documents as similar_by_ngrams
from salesstar.llm.packing import pack_documents
from salesstar.llm.sentence_spans import remove_repeated_spans
from salesstar.llm.repeated_bytes import remove_repeated_bytes
from salesstar.llm.secret_scan import KINDS, listed, scan_secrets


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of four permitted lengths."""
    return pack_documents(_read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weight to one and a half times their words."""
    return mix_sources(_read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language_id.held_out(), F.lit(False))
    model = language_id.train(documents.where(~held_out))
    return (language_id.identify(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicate_groups(_read(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches and all spans."""
    found = scan_secrets(_read(spark, base_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding, by inner product."""
    return nearest_vectors(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, and how alike they and the next document are."""
    return compare_with_edits(_read(spark, base_dir, "documents"))


def repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of sentences that occur earlier in the corpus."""
    return remove_repeated_spans(_read(spark, base_dir, "documents"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without all strings of 400 bytes that occur more than once."""
    return remove_repeated_bytes(_read(spark, base_dir, "documents"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two to four words that belong together most, per language."""
    return phrase_collocations(_read(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return similar_by_ngrams(_read(spark, base_dir, "documents"))
