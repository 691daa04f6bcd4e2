"""From raw documents to training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns packed sequences.  Between stages
the documents are written as Parquet under the shared output folder, so a lost
executor costs no more than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm import language_id
from salesstar.llm.mixing import mixed_documents
from salesstar.llm.near_duplicates import near_duplicates
from salesstar.llm.packing import pack_documents
from salesstar.llm.secret_scan import redacted
from salesstar.session import new_output_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that no learned language codes in fewer bits than they have."""
    model = language_id.train(docs)
    # Renamed on the way, so that no column of the documents clashes with those of the prediction.
    names = {c: c if c == "text" else f"document_{c}" for c in docs.columns}
    found = language_id.identify(docs.withColumnsRenamed(names), model)
    return (found.where((F.col("lang_pred") != language_id.UNDETERMINED)
                        & (F.col("bits_per_byte") < 8))
            .select(*[F.col(name).alias(c) for c, name in names.items()]))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return redacted(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences; ``piece`` holds the bytes of each piece.

    The token that ends a document has no byte, so the last piece is one shorter than its length.
    """
    # Ids may repeat with other texts, so a document is known by both.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.struct("doc_id", "text").alias("document"))
    texts = keyed.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "key")
    packed = pack_documents(keyed.select("doc_id", F.col("document.text").alias("text"))).withColumnRenamed("doc_id", "key")
    piece = F.substring(F.coalesce(F.col("document.text"), F.lit("")).cast("binary"), F.col("piece_start").cast("int") + 1,
                        F.col("piece_length").cast("int"))
    return (packed.join(texts, "key")
            .select("document.doc_id", *[c for c in packed.columns if c != "key"], piece.alias("piece")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus_{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
