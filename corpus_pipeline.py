"""Clean a corpus of documents and pack it into training sequences.

Each stage takes the documents that the stage before left and returns those it keeps, with
the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import jobs, personal_data, quality
from cohortkit.llm.simhash_dedup import near_duplicate_classes
from cohortkit.session import stored
from cohortkit.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects.  A missing text counts as empty, and a
    missing language or source as one of its own; without labels of both kinds all documents stay."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("_score", quality.quality(model)).where(quality.is_good(F.col("_score"))).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Rows that repeat an id stay once for each text.  Documents without an id can't be told apart and
    all stay."""
    classes = near_duplicate_classes(docs, words_per_shingle=4, max_distance=4)
    kept = classes.where("doc_id = component_id").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")).select(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    model = personal_data.train(docs)
    clean = docs.withColumn("text", personal_data.redacted("text", model))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, similar ones together."""
    return jobs.sequences(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("personal data redaction", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
