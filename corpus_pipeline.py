"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables. Both
classifiers are trained on the labelled tables in that directory, so their predictions do not depend on the input batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from parcelflow.llm.language import fit_language_model, filter_known_languages
from parcelflow.llm.packing import pack_documents
from parcelflow.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from parcelflow.llm.secret_scan import redact_secrets
from parcelflow.llm.simhash import SimHashConfig, drop_near_duplicates
from parcelflow.llm.toxicity import drop_toxic, fit_toxicity_model
from parcelflow.llm.vocabulary import load_vocabulary
from parcelflow.sources.files import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. If the labels lack either class, keep all rows.

    A text of any length is scored by its most toxic passage. Null and empty texts have nothing to score and are kept.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including texts that are null, empty or have no letters.

    Detection uses the full text, regardless of length. Texts that mix corpus languages are kept.
    """
    return filter_known_languages(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, identical texts and near-duplicates, keeping one row with the smallest id per group.

    Fingerprints cover the full text, regardless of length. Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a packed sequence.

    A null or empty text yields one piece with only the end-of-document token. Texts longer than a sequence are split.
    """
    packed_df = pack_documents(
        docs, load_vocabulary(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the checkpoint directory.

    Extra columns pass through every stage except the last. An empty input produces no rows.
    """
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
