"""Jobs that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text), each stored as
``<table>.parquet``. Large outputs are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    try_sum,
)

from parcelflow.llm.bpe import round_trip
from parcelflow.llm.chat import format_chats
from parcelflow.llm.expressions import literal_table
from parcelflow.llm.fill_in_middle import fill_in_middle, restore_texts
from parcelflow.llm.language import fit_language_model, identify_languages
from parcelflow.llm.neighbours import find_nearest_neighbours
from parcelflow.llm.packing import count_pools, tokenize_and_split, pack_pieces
from parcelflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from parcelflow.llm.sharding import HashRing, assign_shards
from parcelflow.llm.simhash import simhash_components
from parcelflow.llm.toxicity import fit_toxicity_model, score_toxicity
from parcelflow.llm.url_filter import filter_urls
from parcelflow.llm.vector_codes import compress_vectors
from parcelflow.llm.vocabulary import load_vocabulary
from parcelflow.operators.skew import join_skewed

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)

# DuckDB reference query for url_verdicts. Evaluates every rule against every page.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# DuckDB reference query for infilling_examples. Splits each text at offsets measured from its start.
INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [('0x' || substr(sha256(concat('1:', doc_id)), 1 + 8 * g, 8))::BIGINT FOR g IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || substr(body, 1, low) AS prefix, '<S>' || substr(body, high + 1) AS suffix,
           '<M>' || substr(body, low + 1, high - low) AS middle,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, load_vocabulary(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"),
        count_pools(docs),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known pattern and list the spans of all findings, without exposing values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(WORD_TOKENIZER, tokenizer_dir)
    return round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one, and return a manifest with checksums."""
    text = coalesce("text", lit(""))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, HashRing(SHARDS)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of three folds is excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to four bytes and report the quantization error per vector and in total per label."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = compressed.rows.withColumn("label", struct("label"))
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    return join_skewed(encoded, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as token ids, with a loss mask that selects the assistant's responses."""
    return format_chats(
        read_table(spark, data_dir, "conversations"),
        load_vocabulary(PACKING_TOKENIZER, tokenizer_dir),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents, returning split lengths and digests of output and restored text."""
    return restore_texts(
        fill_in_middle(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        col("prefix_units").alias("prefix_chars"),
        col("middle_units").alias("middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
