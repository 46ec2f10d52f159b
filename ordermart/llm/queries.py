"""Queries that run each operator with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding, label). Large outputs are summarized as counts and digests.
"""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from ordermart.llm.decontamination import find_contamination
from ordermart.llm.jaccard import cluster_near_duplicates
from ordermart.llm.labelled import is_held_out
from ordermart.llm.licenses import load_common_notices, find_licenses
from ordermart.llm.neighbours import find_embedding_duplicates
from ordermart.llm.packing import tokenize_and_chunk, pack_chunks
from ordermart.llm.pivot_search import build_pivot_table, top_inner_products
from ordermart.llm.quality import score_quality, train_quality
from ordermart.llm.secret_scan import PATTERN_KINDS, find_secrets
from ordermart.llm.token_files import read_token_files, write_token_files
from ordermart.llm.toxicity import score_toxicity, train_toxicity
from ordermart.llm.vector_codes import encode_vectors, train_codebooks
from ordermart.operators.joins import salted_lookup
from ordermart.storage import materialize, create_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_ID_MODULUS = 50
PACKING_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out 20% of the labels."""
    documents = table(spark, folder, "documents")
    return _apply_threshold(
        score_quality(
            documents, train_quality(documents, load_training_labels(spark, folder))
        ),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out 20% of the labels."""
    documents = table(spark, folder, "documents")
    return _apply_threshold(
        score_toxicity(
            documents, train_toxicity(documents, load_training_labels(spark, folder))
        ),
        TOXICITY_THRESHOLD,
    )


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder), end_id=0
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return build_packing_plan(table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to scratch token files and read them back, with a checksum in place of the token ids."""
    output_path = create_scratch_path(spark, "tokens", expiring=True)
    write_token_files(
        table(spark, folder, "documents"),
        output_path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(table(spark, folder, "embeddings"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's four-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = table(spark, folder, "embeddings")
    codebooks = train_codebooks(embeddings)
    encoded = materialize(encode_vectors(embeddings, codebooks, carry=["label"]))
    # Serialize the label as JSON to make the join key null-safe.
    encoded = encoded.withColumn("label", to_json(struct("label")))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return salted_lookup(encoded, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner products against all other vectors for each vector whose id is divisible by 50."""
    embeddings = table(spark, folder, "embeddings")
    return top_inner_products(
        build_pivot_table(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common license notices in each document."""
    return find_licenses(table(spark, folder, "documents"), load_common_notices(spark))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items matched."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
