"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Toxicity filtering runs
first so that deduplication never retains a toxic document as a group's only copy. Secrets are masked before
tokenization.

Every stage processes the full text, treats null text as empty, and returns no rows for empty input. All stages except
the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from ordermart.llm.decontamination import find_contamination
from ordermart.llm.jaccard import drop_near_duplicates
from ordermart.llm.packing import pack_documents
from ordermart.llm.queries import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    table,
    resolve_tokenizer_path,
    load_training_labels,
)
from ordermart.llm.secret_scan import redact_secrets
from ordermart.llm.token_files import write_packed_files
from ordermart.llm.toxicity import score_toxicity, train_toxicity
from ordermart.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Empty text is scored by the model's bias term alone. Rows with the same ID (including null) are all dropped if any
    of them is toxic.
    """
    model = train_toxicity(
        table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return _exclude_rejected(
        docs, score_toxicity(docs, model).filter(col("score") >= TOXICITY_THRESHOLD)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group.

    Uses five-word shingles and a Jaccard similarity threshold of 0.8. Texts with no words never match other texts.
    Only one row is kept per ID.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that overlap with the benchmark in `sf_dir`.

    Empty texts are kept. Rows with the same ID (including null) are all dropped if any of them is contaminated.
    """
    return _exclude_rejected(
        docs,
        find_contamination(docs, table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` if present. No rows are dropped, and null text stays null."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per segment with its position, `ids` and CRC32.

    Use `assemble_sequences` to combine the rows into full sequences. Empty text produces only the end token, and
    duplicate documents are all packed.
    """
    packed = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=0)
    return packed.withColumn("ids_crc32", crc32("ids"))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop all rows whose `doc_id` appears in `rejected`, using a null-safe anti join."""
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared scratch space."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_files(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like `run`, but write the packed sequences and their masks to a new `output_dir` in `TokenFile` format.

    Returns the file manifest.
    """
    return write_packed_files(
        _apply_stages(STAGES[:-1], spark, sf_dir),
        output_dir,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=0,
    )


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
