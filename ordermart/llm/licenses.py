"""License notice detection using only DataFrame functions.

Texts are split into overlapping windows, with one stride per template size class, so any notice fits entirely in some
window. Each window keeps only the word shingles that occur in templates, since no others affect containment. MinHash
LSH retrieves candidate templates, which are verified by exact containment: the fraction of their shingles in the window.

A window that meets the containment threshold has a known lower bound on its Jaccard similarity with the template. The
number of LSH bands is chosen to keep the false negative rate at that bound below `miss_rate`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    flatten,
    lit,
    log2,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermart.llm.notices import PROPRIETARY_LICENSE_ID, NOTICES
from ordermart.operators.joins import lookup
from ordermart.session import create_local_df
from ordermart.storage import materialize

# Broadcast up to this many template shingles (eight bytes each). Larger vocabularies use a shuffle join.
BROADCAST_SHINGLES = 1_000_000

# ASCII letters and digits, plus the Unicode blocks for alphabetic and East Asian scripts.
_WORD_PATTERN = r"[a-z0-9\u00c0-\u1fff\u3040-\ud7ff]++"


@dataclass(frozen=True)
class MatchConfig:
    shingle_words: int = 3
    containment: float = 0.8
    rows_per_band: int = 2
    miss_rate: float = 1e-4

    def bands(self, min_size_ratio: float) -> int:
        """Return the number of LSH bands needed, given the minimum ratio of template shingles to window words."""
        min_jaccard = (
            self.containment
            * min_size_ratio
            / (1 + (1 - self.containment) * min_size_ratio)
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(min_jaccard**self.rows_per_band))
        )


def load_common_notices(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, NOTICES, "license string, text string")


def find_licenses(
    documents: DataFrame, templates: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `doc_id`, sorted `licenses`, top-ranked `license`, `matches` and all `candidates`.

    `templates` has `license` and `text` columns. Words are case-insensitive runs of ASCII letters, digits and non-ASCII
    letters. A license is a candidate if one of its templates meets the containment threshold. Each match reports the
    `containment` and the zero-based position of the first matched word. Matches are ranked by matched minus missing
    shingles, then by license name, both descending.

    Related notices have nearly identical text, so a candidate is dropped if other matches cover all of its matched
    positions. A proprietary (rights reserved) notice is kept only if no other license matches.

    A null or empty text has no licenses, and long texts are not truncated. Each input row produces one output row, even
    if its id is null or duplicated, so empty input returns no rows. Other columns are ignored, as are templates with a
    null name or fewer words than a shingle.
    """
    template_sets = materialize(_build_template_shingle_sets(templates, config))
    stride_stats = template_sets.groupBy("stride").agg(
        F.min(F.size("wanted")).alias("fewest"), F.sum(F.size("wanted")).alias("all")
    )
    stride_stats = stride_stats.collect()
    num_bands = max(
        (config.bands(row.fewest / (2 * row.stride)) for row in stride_stats), default=1
    )
    vocabulary = template_sets.select(
        "stride", explode("wanted").alias("shingle")
    ).distinct()
    if sum(row.all for row in stride_stats) <= BROADCAST_SHINGLES:
        vocabulary = broadcast(vocabulary)

    keyed = documents.select("doc_id", "text", xxhash64("doc_id", "text").alias("key"))
    hits = _explode_shingles(keyed, config.shingle_words, "key").join(
        vocabulary, "shingle"
    )
    # Prune early: most windows share only an incidental phrase with a template, too few shingles to meet the threshold.
    min_size = create_map(
        *(lit(value) for row in stride_stats or [(1, 1)] for value in row[:2])
    )[col("stride")]
    windows = materialize(
        _assign_windows(hits).filter(F.size("present") / min_size >= config.containment)
    )
    window_sets = windows.select("stride", "present").distinct()
    verified = _verify_candidates(window_sets, template_sets, num_bands, config)
    window_matches = lookup(windows, verified, ["stride", "present"], "inner")
    template_hits = F.filter(
        "places", lambda hit: array_contains("wanted", hit.shingle)
    )
    positions = transform(template_hits, lambda hit: hit.position)
    match = struct(
        F.round((2 * col("containment") - 1) * F.size("wanted")).alias("merit"),
        "license",
        "containment",
        (-array_min(positions)).alias("back"),
        positions.alias("positions"),
    )
    best_matches = window_matches.groupBy("key", "license").agg(
        F.max(match).alias("match")
    )
    per_document = best_matches.groupBy("key").agg(
        sort_array(collect_list("match"), asc=False).alias("ranked")
    )
    ranked = coalesce("ranked", array().cast(per_document.schema["ranked"].dataType))
    result = lookup(keyed.drop("text"), per_document, "key").select(
        "doc_id",
        _drop_redundant_matches(ranked).alias("matches"),
        sort_array(ranked["license"]).alias("candidates"),
    )
    license_exprs = (
        "sort_array(matches.license) AS licenses",
        "get(matches.license, 0) AS license",
    )
    return result.selectExpr("doc_id", *license_exprs, "matches", "candidates")


def _drop_redundant_matches(ranked: Column) -> Column:
    """Drop each match that the remaining matches make redundant, working from lowest to highest rank."""

    def drop_if_redundant(acc: Column, match: Column) -> Column:
        others = F.filter(acc, lambda other: other.license != match.license)
        unique_positions = array_except(match.positions, flatten(others["positions"]))
        is_needed = (F.size(unique_positions) > 0) & (
            (match.license != PROPRIETARY_LICENSE_ID) | (F.size(others) == 0)
        )
        return when(is_needed, acc).otherwise(others)

    def to_output_struct(match: Column) -> Column:
        fields = {
            "containment": match.containment,
            "license": match.license,
            "first_word": -match.back,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform(
        aggregate(reverse(ranked), ranked, drop_if_redundant), to_output_struct
    )


def _explode_shingles(rows: DataFrame, size: int, *keep_cols: str) -> DataFrame:
    """Return one row per shingle of `text`, with its `position`. Generators keep the scan in whole-stage codegen."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    tokenized = rows.select(*keep_cols, explode(array(words)).alias("words"))
    last_start = F.size("words") - size
    exploded = tokenized.select(
        "*",
        explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("position"),
    )
    shingle = xxhash64(
        *(col("words")[col("position") + offset] for offset in range(size))
    )
    return exploded.select(*keep_cols, "position", shingle.alias("shingle"))


def _build_template_shingle_sets(
    templates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each template's shingle set (`wanted`) and `stride`, its shingle count rounded up to a power of two."""
    valid_templates = (
        templates.select("license", "text")
        .filter(col("license").isNotNull())
        .distinct()
    )
    keyed = valid_templates.withColumn("template", xxhash64("license", "text"))
    shingles = _explode_shingles(keyed, config.shingle_words, "template", "license")
    return shingles.groupBy("template", "license").agg(
        collect_set("shingle").alias("wanted"),
        F.pow(2, ceil(log2(count("*")))).cast("int").alias("stride"),
    )


def _assign_windows(hits: DataFrame) -> DataFrame:
    """Group shingles into sliding windows two strides long and one stride apart, so each shingle is in two windows."""
    stride_index = expr("position DIV stride")
    exploded = hits.select(
        "*", explode(array(stride_index - 1, stride_index)).alias("window")
    )
    windows = exploded.groupBy("key", "stride", "window").agg(
        expr("collect_set(struct(position, shingle)) AS places")
    )
    return windows.select(
        "key",
        "stride",
        "places",
        sort_array(array_distinct("places.shingle")).alias("present"),
    )


def _lsh_band_keys(
    sets: DataFrame, key: str, shingles_col: str, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each set's `key` with the hash of each LSH band. MinHash values are aggregated before the shuffle."""
    shingles = sets.select(key, "stride", explode(shingles_col).alias("shingle"))
    banded = shingles.withColumn("number", explode(sequence(lit(1), lit(num_bands))))
    minhashes = (
        F.min(xxhash64("shingle", "number", lit(row))) for row in range(rows_per_band)
    )
    band_hash = xxhash64("stride", "number", *minhashes).alias("band")
    return banded.groupBy(key, "stride", "number").agg(band_hash).select(key, "band")


def _verify_candidates(
    window_sets: DataFrame,
    template_sets: DataFrame,
    num_bands: int,
    config: MatchConfig,
) -> DataFrame:
    """Return the LSH candidate templates that meet the containment threshold for each distinct window shingle set."""
    window_sets = window_sets.withColumn("content", xxhash64("stride", "present"))
    window_bands = _lsh_band_keys(
        window_sets, "content", "present", num_bands, config.rows_per_band
    )
    template_bands = _lsh_band_keys(
        template_sets, "template", "wanted", num_bands, config.rows_per_band
    )
    candidate_pairs = (
        lookup(window_bands, template_bands, "band", "inner")
        .select("content", "template")
        .distinct()
    )
    candidates = candidate_pairs.join(window_sets.drop("stride"), "content")
    containment = F.size(array_intersect("present", "wanted")) / F.size("wanted")
    scored = lookup(candidates, template_sets, "template", "inner").withColumn(
        "containment", containment
    )
    return scored.filter(col("containment") >= config.containment)
