"""Reader for many CSV files with per-file headers and multi-line quoted fields.

Spark's CSV source cannot handle this on its own. In multi-line mode it reads each file in a single task, it applies the
first file's column order to all files, and it does not distinguish records with too few fields from those with too
many. Instead, files are scanned as splittable text, lines are reassembled into records where a quoted field spans
them, and each record is then parsed.

Dialect: fields are comma-separated, double quotes protect commas and line breaks, and a doubled quote is an escaped
quote. Backslashes are literal, as are quotes that do not start a field. Lines end in LF or CRLF. Empty lines outside
quotes are skipped, empty fields are null, and whitespace is not trimmed. A number that would have to be rounded to fit
its column is invalid.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from ordermart.functions.cleaning import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_exact_decimal,
    literal,
    matches,
    safe_timestamp,
)
from ordermart.operators.joins import lookup
from ordermart.session import union_all
from ordermart.storage import materialize

EXTRA_FIELD = "extra_field"
BAD_VALUE = "bad_value"
UNCLOSED_QUOTE = "unclosed_quote"
_FILE_COLUMNS = ("file", "folder", "file_name")
# Fields up to this limit get their own column. The rest share an array, so wide files add no cost to narrow ones.
_MAX_INLINE_FIELDS = 12

# Possessive quantifiers never backtrack, so these patterns run in linear time and constant stack on any field length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f',((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+)'
_ENDS_IN_QUOTES_PATTERN = (
    f'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    name_glob: str = "*",
) -> DataFrame:
    """Read the physical lines of the files matching `name_glob`, along with each line's file and `block` offset."""
    lines_df = (
        reader.format("text")
        .options(lineSep="\n", pathGlobFilter=name_glob)
        .load(paths)
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "value",
    )


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from a file, matched by exact header name or by position.

    Extra columns in the file are ignored, and missing columns are null.
    """

    schema: StructType
    by_position: bool = False

    def slots(self) -> list["_Slot"]:
        if self.by_position:
            return [
                _Slot(str(index), field.dataType)
                for index, field in enumerate(self.schema)
            ]
        return [
            _Slot(f"array_position(names, {literal(field.name)}) - 1", field.dataType)
            for field in self.schema
        ]

    def indexes(self) -> str:
        """Return a SQL expression for the indexes of all `slots` as a single array."""
        if self.by_position:
            return f"sequence(0, {len(self.schema) - 1})"
        name_literals = ", ".join(map(literal, self.schema.names))
        return f"transform(array({name_literals}), name -> int(array_position(names, name)) - 1)"


class _Slot(NamedTuple):
    """A field's index, as SQL over the header's `names` (negative or null if the field is absent), and data type."""

    index: str
    kind: DataType


@dataclass(frozen=True)
class CsvFiles:
    """The raw records of a set of CSV files, not yet split into fields.

    `listing` has one row per non-empty file. `headers` has one row per file with a header, including its column
    `names`. `records` has one row per data record, including the `line_no` on which it starts. All three include a
    numeric `file` ID and the last two path components, `folder` and `file_name`.
    """

    listing: DataFrame
    headers: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame, scratch_dir: str | None = None) -> "CsvFiles":
        """Build records from the output of `scan_lines`, materializing it in scratch space for reuse by later passes.

        The files are scanned only once, because a second scan could split them into different blocks. Most lines are
        already complete records. Only headers and blocks that overlap a multi-line record are shuffled.
        """
        lines_df = materialize(_with_quote_transitions(lines_df), scratch_dir)
        blocks_df = materialize(_summarize_blocks(lines_df), scratch_dir)
        numbered_df = _with_line_numbers(lines_df, blocks_df)
        is_standalone = expr(
            "NOT has_opening AND starts_inside = 0 AND line_no != header_line"
        )
        assembled_df = materialize(
            _assemble_records(numbered_df.filter(~is_standalone)), scratch_dir
        )

        headers_df = materialize(
            assembled_df.filter("is_header").selectExpr(
                *_FILE_COLUMNS, f"{_unquoted_fields_sql('text')} AS names"
            ),
            scratch_dir,
        )

        non_header_df = assembled_df.filter("NOT is_header").drop("is_header")
        standalone_df = numbered_df.filter(is_standalone & ~col("is_empty")).withColumn(
            "is_unclosed", lit(False)
        )
        records_df = non_header_df.unionByName(
            standalone_df.select(*non_header_df.columns)
        )
        return cls(blocks_df.select(*_FILE_COLUMNS).distinct(), headers_df, records_df)

    def named(self, file_name: str) -> "CsvFiles":
        """Filter to the files with the given name, in any directory."""
        has_name = col("file_name") == file_name
        return CsvFiles(
            self.listing.filter(has_name),
            self.headers.filter(has_name),
            self.records.filter(has_name),
        )

    def fields(self) -> DataFrame:
        """Return each record with its file's `header_width` and that many string `fields`, null if empty or missing."""
        split_df = _split_fields(self._with_header([]))
        return split_df.withColumn(
            "fields",
            expr(
                f"transform(sequence(0, header_width - 1), at -> {_field_at_sql('at')})"
            ),
        )

    def typed(self, layout: CsvLayout) -> DataFrame:
        """Parse each record into a `_record` metadata struct (see `judged`), followed by the layout's typed columns."""
        value_cols = [f"value_{i}" for i in range(len(layout.schema))]
        return (
            self._bind(layout.slots())
            .selectExpr("_record", *value_cols)
            .toDF("_record", *layout.schema.names)
        )

    def judged(self, layouts: Mapping[str, CsvLayout]) -> DataFrame:
        """Validate the records of files with different layouts in a single pass. `layouts` is keyed by file name.

        The output columns are `folder`, `file_name`, `line_no`, `text`, `is_short`, `defect` (set for invalid records)
        and `texts`. `texts` holds the string fields in layout order, for `cast_text_fields` and `text_fields_array`.
        It is a struct so that jobs reading the stored records can prune the fields they do not use.
        """
        # Strings need no validation. For every other type, all layouts share one slot for their n-th column of it.
        cases_by_slot = defaultdict(list)
        for file_name, layout in layouts.items():
            type_counts = Counter()
            for index, dtype in layout.slots():
                if not isinstance(dtype, StringType):
                    type_counts[dtype] += 1
                    cases_by_slot[dtype, type_counts[dtype]].append(
                        f"WHEN {literal(file_name)} THEN {index}"
                    )
        slots = [
            _Slot(f"CASE file_name {' '.join(cases)} END", dtype)
            for (dtype, _), cases in cases_by_slot.items()
        ]
        index_cases = (
            f"WHEN {literal(file_name)} THEN {layout.indexes()}"
            for file_name, layout in layouts.items()
        )
        parsed_df = self._bind(
            slots, f"CASE file_name {' '.join(index_cases)} END AS wanted"
        )
        max_width = max([1, *(len(layout.schema) for layout in layouts.values())])
        text_exprs = [
            f"{_field_at_sql(f'get(wanted, {i})')} AS field_{i}"
            for i in range(min(max_width, _MAX_INLINE_FIELDS))
        ]
        if max_width > _MAX_INLINE_FIELDS:
            text_exprs.append(
                f"transform(slice(wanted, {_MAX_INLINE_FIELDS + 1}, {max_width}), at -> {_field_at_sql('at')}) AS others"
            )
        validated_df = parsed_df.selectExpr(
            "_record.*", f"struct({', '.join(text_exprs)}) AS texts"
        )
        return validated_df.filter(col("file_name").isin(*layouts))

    def _with_header(self, slots: Sequence[_Slot], *header_exprs: str) -> DataFrame:
        index_exprs = (f"int({slot.index}) AS slot_{i}" for i, slot in enumerate(slots))
        headers_df = self.headers.selectExpr(
            "file", "size(names) AS header_width", *index_exprs, *header_exprs
        )
        return lookup(self.records, headers_df, "file", "inner")

    def _bind(self, slots: Sequence[_Slot], *header_exprs: str) -> DataFrame:
        text_exprs = {
            f"text_{i}": _field_at_sql(f"slot_{i}") for i in range(len(slots))
        }
        split_df = _with_columns_evaluated_once(
            _split_fields(self._with_header(slots, *header_exprs)), text_exprs
        )
        value_exprs = {
            f"value_{i}": cast_field_sql(text_col, slots[i].kind)
            for i, text_col in enumerate(text_exprs)
        }
        cast_failed_sql = " OR ".join(
            f"(value_{i} IS NULL AND {text_col} IS NOT NULL)"
            for i, text_col in enumerate(text_exprs)
            if not isinstance(slots[i].kind, StringType)
        )
        defect_sql = (
            f"CASE WHEN is_unclosed THEN '{UNCLOSED_QUOTE}' WHEN field_count > header_width THEN '{EXTRA_FIELD}' "
            f"WHEN {cast_failed_sql or 'false'} THEN '{BAD_VALUE}' END"
        )
        metadata_sql = f"struct(folder, file_name, line_no, text, field_count < header_width AS is_short, {defect_sql} AS defect)"
        return _with_columns_evaluated_once(split_df, value_exprs).withColumn(
            "_record", expr(metadata_sql)
        )


def filter_valid_rows(typed_df: DataFrame) -> DataFrame:
    """Filter the output of `CsvFiles.typed` to records with no defect."""
    return typed_df.filter("_record.defect IS NULL")


def cast_text_fields(layout: CsvLayout) -> list[Column]:
    """Return the layout's typed columns, cast from the `texts` of a valid `CsvFiles.judged` record."""
    return [
        expr(cast_field_sql(_text_field_sql(i), field.dataType)).alias(field.name)
        for i, field in enumerate(layout.schema)
    ]


def text_fields_array(validated_df: DataFrame) -> Column:
    """Return the `texts` of `CsvFiles.judged` as an array. Elements beyond a record's layout are null or absent."""
    field_names = validated_df.schema["texts"].dataType.names
    inline_fields = array(
        *(f"texts.{name}" for name in field_names[:_MAX_INLINE_FIELDS])
    )
    return (
        concat(inline_fields, "texts.others")
        if len(field_names) > _MAX_INLINE_FIELDS
        else inline_fields
    )


def cast_field_sql(text_sql: str, dtype: DataType) -> str:
    """Return a SQL expression that casts a string field to `dtype`, yielding null for invalid values."""
    if isinstance(dtype, StringType):
        return text_sql
    if isinstance(dtype, TimestampType):
        return safe_timestamp(text_sql)
    if isinstance(dtype, DecimalType):
        return parse_exact_decimal(text_sql, dtype.precision, dtype.scale)
    cast_sql = f"try_cast({text_sql} AS {dtype.simpleString()})"
    if isinstance(dtype, (IntegralType, FractionalType)):
        return f"CASE WHEN {matches(text_sql, INTEGER_PATTERN if isinstance(dtype, IntegralType) else NUMBER_PATTERN)} THEN {cast_sql} END"
    return cast_sql


def _text_field_sql(index: int) -> str:
    return (
        f"texts.field_{index}"
        if index < _MAX_INLINE_FIELDS
        else f"texts.others[{index - _MAX_INLINE_FIELDS}]"
    )


def _raw_fields_sql(text_sql: str) -> str:
    return f"regexp_extract_all(concat(',', {text_sql}), r'{_FIELD_PATTERN}', 1)"


def _field_count_sql(text_sql: str) -> str:
    comma_count = (
        f"octet_length({text_sql}) - octet_length(replace({text_sql}, ',', ''))"
    )
    return f"""if(contains({text_sql}, '"'), size({_raw_fields_sql(text_sql)}), 1 + {comma_count})"""


def _unquoted_fields_sql(text_sql: str) -> str:
    """Return SQL that splits a record into unquoted fields. It is stateless, so records cannot affect each other."""
    is_quoted = """length(raw) > 1 AND startswith(raw, '"') AND endswith(raw, '"')"""
    unquoted = (
        f"""if({is_quoted}, replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    )
    return f"""if(contains({text_sql}, '"'), transform({_raw_fields_sql(text_sql)}, raw -> {unquoted}), split({text_sql}, ','))"""


def _field_at_sql(index: str) -> str:
    return f"nullif(get(fields, {index}), '')"


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns via a generator, because later filters re-evaluate a regular column at every reference."""
    aliased_exprs = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return (
        df.selectExpr("*", f"inline(array(struct({aliased_exprs})))") if columns else df
    )


def _split_fields(records_df: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        records_df, {"fields": _unquoted_fields_sql("text")}
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add columns describing how each line changes the quote state (inside or outside a quoted field).

    A line either leaves the state unchanged, flips it (`toggle`), or sets it regardless of the prior state (`forced`).
    """
    normalized_df = lines_df.selectExpr(
        "path",
        "if(contains(file_name, '%'), url_decode(replace(file_name, '+', '%2B')), file_name) AS file_name",
        "block",
        "xxhash64(path, block) AS block_key",
        "monotonically_increasing_id() AS position",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
    )
    has_quote = """contains(text, '"')"""
    quote_prefixed = """concat('"', text)"""
    end_states_df = normalized_df.selectExpr(
        "*",
        f"{has_quote} AND {matches('text', _ENDS_IN_QUOTES_PATTERN)} AS opens",
        f"NOT {has_quote} OR {matches(quote_prefixed, _ENDS_IN_QUOTES_PATTERN)} AS stays",
    )
    return end_states_df.selectExpr(
        "* EXCEPT (stays)",
        "text = '' AS is_empty",
        "int(opens AND NOT stays) AS toggle",
        "CASE WHEN opens = stays THEN int(opens) END AS forced",
        f"{_field_count_sql('text')} AS field_count",
    )


def _ends_in_quotes(running_window: WindowSpec, initial_state: Column) -> Column:
    """Return 1 if the row ends inside quotes, otherwise 0.

    This is the last `forced` state, or `initial_state` if there is none, flipped by each subsequent toggle. The
    `toggles` column must hold the running toggle count.
    """
    base_state = last(col("forced") - col("toggles"), ignorenulls=True).over(
        running_window
    )
    return pmod(coalesce(base_state, initial_state) + col("toggles"), lit(2))


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block with the file-level context needed to parse it, such as line offset and quote state."""
    blocks_df = lines_df.groupBy("path", "file_name", "block", "block_key").agg(
        count("*").alias("lines"),
        bool_or("opens").alias("has_opening"),
        F.min("position").alias("first"),
        expr("min(position) FILTER (WHERE NOT is_empty)").alias("first_filled"),
        expr("max(position * 2 + forced)").alias("last_forced"),
        expr("collect_list(position) FILTER (WHERE toggle = 1)").alias("toggled_at"),
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("block")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    # A block reduces to a single quote state transition, just like a line.
    toggle_count = expr(
        "size(filter(toggled_at, at -> at * 2 > coalesce(last_forced, -1)))"
    )
    blocks_df = blocks_df.withColumns(
        {
            "shift": F.sum("lines").over(running_window) - expr("lines + first - 1"),
            "toggles": F.sum(toggle_count).over(running_window),
            "forced": (col("last_forced") + toggle_count) % 2,
        }
    )
    blocks_df = blocks_df.withColumn(
        "ends_inside", _ends_in_quotes(running_window, lit(0))
    )
    return blocks_df.select(
        F.min("first").over(file_window).alias("file"),
        expr("split_part(path, '/', -2) AS folder"),
        "file_name",
        "block_key",
        "first",
        "lines",
        "shift",
        "has_opening",
        lag("ends_inside", 1, 0).over(ordered_window).alias("starts_inside"),
        max_by("ends_inside", "block").over(file_window).alias("file_ends_inside"),
        F.min(expr("first_filled + shift")).over(file_window).alias("header_line"),
    )


def _with_line_numbers(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Join lines to their block summary and add `line_no`. The position filter resolves `block_key` hash collisions."""
    joined_df = lines_df.drop("path", "block").join(
        blocks_df.drop("file_name"), "block_key"
    )
    matched_df = joined_df.filter("position >= first AND position < first + lines")
    return matched_df.withColumn("line_no", expr("position + shift"))


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Group numbered lines into records, each from a line that starts outside quotes to one that ends outside them."""
    block_window = Window.partitionBy("first").orderBy("position")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    states_df = lines_df.withColumn("toggles", F.sum("toggle").over(running_window))
    states_df = states_df.withColumn(
        "after", _ends_in_quotes(running_window, col("starts_inside"))
    )
    states_df = states_df.withColumn(
        "before", coalesce(lag("after").over(block_window), "starts_inside")
    )
    states_df = states_df.withColumn(
        "opened",
        F.max(expr("CASE WHEN before < after THEN line_no END")).over(running_window),
    )

    # A record continued from an earlier block starts at the last line that opened a quote before this block.
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("begins").rowsBetween(
        Window.unboundedPreceding, -1
    )
    openings_df = states_df.groupBy("first", "file").agg(
        F.min("line_no").alias("begins"), F.max("opened").alias("opened")
    )
    carryover_df = openings_df.select(
        "first",
        F.max("opened").over(preceding_window).alias("carried"),
        F.max("opened").over(file_window).alias("last_opened"),
    )
    tagged_df = states_df.join(carryover_df, "first").withColumn(
        "opened", coalesce("opened", "carried")
    )
    # After an unclosed quote, keep each line as a separate invalid record instead of building one huge record.
    tagged_df = tagged_df.withColumn(
        "is_unclosed",
        expr("after = 1 AND file_ends_inside = 1 AND opened = last_opened"),
    )
    is_multiline = expr("before + after > 0 AND NOT is_unclosed")

    common_cols = [*_FILE_COLUMNS, "header_line", "is_unclosed"]
    grouped_lines = tagged_df.filter(is_multiline).groupBy(*common_cols, "opened")
    multiline_df = grouped_lines.agg(
        F.min("line_no").alias("line_no"),
        array_join(
            sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
        ).alias("text"),
    )
    records_df = union_all(
        df.select(*common_cols, "line_no", "text")
        for df in (tagged_df.filter(~is_multiline), multiline_df)
    )
    return records_df.filter("text != ''").selectExpr(
        *_FILE_COLUMNS,
        "line_no",
        "text",
        "line_no = header_line AS is_header",
        "is_unclosed",
        f"{_field_count_sql('text')} AS field_count",
    )
