"""Secret detection in text, using regex patterns and a compression-based novelty score.

Patterns match assignments to well-known names, access key ids and long hexadecimal strings. Other credentials have no
fixed format but have high entropy. Each long token in a statement or block that starts with a sensitive keyword is
therefore compressed with zstandard, using the surrounding text and common identifier words as the dictionary.
Identifiers and placeholders mostly match the dictionary and add few bytes. A credential adds about as many as a random
string of the same length and alphabet: one byte per character if it is short, and as little as half that if it is long.
"""

import random
import re
import statistics
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.llm.batches import map_texts, select_texts

# (kind, regex, minimum secret length). The secret is the regex's last capture group.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)
NOVEL_KIND = "novel"

# Keywords after which a random string is probably a credential. Short ones must end a word or identifier segment.
SENSITIVE_KEYWORD_PATTERN = "(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|signature)"
SHORT_KEYWORD_PATTERN = (
    r"(?:[Aa]uth|[Kk]eys?)(?:\b|[A-Z0-9_])|(?:AUTH|KEYS?)(?:\b|[0-9_])"
)

# Words commonly used in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account action address admin algorithm api application array async attribute authentication authorization
    base buffer builder cache callback certificate change channel class client code config configuration connection
    constant content context controller count create credential current custom data database debug default delete
    development directory dummy element enable encoding encrypted endpoint environment error event example exception
    expiry factory field file filter format from function generate get handler hash header helper here host identifier
    index input insert instance interface internal item key length level list loader local logger manager message method
    model module name number object option output parameter parser password path placeholder policy private process
    production project property provider public query reader refresh region replace request resource response result
    sample secret server service session settings signature source staging state status storage store stream string
    system table test timeout token type update user util validator value variable version with writer your
    0123456789 abcdefghijklmnopqrstuvwxyz sha256 base64 utf8 oauth2
""".split()

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"
_BREAK = r"(?:\r?\n[ \t]*+|\\n)"
_AT_END = r"""(?=["'\r\n]|\\n|\Z)"""
_LAST_LINE_PATTERN = (
    rf"{_BREAK}[A-Za-z0-9+/]{{1,15}}(?:={{1,2}}{_AT_END}|(?={_BREAK}-----END))"
)
_CANDIDATE_RE = re.compile(_TOKEN_PATTERN)
# Tokens joined by dots (as in a JWT) or wrapped across lines (as in a PEM file) are treated as a single secret.
_TOKEN_CHAIN_RE = re.compile(
    rf"{_TOKEN_PATTERN}(?:\.{_TOKEN_PATTERN}|{_BREAK}{_TOKEN_PATTERN}{_AT_END})*+(?:{_LAST_LINE_PATTERN})?"
)
_PRIVATE_KEY_BLOCK_RE = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,32}PRIVATE KEY[A-Z ]{0,16}-----(.*?)(?:-----END|\Z)",
    re.DOTALL,
)
# A line that ends with one of these characters continues on the next line.
_CONTINUATION_CHARS = tuple(":=\\|>+")
# Runs of 64 or more letters are not treated as words.
_PLAIN_WORD_RE = re.compile(r"[A-Za-z][a-z]{0,62}|[A-Z]{1,63}")
_SEGMENT_RE = re.compile(r"[A-Za-z0-9]+|[+/_-]+")
# Alphabets used by credentials, smallest first.
_ALPHABETS = (
    "+/_-",
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.hexdigits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
)
# The compressed size of random strings varies, so each candidate is compared with the median of several.
_NUM_RANDOM_BASELINES = 5
_COMPILED_SECRET_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in SECRET_PATTERNS
]
_SENSITIVE_KEYWORD_RE = re.compile(
    f"{SENSITIVE_KEYWORD_PATTERN}|{SHORT_KEYWORD_PATTERN}", re.ASCII
)
_SYNTAX_RE = re.compile(
    rf"(?P<word>{_SENSITIVE_KEYWORD_RE.pattern})|(?P<opening>[(\[{{])|(?P<closing>[)\]}}])|(?P<stop>[.;!?]\x20)"
    r"|(?P<blank>\n[ \t\r]*+\n)|(?P<line>\n[ \t]*+)",
    re.ASCII,
)
_PREFILTER_PATTERN = "|".join(
    f"(?:{pattern})"
    for pattern in (
        _SENSITIVE_KEYWORD_RE.pattern,
        *(pattern for _, pattern, _ in SECRET_PATTERNS),
    )
)
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    19, source_size=1 << 13, min_match=3
)


class SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in text.

    `least_novelty` is the minimum compressed size as a fraction of a random string's. `reach` (the keyword window) and
    `surroundings` (the context window) are in characters.
    """

    least_novelty: float = 0.85
    reach: int = 48
    surroundings: int = 1024
    identifier_words: Sequence[str] = tuple(IDENTIFIER_WORDS)

    def spans(self, text: str) -> list[SecretSpan]:
        """Return all secrets by start, then in `SECRET_PATTERNS` order. Novel spans never lie within a pattern match."""
        pattern_spans = [
            SecretSpan(kind, *match.span(pattern.groups))
            for kind, pattern, min_length in _COMPILED_SECRET_PATTERNS
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        novel_spans = [
            SecretSpan(NOVEL_KIND, *chain.span(), novelty)
            for chain in self._chains(text)
            if (novelty := self._first_novelty(chain, covered)) is not None
        ]
        return sorted(pattern_spans + novel_spans, key=lambda span: span.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed size of `text[start:end]` relative to that of a random string of the same format."""
        candidate = text[start:end]
        context = (
            text[max(start - self.surroundings, 0) : start]
            + text[end : end + self.surroundings]
        )
        words = "_".join(self.identifier_words)
        # Remove the candidate from the context so that a secret repeated nearby does not compress against itself.
        dict_content = f"{words.upper()} {words.title().replace('_', '')} {words} {context.replace(candidate, '')}".encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMS
        ).compress
        # A prefix from the dictionary keeps both frames from being stored raw, so their fixed overhead cancels out.
        prefix = dict_content[:64]
        overhead = len(compress(prefix))
        samples = (
            candidate.encode(),
            random.Random(0).randbytes(len(candidate)),
            *_generate_random_baselines(candidate),
        )
        candidate_size, incompressible_size, *baseline_sizes = (
            len(compress(prefix + sample)) - overhead for sample in samples
        )
        # Expected bytes per character of a random string: 1 until it is long enough to benefit from entropy coding.
        bytes_per_char = min(statistics.median(baseline_sizes) / incompressible_size, 1)
        return candidate_size / (bytes_per_char * len(candidate))

    def _first_novelty(self, chain: re.Match, covered: np.ndarray) -> float | None:
        """Return the novelty of the chain's first high-entropy token, if any, skipping plain words and pattern matches."""
        for token in _CANDIDATE_RE.finditer(chain.string, *chain.span()):
            is_plain = all(
                map(_PLAIN_WORD_RE.fullmatch, re.findall(r"[^-_/]+", token[0]))
            )
            if is_plain or covered[token.start() : token.end()].all():
                continue
            if (
                novelty := self.novelty(chain.string, *token.span())
            ) >= self.least_novelty:
                return novelty
        return None

    def _chains(self, text: str) -> Iterator[re.Match]:
        """Return the token chains that start in a private key block, or in a statement after a sensitive keyword."""
        is_sensitive, pos = np.zeros(len(text), bool), 0
        for block in _PRIVATE_KEY_BLOCK_RE.finditer(text):
            is_sensitive[block.start() : block.end(1)] = True
        while keyword := _SENSITIVE_KEYWORD_RE.search(text, pos):
            pos = self._statement_end(text, keyword.end())
            is_sensitive[keyword.end() : pos] = True
        return (
            chain
            for chain in _TOKEN_CHAIN_RE.finditer(text)
            if is_sensitive[chain.start()]
        )

    def _statement_end(self, text: str, start: int) -> int:
        """Return the offset where a statement ends: a blank line, or the end of a line or sentence outside brackets.

        A continuation character extends the statement to the next line and all following lines indented at least as
        far. Sentence endings within `reach` characters of a sensitive keyword are ignored.
        """
        depth = 0
        last_keyword_end = start
        line_start = start
        block_indent = 0
        for token in _SYNTAX_RE.finditer(text, start):
            kind = token.lastgroup
            if kind == "word":
                last_keyword_end = token.end()
            elif kind in ("opening", "closing"):
                depth = max(depth + (1 if kind == "opening" else -1), 0)
            elif kind == "line":
                is_continued = (
                    text[line_start : token.start()]
                    .rstrip()
                    .endswith(_CONTINUATION_CHARS)
                )
                indent = len(token[0]) - 1
                if not (depth or is_continued or 0 < block_indent <= indent):
                    return token.start()
                line_start = token.end()
                block_indent = block_indent or indent * is_continued
            elif kind == "blank" or not (
                depth or token.start() < last_keyword_end + self.reach
            ):
                return token.start()
        return len(text)

    def scan(self, texts: pa.Array) -> dict[int, list[SecretSpan]]:
        """Return spans by row index for texts that contain secrets. A single regex prefilter skips most texts."""
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        return {
            row: spans
            for row in candidate_rows.tolist()
            if (spans := self.spans(texts[row].as_py()))
        }


def _generate_random_baselines(candidate: str) -> list[bytes]:
    """Generate random strings that keep the length and alphabet of each alphanumeric or separator segment."""
    rng = random.Random(0)

    def randomize_segment(segment: re.Match) -> str:
        return "".join(rng.choices(_infer_alphabet(segment[0]), k=len(segment[0])))

    return [
        _SEGMENT_RE.sub(randomize_segment, candidate).encode()
        for _ in range(_NUM_RANDOM_BASELINES)
    ]


def _infer_alphabet(segment: str) -> str:
    """Return the smallest alphabet covering at least 90% of the characters, so a short prefix does not widen it."""
    return next(
        alphabet
        for alphabet in _ALPHABETS
        if 10 * sum(map(segment.count, alphabet)) >= 9 * len(segment)
    )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each document's `doc_id` and `spans` of `kind`, `start`, `end` (code points, end-exclusive) and `novelty`.

    Spans of the same kind never overlap; spans of different kinds may. Null and empty texts have no spans. There is one
    output row per input row, including rows with null or duplicate ids, so empty input returns no rows. Long texts are
    not truncated, and other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        spans_by_row = scanner.scan(batch["text"])
        return [
            batch["doc_id"],
            [
                [span._asdict() for span in spans_by_row.get(row, ())]
                for row in range(batch.num_rows)
            ],
        ]

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,novelty:double>>"
    return map_texts(select_texts(documents), scan_batch, schema)


def redact_secrets(
    documents: DataFrame,
    marker: str = "[SECRET]",
    scanner: SecretScanner = SecretScanner(),
) -> DataFrame:
    """Replace each secret in `text` with `marker`, keeping all rows and columns. Overlapping spans become one marker.

    Texts without secrets, including null texts, are unchanged.
    """

    def redact_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        spans_by_row = scanner.scan(batch["text"])
        redacted_texts = [
            _redact_spans(texts[row].as_py(), spans, marker)
            for row, spans in spans_by_row.items()
        ]
        has_secret = np.isin(np.arange(len(texts)), list(spans_by_row))
        return [
            pc.replace_with_mask(
                texts, pa.array(has_secret), pa.array(redacted_texts, texts.type)
            ),
            *batch.columns[1:],
        ]

    # Use positional aliases so that the other columns pass through regardless of their names.
    text_index = [name.lower() for name in documents.columns].index("text")
    aliases = [
        "text" if i == text_index else f"other_{i}"
        for i in range(len(documents.columns))
    ]
    passthrough_fields = documents.toDF(*aliases).drop("text").schema.toNullable()
    schema = StructType([StructField("text", StringType()), *passthrough_fields])
    redacted = map_texts(
        documents.toDF(*aliases).select(*schema.names), redact_batch, schema
    )
    return redacted.select(*map(col, aliases)).toDF(*documents.columns)


def _redact_spans(text: str, spans: list[SecretSpan], marker: str) -> str:
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], marker]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
