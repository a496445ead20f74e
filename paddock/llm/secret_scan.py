"""Detect and mask credentials in text.

Three kinds are detected by regex alone: `assign` (a value assigned to a password, secret, token or key), `access` (a
cloud access key ID) and `hex` (a long run of lowercase hex digits). The others are reported only after a base64 or hex
candidate has been decoded and its structure validated: `private_key`, `signed_token`, and `encoded` (text that
contains a credential once decoded). This avoids false positives on images, certificates and public keys.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
)

from paddock.llm.corpus import read_table, with_struct_fields
from paddock.llm.key_formats import decode, is_private_key, is_signed_token

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)
MIN_VALUE_CHARS = 8
ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
HEX_PATTERN = re.compile("[0-9a-f]{32,}")

PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\\\s]++)-----END \1-----"
)
JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=([\w-]{16,}+)\.([\w-]++)\.([\w-]{43,}+))", re.ASCII
)
BASE64_LINE_PATTERN = re.compile(r"[\w+/-]{40,}+={0,2}", re.ASCII)
BASE64_BLOCK_PATTERN = re.compile(
    r"([\w+/-]{40,}+(?:\r?\n[ \t]*[\w+/-]{40,}+)*+)(?:\r?\n[ \t]*[\w+/-]++)?={0,2}",
    re.ASCII,
)
LINE_WRAP_PATTERN = re.compile(r"\s|\\[nr]")
MAX_DECODE_DEPTH = 3

# Every secret span contains a match of this pattern, so Arrow can prefilter a whole batch in one pass.
PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|-----BEGIN|[\w+/-]{32}"

Span = tuple[str, int, int]
SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_VALUE_CHARS
    )
    yield from (
        ("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in HEX_PATTERN.finditer(text))


def _classify_encoded_secret(candidate: str, max_depth: int) -> str | None:
    decoded = decode(LINE_WRAP_PATTERN.sub("", candidate))
    if is_private_key(decoded):
        return "private_key"
    try:
        nested_spans = (
            _find_secret_spans(decoded.decode(), max_depth - 1) if max_depth > 1 else []
        )
    except UnicodeDecodeError:
        return None
    return "encoded" if any(kind != "hex" for kind, _, _ in nested_spans) else None


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    for match in JWT_PATTERN.finditer(text):
        if is_signed_token(*match.groups()):
            yield "signed_token", match.start(), match.end(3)
    start = 0
    for match in PEM_BLOCK_PATTERN.finditer(text):
        if kind := _classify_encoded_secret(match[2], max_depth):
            yield from _find_base64_spans(text, start, match.start(), max_depth)
            yield kind, *match.span()
            start = match.end()
    yield from _find_base64_spans(text, start, len(text), max_depth)


def _find_base64_spans(
    text: str, start: int, end: int, max_depth: int
) -> Iterator[Span]:
    """Scan each base64 block as a whole, then without a short last line that may be prose, then line by line."""
    for block in BASE64_BLOCK_PATTERN.finditer(text, start, end):
        line_spans = tuple(
            line.span() for line in BASE64_LINE_PATTERN.finditer(text, *block.span())
        )
        for candidate_spans in dict.fromkeys(
            [(block.span(),), (block.span(1),), line_spans]
        ):
            spans = [
                (kind, lo, hi)
                for lo, hi in candidate_spans
                if (kind := _classify_encoded_secret(text[lo:hi], max_depth))
            ]
            if spans:
                yield from spans
                break


def _find_secret_spans(text: str, max_depth: int = MAX_DECODE_DEPTH) -> list[Span]:
    spans = [*_find_pattern_spans(text), *_find_validated_spans(text, max_depth)]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _scan_texts(texts: pa.Array) -> pa.Array:
    spans_by_row = [[]] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    ):
        spans_by_row[row] = _find_secret_spans(texts[row].as_py())
    return pa.array(spans_by_row, SPANS_ARROW_TYPE)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every finding in `text`, without a shuffle.

    Offsets are zero-based code points with an exclusive end; an assignment span covers both the name and the value.
    Spans of different kinds may overlap, and are sorted by start and then in `SECRET_KINDS` order. Null or empty text
    has no findings. Rows are scanned in full and independently, regardless of ID. Other columns are preserved unless
    named `secrets`. Empty input returns an empty result.
    """
    scan_udf = arrow_udf(_scan_texts, SECRETS_SCHEMA)
    return with_struct_fields(docs, struct(scan_udf("text").alias("secrets")))


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            unmasked_parts.append(text[end : span["start"]])
        end = max(end, span["end"])
    return mask.join([*unmasked_parts, text[end:]])


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Add `secrets` as in `find_secrets`, and replace each finding in `text` with `mask`, merging overlapping spans.

    Each text is copied only once, regardless of the number of findings.
    """

    @arrow_udf(f"text string, secrets {SECRETS_SCHEMA}")
    def scan_and_mask(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan_texts(texts)
        pairs = zip(texts.to_pylist(), spans_by_row.to_pylist())
        masked_texts = pa.array(
            [
                _mask_spans(text, spans, mask) if spans else text
                for text, spans in pairs
            ],
            texts.type,
        )
        return pa.record_batch(
            {"text": masked_texts, "secrets": spans_by_row}
        ).to_struct_array()

    return with_struct_fields(docs, scan_and_mask("text"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for `PATTERN_KINDS`. Secret values are omitted."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
