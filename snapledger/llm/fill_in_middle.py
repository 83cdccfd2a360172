"""The fill-in-the-middle (FIM) transformation of Bavarian et al. (2022), implemented with a secondary sort.

Each text is split at two points and its middle is moved to the end, so that a left-to-right model learns infilling::

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle

A text is scanned from left to right and emitted as *chunks*, each a marker or a run of units, keyed by document and
output position. Partitioning by document and sorting by the full key puts the chunks in output order, so they can be
streamed into an incremental digest. The inverse splits the output at its markers and restores the original chunk order.
"""

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, product

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.llm.documents import valid_utf8_text
from snapledger.session import estimate_parallelism

# Patterns that losslessly split any text into units.
LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
CHARACTER_PATTERN = r"(?s)."

PLAIN, PSM, SPM = "plain", "psm", "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SECTION_ORDER = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_FIM_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string, output_sha256 string"
_RESTORED_SCHEMA = "text string, restored_sha256 string"

# A position is a (section, offset) pair in the text being assembled. A document's metadata sorts first.
type _Position = tuple[int, int]
_METADATA_POSITION: _Position = (-1, 0)
_MARKER_OFFSET = -1
_RESTORE_CHUNK_CHARS = 1 << 16
# Approximate number of text bytes sorted per task.
_SORT_BYTES = 64 << 20


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: split granularity, sampling rates and sentinel markers."""

    seed: int = 0
    unit: str = LINE_PATTERN
    """A regex without capture groups whose concatenated matches reproduce any text."""
    percent: int = 100
    """Percentage of texts to transform."""
    spm_percent: int = 50
    """Percentage of transformed texts that use suffix-prefix-middle order."""
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    """Sentinel strings inserted before the prefix, middle and suffix."""
    units_per_piece: int = 256
    """Chunk size in units. This does not affect the result."""

    def __post_init__(self):
        if self.units_per_piece < 1:
            raise ValueError("A piece needs at least one unit.")
        for (i, marker), (j, other) in product(enumerate(self.markers), repeat=2):
            has_overlap = any(
                other.startswith(marker[start:]) for start in range(1, len(marker))
            )
            if has_overlap or (i != j and marker in other):
                raise ValueError(
                    f"The markers {marker!r} and {other!r} can overlap, so texts could not be restored."
                )


def apply_fim(docs: DataFrame, config: FimConfig) -> DataFrame:
    """Apply FIM to ``text``, and add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output_sha256``.

    Four 32-bit integers are taken from the SHA-256 of ``seed:doc_id``. The first two, modulo ``n_units + 1``, are the
    split points; if they are equal, the middle is empty. The other two, modulo 100, are compared with ``percent`` and
    ``spm_percent``.

    A text is left unchanged, with form ``plain`` and null lengths, if it is not sampled, contains a marker, is empty or
    has a null ``doc_id``. A null text becomes empty. Duplicate rows give identical results. Lengths are in code points.
    """
    passthrough = docs.drop(*StructType.fromDDL(_FIM_SCHEMA).names)
    partition_key = F.xxhash64("doc_id", "text")
    rows = docs.select(
        partition_key,
        F.col("doc_id").cast("string"),
        valid_utf8_text(),
        _pack_columns(passthrough),
    ).rdd

    def emit_chunks(partition_id: int, rows: Iterable[Row]) -> Iterator[tuple]:
        for row_index, (partition_key, doc_id, text, metadata) in enumerate(rows):
            for position, chunk in _split_document(
                doc_id, text, tuple(metadata), config
            ):
                yield ((partition_key, partition_id, row_index), position), chunk

    # Adaptive query execution does not size this shuffle, and input splits are a poor estimate of text volume.
    n_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_partitions = max(
        estimate_parallelism(docs.sparkSession), n_bytes // _SORT_BYTES + 1
    )
    # The partition key depends only on document content, so a retried task can safely read its rows in any order.
    chunks = rows.mapPartitionsWithIndex(
        emit_chunks
    ).repartitionAndSortWithinPartitions(n_partitions, lambda key: key[0][0])
    return _assemble_chunks(chunks, passthrough, _FIM_SCHEMA, docs.columns)


def invert_fim(examples: DataFrame, config: FimConfig) -> DataFrame:
    """Restore the original ``text`` using only the transformed text and its ``form``, and add ``restored_sha256``.

    Both are null if the form is unknown or null, or if the form's three markers do not appear exactly once each and in
    order. All chunks of an example are produced in one task, so reordering them needs no shuffle.
    """
    passthrough = examples.drop(*StructType.fromDDL(_RESTORED_SCHEMA).names)

    def emit_chunks(rows: Iterable[Row]) -> Iterator[tuple]:
        for row_index, (form, text, metadata) in enumerate(rows):
            for position, chunk in sorted(
                [
                    (_METADATA_POSITION, tuple(metadata)),
                    *_split_at_markers(form, text, config),
                ]
            ):
                yield (row_index, position), chunk

    chunks = examples.select(
        "form", valid_utf8_text(), _pack_columns(passthrough)
    ).rdd.mapPartitions(emit_chunks)
    return _assemble_chunks(chunks, passthrough, _RESTORED_SCHEMA, examples.columns)


def _split_document(
    doc_id: str | None, text: str, metadata: tuple, config: FimConfig
) -> Iterator[tuple[_Position, object]]:
    """Yield a document's metadata and then its chunks in input order, each keyed by output position."""
    units = re.findall(config.unit, text)
    if sum(map(len, units)) != len(text):
        raise ValueError(f"The pattern {config.unit!r} leaves out some of a text.")
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).digest()
    first_split_hash, second_split_hash, sample_hash, form_hash = struct.unpack_from(
        ">4I", digest
    )
    has_marker = any(marker in text for marker in config.markers)
    if doc_id is None or not text or has_marker or sample_hash % 100 >= config.percent:
        yield _METADATA_POSITION, (*metadata, len(units), PLAIN, None, None)
        yield from _chunk_section(0, units, config.units_per_piece)
        return

    form = SPM if form_hash % 100 < config.spm_percent else PSM
    split_points = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    parts = [
        units[start:end] for start, end in pairwise([0, *split_points, len(units)])
    ]
    yield _METADATA_POSITION, (
        *metadata,
        len(units),
        form,
        sum(map(len, parts[_PREFIX])),
        sum(map(len, parts[_MIDDLE])),
    )
    for part, (marker, part_units) in enumerate(
        zip(config.markers, parts, strict=True)
    ):
        section = _SECTION_ORDER[form].index(part)
        yield (section, _MARKER_OFFSET), marker.encode()
        yield from _chunk_section(section, part_units, config.units_per_piece)


def _split_at_markers(
    form: str | None, text: str, config: FimConfig
) -> Iterator[tuple[_Position, bytes]]:
    """Yield an example's chunks in input order, keyed by original position. Yield nothing if it is malformed."""
    if form == PLAIN:
        yield from _chunk_section(0, text, _RESTORE_CHUNK_CHARS)
    elif parts := _SECTION_ORDER.get(form):
        leading_text, *segments = re.split(
            f"({'|'.join(map(re.escape, config.markers))})", text
        )
        if not leading_text and segments[::2] == [
            config.markers[part] for part in parts
        ]:
            for part, content in zip(parts, segments[1::2], strict=True):
                yield from _chunk_section(part, content, _RESTORE_CHUNK_CHARS)


def _chunk_section(
    section: int, units: Sequence[str], chunk_size: int
) -> Iterator[tuple[_Position, bytes]]:
    """Split a section into UTF-8 encoded chunks. An empty section yields one empty chunk."""
    for offset in range(0, max(len(units), 1), chunk_size):
        chunk = units[offset : offset + chunk_size]
        yield (section, offset), (
            chunk if isinstance(chunk, str) else "".join(chunk)
        ).encode()


def _assemble_chunks(
    chunks: RDD, passthrough: DataFrame, result_schema: str, column_order: Sequence[str]
) -> DataFrame:
    """Assemble each document's sorted chunks into one row with its metadata, concatenated text and SHA-256 digest."""

    def assemble_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, doc_records in groupby(records, lambda record: record[0][0]):
            metadata = next(doc_records)[1]
            digest = hashlib.sha256()
            buffer = []
            for _, chunk in doc_records:
                digest.update(chunk)
                buffer.append(chunk)
            yield (
                (*metadata, b"".join(buffer).decode(), digest.hexdigest())
                if buffer
                else (*metadata, None, None)
            )

    schema = StructType([*passthrough.schema, *StructType.fromDDL(result_schema)])
    df = passthrough.sparkSession.createDataFrame(
        chunks.mapPartitions(assemble_partition), schema, verifySchema=False
    )
    ordinals = {name: ordinal for ordinal, name in enumerate(column_order)}
    return df.select(
        *map(
            _quote_identifier,
            sorted(schema.names, key=lambda name: ordinals.get(name, len(ordinals))),
        )
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _pack_columns(df: DataFrame) -> Column:
    return F.struct(*map(_quote_identifier, df.columns))
