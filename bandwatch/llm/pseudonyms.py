"""Deterministic, format-preserving pseudonymization of personal data (PII).

A pseudonym depends only on the key and the value. This preserves referential integrity across
documents without a lookup table, and the job runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size, struct, when
from pyspark.sql.types import StructType

from bandwatch.llm.batches import Batches, rebatch_by_size
from bandwatch.llm.feistel import FeistelCipher
from bandwatch.llm.frames import carried, unpack_carried_columns
from bandwatch.llm.identifiers import IDENTIFIER_FORMATS, PREFILTER_PATTERN

_RESULT_SCHEMA = (
    "text STRING, replaced ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)
_REPLACED_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def pseudonymize(
    documents: DataFrame, key: bytes | str, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Pseudonymize PII in the ``text`` column of ``documents`` using a secret ``key``.

    Card numbers, IBANs, social security numbers, IP addresses and dates are replaced only if valid,
    and their pseudonyms are valid too. Phone numbers, email addresses and access keys keep their
    format. A card, IBAN, phone number or date gets the same pseudonym regardless of formatting.
    Names and postal addresses have no fixed format and are not detected.

    Returns one row per input row: the passthrough columns in ``carry``, the new ``text``, and
    ``replaced``, which lists each pseudonym's kind and its span in the new text, in code points.

    Null and empty texts are unchanged. Invalid UTF-8 bytes become U+FFFD. Texts are scanned in
    full regardless of length. Duplicate rows get the same result, other columns are ignored, and
    empty input produces an empty result.
    """
    text_bytes = col("text").cast("string").cast("binary")
    texts = documents.select(carried(carry), text_bytes.alias("text"))
    schema = StructType([texts.schema["carried"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return unpack_carried_columns(
        texts.mapInArrow(
            partial(_pseudonymize_batches, cipher=FeistelCipher(key)), schema
        )
    )


def pseudonymize_corpus(documents: DataFrame, key: bytes | str) -> DataFrame:
    """Return ``documents`` with ``text`` pseudonymized and ``n_chars`` updated, if present."""
    packed_df = documents.select("text", struct("*").alias("row"))
    pseudonymized_df = pseudonymize(packed_df, key, carry=["row"])
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = when(size("replaced") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the ``(kind, start, end)`` of each replacement."""
    parts = []
    replaced = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, pseudonym in _find_identifiers(text, cipher):
        parts += text[input_offset:start], pseudonym
        output_offset += start - input_offset + len(pseudonym)
        replaced.append((kind, output_offset - len(pseudonym), output_offset))
        input_offset = end
    return "".join([*parts, text[input_offset:]]), replaced


def _find_identifiers(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield valid, non-overlapping identifiers in order. A cheap prefilter skips most lines."""
    line_end = 0
    while prefilter_match := PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        replacements = []
        matched_mask = bytearray(line_end - line_start)
        for kind, pattern, permute in IDENTIFIER_FORMATS:
            for match in pattern.finditer(text, line_start, line_end):
                start, end = match.span("value")
                span = slice(start - line_start, end - line_start)
                if 1 not in matched_mask[span] and (
                    pseudonym := permute(match, cipher)
                ):
                    matched_mask[span] = b"\1" * (end - start)
                    replacements.append((start, end, kind, pseudonym))
        yield from sorted(replacements)


def _pseudonymize_batches(batches: Batches, cipher: FeistelCipher) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        results = [
            (
                (None, [])
                if text_bytes is None
                else pseudonymize_text(text_bytes.decode(errors="replace"), cipher)
            )
            for text_bytes in batch["text"].to_pylist()
        ]
        texts, replaced = zip(*results, strict=True)
        columns = [
            batch["carried"],
            pa.array(texts, pa.string()),
            pa.array(replaced, _REPLACED_SPANS_TYPE),
        ]
        yield pa.record_batch(columns, ["carried", "text", "replaced"])
