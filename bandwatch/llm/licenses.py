"""License detection by hashing normalized text, using only native Spark expressions.

Documents and known licenses go through the same normalization, based on the SPDX matching
guidelines, and are then joined on SHA-256. Each digest covers a whole document, paragraph or line,
so a license with a word added or changed does not match, nor does prose that only mentions one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bandwatch.llm.frames import skew_safe_join
from bandwatch.llm.license_texts import iter_license_texts
from bandwatch.llm.words import text_or_empty

# Maps each variant word stem to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright:? *+(?:\(c\)|[©<\[{]|\d{4})|©|\(c\) *+(?:\d{4}|copyright))"
    r".*?(?=all rights reserved|$)"
)
_LIST_NUMBER_PATTERN = r"\(?\d\d?[.)](?=[ \t])"
_GRANT_PATTERN = (
    r"(?md)^(?:this(?:work|file|project|software|code|document|content|page)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=c))?"
)


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalog (``license``, ``text``) of short licenses, headers and notices."""
    field_sep, row_sep = "\x1f", "\x1e"
    serialized = row_sep.join(map(field_sep.join, iter_license_texts()))
    rows_df = spark.range(1).select(
        explode(split(lit(serialized), row_sep)).alias("row")
    )
    fields = split("row", field_sep)
    return rows_df.select(fields[0].alias("license"), fields[1].alias("text"))


def normalize_license_text(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and line breaks.

    Removes copyright lines and list numbers, and standardizes equivalent spellings as well as
    variants of "licensed under" at the start of a line.
    """
    text = regexp_replace(
        lower(text),
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    text = regexp_replace(replace(text, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _GRANT_PATTERN, "licensedunder")


def scan_licenses(
    documents_df: DataFrame, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Detect licenses from ``catalog_df`` in ``documents_df`` (``doc_id``, ``text``).

    Matches the full text as well as each paragraph and line, since notices are usually embedded in
    other text. The catalog defaults to :func:`load_known_licenses`; to detect the full texts of
    long licenses, append them to it as extra rows.

    Returns one row per input row: ``doc_id``, the sorted ``licenses`` found, ``is_license_text``
    (whether the full text matches a license), and the ``canonical_sha256`` of the full text.

    Null text is treated as empty. Text without letters or digits never matches, regardless of the
    catalog. Duplicate rows and rows with a null id each get their own result, other columns are
    ignored, and empty input produces an empty result.
    """
    if catalog_df is None:
        catalog_df = load_known_licenses(documents_df.sparkSession)
    lookup_df = catalog_df.select(
        "license",
        _remove_line_breaks(normalize_license_text(col("text"))).alias("unit"),
    )
    lookup_df = lookup_df.groupBy(sha2("unit", 256).alias("digest")).agg(
        collect_set(when(col("unit") != "", col("license"))).alias("licenses")
    )

    lines = col("lines")
    multiline_paragraphs = F.filter(
        split(lines, "\n\n"), lambda p: p.contains("\n") & (p != lines)
    )
    segments = concat(
        transform(array_prepend(multiline_paragraphs, lines), _remove_line_breaks),
        split(lines, "\n"),
    )
    # The inline generator forces Spark to normalize the text only once, before splitting it.
    normalized = struct(
        xxhash64("text").alias("text_hash"),
        normalize_license_text(text_or_empty("text")).alias("lines"),
    )
    digests_df = (
        documents_df.select("doc_id", inline(array(normalized)))
        .select("doc_id", "text_hash", posexplode(segments).alias("position", "unit"))
        .select("doc_id", "text_hash", "position", sha2("unit", 256).alias("digest"))
    )

    is_full_text = col("position") == 0
    has_match = size("licenses") > 0
    joined_df = skew_safe_join(
        digests_df, lookup_df, "digest", "doc_id", "left"
    ).filter(is_full_text | has_match)
    results_df = joined_df.groupBy("doc_id", "text_hash").agg(
        sort_array(array_distinct(flatten(collect_set("licenses")))).alias("licenses"),
        (count_if(is_full_text & has_match) > 0).alias("is_license_text"),
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        count_if(is_full_text).alias("n_rows"),
    )
    exploded_df = results_df.withColumn("n_rows", explode(sequence(lit(1), "n_rows")))
    return exploded_df.drop("text_hash", "n_rows")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))
