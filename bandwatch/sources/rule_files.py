"""Alert rules stored as hand-edited CSV, with a header that lists the columns in any order.

Jobs and validation share one parser, so a validated file loads the same way in production.
Line endings may be mixed, blank lines are skipped, and a malformed line never affects other lines.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    flatten,
    get,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    trim,
    when,
    zeroifnull,
)

from bandwatch.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_integer,
    parse_double,
)

log = logging.getLogger(__name__)

BOUND_COLUMNS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")

_BOUND_NAME_PATTERN = "_(min|max)$"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_COMMA_AND_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)"

# A record can span multiple lines only if its quoting is valid. Otherwise it is a single line.
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"({_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+|[^\n]*?)(?:\r?\n|\z)"
)


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a CSV file or directory, renaming the ``id`` column to ``rule_id``.

    Every column ending in ``_min`` or ``_max`` is a bound. Bounds are integers if all are whole
    numbers, otherwise doubles. An unparseable number becomes null, which disables only its band.
    Malformed lines are loaded on a best-effort basis, and each is logged as a warning.
    """
    lines = _split_lines(read_rule_texts(spark, path))
    is_fractional = exists(_non_blank_bounds(), _requires_double)
    has_parse_issue = _validation_error().isNotNull() | col("line").contains("\n")
    headers, n_fractional, n_parse_issues = lines.select(
        collect_set("header"),
        count_if(is_fractional),
        count_if(has_parse_issue & col("is_rule")),
    ).collect()[0]

    for header in headers:
        if missing := [
            name for name in ("id", "code", "message") if name not in header
        ]:
            raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    if not headers:
        raise ValueError(f"{path} has no header")
    lines = lines.filter("is_rule")
    if n_parse_issues:
        _log_parse_issues(lines.filter(has_parse_issue))
    header_cols = dict.fromkeys(name for header in sorted(headers) for name in header)
    bound_cols = [name for name in header_cols if re.search(_BOUND_NAME_PATTERN, name)]
    return lines.select(_typed_fields(bound_cols, "double" if n_fractional else "int"))


def read_rule_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one ``csv_text`` row, with its path as the ``file_id``."""
    files = spark.read.text(path, wholetext=True)
    text = make_valid_utf8("value").alias("csv_text")
    return files.select(col("_metadata.file_path").alias("file_id"), text)


def write_rule_file(rules: DataFrame, path: str) -> None:
    """Export a table of rules as CSV that :func:`read_rule_file` reads back unchanged."""
    rules.withColumnRenamed("rule_id", "id").write.csv(path, **_CSV_OPTIONS)


def parse_rule_lines(files: DataFrame) -> DataFrame:
    """Parse and validate one rule per line of each ``csv_text``, using that file's header.

    Also returns the ``file_id``, the physical ``line_number``, and the line's first validation
    error as ``problem``: ``unclosed_quote``, ``field_count`` or ``bad_number``.
    """
    lines = _split_lines(files).filter("is_rule")
    return lines.select(
        "file_id", "line_number", *_typed_fields(), _validation_error().alias("problem")
    )


def parse_rule_texts(files: DataFrame) -> DataFrame:
    """Parse one rule per line of each ``csv_text``, adding ``file_id`` and ``bounds_type``.

    ``bounds_type`` is the narrowest of ``int``, ``double`` and ``string`` that fits every
    non-blank bound in the file. Empty messages become null.
    """

    def type_rank(bound: Column) -> Column:
        return (
            when(bound.rlike(INTEGER_PATTERN), 0)
            .when(bound.rlike(NUMBER_PATTERN), 1)
            .otherwise(2)
        )

    max_rank = F.max(array_max(transform(_non_blank_bounds(), type_rank)))
    max_rank = zeroifnull(max_rank.over(Window.partitionBy("file_id")))
    bounds_type = get(lit(["int", "double", "string"]), max_rank).alias("bounds_type")
    rules = (
        _split_lines(files)
        .filter("is_rule")
        .select("file_id", *_typed_fields(), bounds_type)
    )
    return rules.withColumn("message", nullif("message", lit("")))


def _split_lines(files: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its line number, ``cells`` and file ``header``."""
    text = ltrim("csv_text", lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    lines = flatten(
        transform(regexp_extract_all(text, lit(_RECORD_PATTERN)), _pad_to_line_count)
    )
    header_index = (
        array_position(transform("lines", _has_content), True).cast("int") - 1
    )
    header_fields = _split_line(get("lines", "header_at"))
    return (
        files.select("file_id", lines.alias("lines"))
        .withColumn("header_at", header_index)
        .withColumn(
            "header",
            transform(header_fields, lambda name: trim(coalesce(name, lit("")))),
        )
        .select(
            "file_id",
            "header",
            "header_at",
            posexplode("lines").alias("position", "line"),
        )
        .filter(_has_content(col("line")))
        .select(
            *("file_id", "header", "line"),
            (col("position") + 1).alias("line_number"),
            (col("position") > col("header_at")).alias("is_rule"),
            _split_line(col("line")).alias("cells"),
        )
    )


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _pad_to_line_count(record: Column) -> Column:
    """Return the record plus an empty string per continuation line, to preserve line numbers."""
    return array_prepend(array_repeat(lit(""), regexp_count(record, lit("\n"))), record)


def _split_line(line: Column) -> Column:
    """Split a line into fields and strip their quotes. Unquoted empty fields become null."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN))
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(r'(?s)^".*"\z'), content).when(field != "", field)


def _get_cell(name: str) -> Column:
    return get("cells", array_position("header", name).cast("int") - 1)


def _non_blank_bounds() -> Column:
    """Return a line's non-blank cells in bound columns."""

    def is_non_blank_bound(cell: Column, index: Column) -> Column:
        return get("header", index).rlike(_BOUND_NAME_PATTERN) & _has_content(cell)

    return F.filter("cells", is_non_blank_bound)


def _requires_double(bound: Column) -> Column:
    number = parse_double(bound)
    return ~number.eqNullSafe(number.try_cast("int"))


def _typed_fields(
    bound_cols: Sequence[str] = BOUND_COLUMNS, bound_type: str = "double"
) -> list[Column]:
    return [
        parse_integer(_get_cell("id"), "long").alias("rule_id"),
        *(
            parse_double(_get_cell(name)).try_cast(bound_type).alias(name)
            for name in bound_cols
        ),
        parse_integer(_get_cell("code"), "int").alias("code"),
        _get_cell("message").alias("message"),
    ]


def _validation_error() -> Column:
    has_invalid_number = exists(
        _non_blank_bounds(), lambda bound: ~bound.rlike(NUMBER_PATTERN)
    )
    for cell, data_type in ((_get_cell("id"), "long"), (_get_cell("code"), "int")):
        has_invalid_number |= (
            _has_content(cell) & parse_integer(cell, data_type).isNull()
        )
    return (
        when(regexp_count("line", lit('"')) % 2 == 1, "unclosed_quote")
        .when(size("cells") != size("header"), "field_count")
        .when(has_invalid_number, "bad_number")
    )


def _log_parse_issues(lines: DataFrame) -> None:
    issues = lines.select("file_id", "line_number", _validation_error())
    for file_id, line_number, error in issues.toLocalIterator():
        if error:
            log.warning("%s, line %d: %s", file_id, line_number, error)
        else:
            log.info(
                "%s, line %d: a quoted field continues on the next line",
                file_id,
                line_number,
            )
