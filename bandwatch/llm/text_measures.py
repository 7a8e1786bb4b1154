"""Document-level word, symbol and repetition counts, implemented as Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bandwatch.llm.words import WORD_PATTERN, split_words

REPEAT_WINDOW = 8
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_measures(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the following count columns.

    - ``n_words`` and ``word_chars``: words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals`` and ``n_non_letters``: uppercase and non-letter code points within words.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_stutters``: words that equal the next word.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    special_chars = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")

    def build_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(special_chars, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
            "n_capitals": regexp_count(special_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(special_chars, lit(r"[^\p{L}\p{M}]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    measures = _let(build_counts, split_words(text), lines, special_chars)
    return texts.select("*", inline(array(measures))).drop("text")


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Bind ``values`` once so Spark does not re-evaluate them per array element inside ``body``."""
    bindings = array(struct(*(value.alias(f"v{i}") for i, value in enumerate(values))))
    return transform(
        bindings, lambda row: body(*(row[f"v{i}"] for i in range(len(values))))
    )[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, so n-grams are sorted only if a hash-based check finds duplicates.
    """
    ngram_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), ngram_count)

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def count_repeats(ngrams: Column) -> Column:
        ordered = sort_array(arrays_zip(ngrams.alias("window"), starts.alias("start")))
        n_covered = _let(_count_covered_words, _let(_find_repeated_starts, ordered))
        return when(size(array_distinct(ngrams)) < ngram_count, n_covered).otherwise(0)

    return when(
        ngram_count > 1, _let(count_repeats, transform(starts, build_ngram))
    ).otherwise(0)


def _find_repeated_starts(ordered: Column) -> Column:
    """Return the sorted start positions of n-grams that equal an adjacent entry in ``ordered``."""

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_ngram, next_ngram = (
            get(ordered, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_non_overlapping), lit(0), lambda acc, n: acc + n
    )
