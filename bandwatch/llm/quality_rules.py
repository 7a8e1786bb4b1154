"""Quality rules with thresholds calibrated to bound the false rejection rate.

The thresholds of all rules tighten together over a sequence of strictness levels. For each stratum
and level, an exact binomial test on labelled documents checks that the false rejection rate is
below a limit. A Bonferroni correction is applied across strata. The levels need no correction:
rejections are monotonic in strictness, which makes this a fixed-sequence test. Any level that
passes may then be chosen (Angelopoulos et al., "Learn then test", 2021). Everything runs as Spark
expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bandwatch.llm.frames import (
    skew_safe_join,
    carried,
    materialize,
    unpack_carried_columns,
)
from bandwatch.llm.text_measures import BASE_MEASURES, with_measures
from bandwatch.llm.words import text_or_empty

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_STRICTNESS = 32


class QualityRule(NamedTuple):
    """Rejects a text if ``measure / per`` exceeds a threshold between ``lenient`` and ``strict``."""

    name: str
    measure: str
    per: str
    lenient: float
    strict: float

    def first_rejecting_step(self) -> Column:
        """Return the lowest strictness level at which this rule rejects the text.

        Level 0 rejects nothing. The threshold tightens linearly from level 1 to ``MAX_STRICTNESS``.
        """
        ratio = coalesce(try_divide(self.measure, self.per), lit(0.0))
        steps = (
            (self.lenient - ratio) / (self.lenient - self.strict) * (MAX_STRICTNESS - 1)
        )
        return greatest(floor(steps) + 2, lit(1))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", lenient=0.6, strict=0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    QualityRule("stutters", "n_stutters", "n_words", lenient=0.6, strict=0.1),
    QualityRule("long_words", "word_chars", "n_words", lenient=30.0, strict=9.0),
)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
    min_good_labels: int = 400,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate ``documents`` (``doc_id``, ``text``) against base rules and calibrated ``rules``.

    The fixed base rules reject texts with under 20 words, or with over 30% of their words in
    repeated 8-word windows. The other rules are calibrated on the remaining documents that have
    ``labels`` (``doc_id``, ``quality`` 1 or 0). With the given ``confidence``, jointly across all
    strata, they reject at most ``max_false_rejection`` of the good documents, provided that the
    labelled ones are a random sample. The certified strictness level with the fewest errors on the
    labels is used, taking the median on ties. Values of ``stratum`` with fewer than
    ``min_good_labels`` good labels are pooled into one stratum. If no level is certified for a
    stratum, only the base rules apply.

    Returns one row per input row: the ``carry`` columns, the base measures, ``base_failed``,
    ``kept``, the stratum's ``strictness`` level and ``broken_rules``.

    Null text is treated as empty and fails the base rules. Null is a valid stratum. Labels with a
    null id or quality are ignored. Duplicate texts count once in calibration, as good if any of
    their labels is good, but every row is evaluated. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = documents.select(
        carried(carry),
        col("doc_id").alias("id"),
        xxhash64(col(stratum).cast("string")).alias("stratum"),
        xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    exceeds_repeat_limit = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    metrics = materialize(with_measures(texts)).withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | exceeds_repeat_limit,
            "steps": array(*(rule.first_rejecting_step() for rule in rules)),
        }
    )

    holdout = materialize(
        _pool_small_strata(_count_holdout_labels(metrics, labels), min_good_labels)
    )
    stratum_levels = materialize(
        _choose_strictness(holdout, max_false_rejection, confidence)
    )
    (pooled_level,) = (
        stratum_levels.filter(isnull("stratum")).select(F.max("strictness")).first()
    )
    strictness = coalesce("strictness", lit(pooled_level or 0))
    rule_names = lit([rule.name for rule in rules])
    failed_rules = F.filter(rule_names, lambda _, i: col("steps")[i] <= strictness)
    evaluated = skew_safe_join(metrics, stratum_levels, "stratum", "id", "left").select(
        "carried",
        *BASE_MEASURES,
        "base_failed",
        (~col("base_failed") & (array_min("steps") > strictness)).alias("kept"),
        strictness.alias("strictness"),
        failed_rules.alias("broken_rules"),
    )
    return unpack_carried_columns(evaluated)


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, *, stratum: str = "lang", **options
) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`evaluate_quality`."""
    rows = documents.select("doc_id", "text", stratum, struct("*").alias("row"))
    evaluated = evaluate_quality(
        rows, labels, stratum=stratum, carry=["row"], **options
    )
    return evaluated.filter("kept").select("row.*")


def binomial_log_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact log probability of at most ``k`` successes in ``n`` trials."""
    log_pmf_zero = n * log1p(lit(-p))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"] + log((n - i + 1) / i * (p / (1 - p)))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), k), initial, add_term)["total"]
    return when(k > 0, log_cdf).otherwise(log_pmf_zero)


def _count_holdout_labels(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count distinct good and bad texts by stratum and first rejecting level (``step``)."""
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        col("doc_id").alias("id")
    )
    doc_labels = doc_labels.agg(F.max(col("quality").cast("int") > 0).alias("is_good"))
    step = least(array_min("steps"), lit(MAX_STRICTNESS + 1)).alias("step")
    labelled = metrics.filter(~col("base_failed")).join(doc_labels, "id")
    texts = labelled.groupBy("stratum", "text_hash", step).agg(
        F.max("is_good").alias("is_good")
    )
    return texts.groupBy("stratum", "step").agg(
        count_if("is_good").alias("n_good"), count_if(~col("is_good")).alias("n_bad")
    )


def _pool_small_strata(counts: DataFrame, min_good_labels: int) -> DataFrame:
    """Pool strata with too few good labels into a single null stratum."""
    has_enough_labels = (
        F.sum("n_good").over(Window.partitionBy("stratum")) >= min_good_labels
    )
    return counts.withColumn("stratum", when(has_enough_labels, col("stratum")))


def _choose_strictness(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    n_strata = max(holdout.select("stratum").distinct().count(), 1)
    levels = holdout.withColumn(
        "strictness", explode(sequence(lit(0), lit(MAX_STRICTNESS)))
    )
    is_rejected = col("step") <= col("strictness")
    level_stats = levels.groupBy("stratum", "strictness").agg(
        F.sum("n_good").alias("n_good"),
        F.sum(when(is_rejected, col("n_good")).otherwise(0)).alias("good_rejected"),
        F.sum(when(is_rejected, col("n_good")).otherwise(col("n_bad"))).alias(
            "n_errors"
        ),
    )
    log_p_value = binomial_log_cdf(
        col("good_rejected"), col("n_good"), max_false_rejection
    )
    is_below_limit = col("good_rejected") < max_false_rejection * col("n_good")
    is_certified = when(is_below_limit, exp(log_p_value) <= (1 - confidence) / n_strata)
    candidates = level_stats.filter((col("strictness") == 0) | is_certified)

    median_level = percentile_approx("strictness", 0.5).alias("middle")
    medians = candidates.groupBy("stratum", "n_errors").agg(median_level)
    return medians.groupBy("stratum").agg(
        min_by("middle", "n_errors").alias("strictness")
    )
