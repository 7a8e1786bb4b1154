"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget. Its documents are first repeated for as many full epochs as fit.
The remainder is filled by weighted sampling, following Efraimidis and Spirakis ("Weighted random
sampling with a reservoir", 2006): each document's key is an exponential random value divided by its
quality score, and documents are selected in key order until the budget is reached.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_replace,
    size,
    struct,
    try_divide,
    when,
)

from bandwatch.llm.budgets import (
    is_within_budget,
    compute_budget_cutoffs,
    unique_sort_key,
)
from bandwatch.llm.frames import (
    skew_safe_join,
    carried,
    materialize,
    uniform,
    unpack_carried_columns,
)
from bandwatch.llm.words import text_or_empty, split_words
from bandwatch.operators.ordering import running_sums

# Adds a ``weight`` column to a DataFrame (``source``, ``source_size``) with one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin, in source code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranking_cols = {"all": lit(0), "unnamed": isnull("source"), "place": lit(1)}
        ranked_df = running_sums(
            sources_df.withColumns(ranking_cols),
            ["all"],
            ["unnamed", "source"],
            ["place"],
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_index]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def lowercase_ratio(text_col: str = "text") -> Column:
    """Compute a cheap quality score.

    The score is the fraction of bytes that are not uppercase letters, digits, punctuation or symbols.
    """
    filtered_text = regexp_replace(text_col, r"[\p{Lu}\p{N}\p{P}\p{S}]+", "")
    return try_divide(octet_length(filtered_text), octet_length(text_col))


def mix_sources(
    documents_df: DataFrame,
    weight_fn: WeightFunction,
    quality: Column | float = 1.0,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the copy count for each row of ``documents_df`` (``doc_id``, ``text``, ``source``).

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each
    target is capped at ``max_epochs`` times the source's word count, and any excess is
    redistributed to the other sources by weight.

    Returns one row per input row: the pass-through columns in ``carry``, the word counts of the
    document (``size``) and its source (``source_size``), the source's ``target``, the document's
    ``copies`` and the resulting word count (``taken``). A source deviates from its target by at
    most half a document.

    A null source is treated like any other. Null or empty text has size 0 and no copies. Documents
    whose quality is null, NaN or not positive are sampled last. Duplicate rows and rows with a null
    id count as separate documents. Random values depend only on ``seed``, id and text, so results
    are reproducible. Other columns are ignored, and empty input produces an empty result.
    """
    quality = nanvl(lit(quality).cast("double"), lit(0.0))
    random_value = uniform(lit(seed), "doc_id", "text")
    scored_df = documents_df.select(
        carried(carry),
        col("source").cast("string").alias("source"),
        size(split_words(text_or_empty("text"))).cast("long").alias("size"),
        quality.alias("quality"),
        random_value.alias("draw"),
    )
    sampling_key = when(col("quality") > 0, -log("draw") / col("quality")).otherwise(
        float("inf")
    )
    keyed_df = materialize(
        scored_df.select(
            "carried", "source", "size", unique_sort_key(sampling_key, col("draw"))
        )
    )

    sources_df = materialize(
        keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    allocations_df = _allocate_targets(
        materialize(weight_fn(sources_df)), share, max_epochs
    ).withColumns(
        {"epochs": epochs, "budget": col("target") - epochs * col("source_size")}
    )
    candidates_df = skew_safe_join(
        keyed_df.drop("carried"),
        allocations_df.select("source", "budget"),
        "source",
        "turn",
    )
    cutoffs_df = compute_budget_cutoffs(candidates_df, "source").withColumnRenamed(
        "source", "sampled"
    )
    allocations_df = allocations_df.join(
        cutoffs_df, col("source").eqNullSafe(col("sampled")), "left"
    ).drop("sampled")

    copies = when(
        col("size") > 0, col("epochs") + is_within_budget().cast("long")
    ).otherwise(0)
    mixed_df = skew_safe_join(keyed_df, allocations_df, "source", "turn").select(
        "carried",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
    )
    return unpack_carried_columns(mixed_df)


def _allocate_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until the budget is met."""
    max_target = col("source_size") * float(max_epochs)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = max_target <= weight * words_per_weight
        totals = sources_df.select(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources_df.withColumn(
                "target", least(max_target, weight * words_per_weight)
            )
        n_capped = totals.n_full
        words_per_weight = (
            share * totals.words - max_epochs * totals.full_words
        ) / totals.open_weight


def build_mixed_corpus(
    documents_df: DataFrame,
    weight_fn: WeightFunction,
    quality: Column | float = 1.0,
    **options,
) -> DataFrame:
    """Replicate each row of ``documents_df`` by its copy count from :func:`mix_sources`."""
    packed_df = documents_df.select(
        "doc_id", "text", "source", struct("*").alias("row")
    )
    mixed_df = mix_sources(packed_df, weight_fn, quality, carry=["row"], **options)
    return mixed_df.select(inline(array_repeat("row", col("copies"))))
