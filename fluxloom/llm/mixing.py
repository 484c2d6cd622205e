"""Mix sources to target weights using hash-based sampling of documents.

A source sampled for 2.4 epochs contributes every document twice, plus a third copy of those whose
hash is below a threshold. The threshold comes from a histogram of word counts by hash bucket; only
the bucket where the budget is reached is refined into smaller buckets. Documents are never sorted
or ranked, and histograms are partially aggregated before the shuffle, so a very large source does
not cause task skew.

Multiple budgets share the same passes and hash, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    isnan,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fluxloom.llm.corpus import (
    WORD_PATTERN,
    pack_and_join,
    document_id,
    document_key,
    unpack_rows,
    text_or_empty,
)
from fluxloom.operators.joins import lookup_join
from fluxloom.operators.ordering import with_row_index
from fluxloom.workspace import materialize_as_table, materialize_narrow

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BITS_PER_PASS = 12


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a round-robin weight function over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = with_row_index(flagged, ["unnamed", "source"], "turn")
        weights = lit([float(weight) for weight in cycle])
        return ranked.withColumn("weight", weights[col("turn") % len(cycle)])

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``. Its methods require one of the planned budgets.

    ``sizes`` has one row per document. ``thresholds`` has one row per source and budget.
    """

    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def ledger(self, budget: float = 1.0) -> DataFrame:
        """Return each document's ``size``, ``copies``, words ``taken``, and source size and target."""
        return lookup_join(self.sizes, self._thresholds_of(budget), ["key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copy_count(col("draw")) * col("size")).alias("taken"),
            _copy_count(col("draw")).alias("copies"),
            "key.source",
        )

    def select(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the planned documents with all their columns, one row per sampled copy."""
        hashed = docs.select(
            struct("*").alias("doc"), "source", _sampling_hash(self.seed).alias("draw")
        )
        joined = pack_and_join(
            hashed, _source_key(), self._thresholds_of(budget), "inner"
        )
        repeats = array_repeat(lit(0), _copy_count(col("row.draw")).cast("int"))
        return unpack_rows(joined.select("row", explode(repeats))).select("doc.*")

    def _thresholds_of(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for {self.budgets}, not for {budget}"
            )
        return self.thresholds.where(col("budget") == float(budget))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute sampling thresholds per ``source``. Budgets are fractions of the total word count.

    Each budget is allocated by weight. A source is capped at ``max_epochs`` times its word count,
    and the excess is redistributed to the others. Each ends within half a document of its target.

    A null or empty text has size 0, and long texts are counted and sampled without truncation. Null
    is treated as a separate source. A source with no words or zero weight contributes nothing. Rows
    with the same id and text are sampled together. A document is excluded if including it would
    leave the total just as far from the target. Documents with equal hashes fall on the same side
    of every threshold. Null ids are supported, other columns are ignored, and empty input produces
    an empty mix.
    """
    sizes = materialize_as_table(
        docs.select(
            document_id(),
            _source_key().alias("key"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    totals = sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = materialize_narrow(
        weight_fn(totals).select(
            _source_key().alias("key"), "source_size", col("weight").cast("double")
        )
    )
    allocations = (
        _allocate_budget(sources, budget, max_epochs) for budget in sorted(set(budgets))
    )
    targets = reduce(DataFrame.unionByName, allocations).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )
    thresholds = targets.join(
        _find_thresholds(sizes, targets), ["key", "budget"], "left"
    )
    return MixPlan(sizes, thresholds.fillna({"threshold": 0}), tuple(budgets), seed)


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), document_key()), 64 - _HASH_BITS)


def _copy_count(doc_hash: Column) -> Column:
    return col("epochs") + (doc_hash < col("threshold")).cast("long")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until no more sources hit their cap."""
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = limit < weight * words_per_weight
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget
                - F.sum(when(is_capped, limit).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("weight"),
            count_if(weight.isNull() | (weight < 0) | isnan(weight)).alias("n_invalid"),
        ).first()
        if stats.n_invalid:
            raise ValueError("every source needs a weight of 0 or more")
        if stats.n_full <= n_capped or not stats.weight:
            target = least(limit, weight * words_per_weight)
            return sources.withColumns({"budget": lit(float(budget)), "target": target})
        words_per_weight = stats.left / stats.weight
        n_capped = stats.n_full


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that selects ``wanted`` words for each source and budget."""
    searches = targets.where("wanted > 0").selectExpr(
        "key", "budget", "wanted", "0L AS boundary"
    )
    resolved = []
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        boundaries = materialize_narrow(_refine_thresholds(sizes, searches, shift))
        resolved.append(boundaries.where("lowest = highest"))
        searches = boundaries.where("lowest < highest").select(searches.columns)
        if searches.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "key", "budget", "lowest + int(2 * wanted > words) AS threshold"
    )


def _refine_thresholds(sizes: DataFrame, searches: DataFrame, shift: int) -> DataFrame:
    """Split each search's ``boundary`` bucket and keep the sub-bucket that contains its target."""
    boundary_docs = lookup_join(
        sizes.where("size > 0"), searches, ["key"], "inner"
    ).where(shiftright("draw", shift + _BITS_PER_PASS) == col("boundary"))
    histogram = boundary_docs.groupBy(
        "key", "budget", "wanted", shiftright("draw", shift).alias("boundary")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    # Each window partition holds only one histogram's buckets, regardless of the document count.
    cumulative_words = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("boundary")
    )
    remaining_words = col("wanted") - cumulative_words + col("words")
    return histogram.withColumn("wanted", remaining_words).where(
        "0 <= wanted AND wanted < words"
    )
