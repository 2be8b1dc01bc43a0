"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis 2012) in Spark SQL.

Among all sampling rates r, capped at `max_copies`, that give each source its target word count, entropy balancing
selects those closest to one copy per document by minimizing the sum of r log r - r. The dual problem is convex and has
one Lagrange multiplier (`tilt`) per source, giving the solution

    rate = min(max_copies, exp(tilt * size))

Each source therefore reaches its target with minimal change to its document distribution: rates change most for long
documents and very little for short ones. Each Newton step for the tilts is one aggregation over document counts by
source and size. Sums use exact decimals, so results are independent of row order and partitioning. Text is shuffled
only if the sources table is too large to broadcast, and only scalars are collected to the driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.distributed.blocks import broadcast_if_small
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups, Rows, Sum
from lotledger.errors import InputError
from lotledger.functions.columns import derive, literal, named
from lotledger.llm.rows import hash_uniform, unwrap_rows, wrap_rows
from lotledger.llm.texts import word_count
from lotledger.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_EXACT_DECIMAL_TYPE = "decimal(38, 9)"
_MAX_STEPS = 200
# Newton's method converges when a source's expected word count is within this absolute or relative error of its target.
_WORDS_TOLERANCE, _SHARE_TOLERANCE = 0.01, 1e-6
# Number of Pareto rank bands, and of ranks per band. Banding bounds the number of rows in each window partition.
_BANDS = 1024


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0
) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources default to `others`."""
    source_literals = {
        source: "NULL" if source is None else literal(source) for source in weights
    }
    when_clauses = " ".join(
        f"WHEN source <=> {source_literals[source]} THEN {weight}D"
        for source, weight in weights.items()
    )
    return lambda sources_df: derive(
        sources_df, weight=f"CASE WHEN false THEN 0D {when_clauses} ELSE {others}D END"
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ordered_sources = OrderedGroups.of(
            derive(sources_df, queue="0", unnamed="source IS NULL"),
            ["queue"],
            ["unnamed", "source"],
        )
        weight_literals = ", ".join(f"{weight}D" for weight in weights)
        ranked_df = ordered_sources.scan(place=Sum("1", Rows.BEFORE)).rows
        return ranked_df.select(
            *sources_df.columns,
            *named(weight=f"array({weight_literals})[int(place % {len(weights)})]"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources by weight.

    The word budget is `volume` times the total word count and is allocated to sources by weight. No document is sampled
    more than `max_copies` times, and any source's shortfall is redistributed among the others. `size` is a SQL
    expression for a document's size, such as a token count column.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    size: str = word_count("text")

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1:
            raise InputError("a mixture needs volume >= 0 and max_copies >= 1")


def _exact_sum(expr: str) -> str:
    return f"coalesce(double(sum(cast({expr} AS {_EXACT_DECIMAL_TYPE}))), 0D)"


def _with_targets(sources_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's `target` by water-filling, redistributing the shortfall of sources at capacity to the rest."""
    capacity = f"({mixture.max_copies}D * source_size)"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND {capacity} <= {words_per_weight}D * weight"
        total_words, capped_words, uncapped_weight = sources_df.selectExpr(
            _exact_sum("source_size"),
            _exact_sum(f"if({is_capped}, {capacity}, 0)"),
            _exact_sum(f"if({is_capped}, 0, weight)"),
        ).first()
        next_words_per_weight = (
            (mixture.volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return derive(
                sources_df, target=f"least({capacity}, {words_per_weight}D * weight)"
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> str:
    tilted_rate = (
        f"if(tilt * size < {math.log(max_copies)}D, exp(tilt * size), {max_copies}D)"
    )
    target_rate = (
        f"if(target < {max_copies}D * source_size, {tilted_rate}, {max_copies}D)"
    )
    return f"CASE WHEN size = 0 THEN sign(weight) WHEN target = 0 THEN 0D ELSE {target_rate} END"


def _newton_step(
    size_counts_df: DataFrame, duals_df: DataFrame, max_copies: int
) -> DataFrame:
    """Compute the dual's gradient and curvature per source, and update each tilt within the bracket around its root."""
    rates_df = derive(
        lookup_join(size_counts_df, duals_df, ["source"]),
        rate=_sampling_rate(max_copies),
        words="documents * size * rate",
    )
    moment_aggs = named(
        expected=_exact_sum("words"),
        curvature=_exact_sum(f"if(rate < {max_copies}, words * size, 0)"),
    )
    moments_df = rates_df.groupBy(*duals_df.drop("solved").columns).agg(*moment_aggs)
    bracketed_df = derive(
        moments_df,
        solved=f"abs(expected - target) <= greatest({_WORDS_TOLERANCE}D, {_SHARE_TOLERANCE}D * target)",
        low="if(expected < target, tilt, low)",
        high="if(expected > target, tilt, high)",
        # Take the Newton step on log(expected / target), which is much closer to linear than expected - target.
        step="tilt + ln(try_divide(target, expected)) * try_divide(expected, curvature)",
    )
    next_tilt = "CASE WHEN solved THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
    return derive(bracketed_df, tilt=next_tilt).select(*duals_df.columns)


def _with_tilts(
    size_counts_df: DataFrame, targets_df: DataFrame, num_sources: int, max_copies: int
) -> DataFrame:
    """Solve the dual for each source's `tilt`. The initial bracket relies on nonzero sizes being at least one word."""
    log_ratio = "coalesce(ln(try_divide(target, source_size)), 0D)"
    duals_df = derive(
        targets_df,
        tilt=f"coalesce({log_ratio} / typical_size, 0D)",
        low=f"least({log_ratio}, 0D)",
        high=f"greatest({log_ratio}, 0D)",
        solved="false",
    )
    for _ in range(_MAX_STEPS):
        duals_df = materialize(
            _newton_step(
                size_counts_df, broadcast_if_small(duals_df, num_sources), max_copies
            )
        )
        if duals_df.where("NOT solved").isEmpty():
            return duals_df.select("source", "weight", "source_size", "target", "tilt")
    raise ArithmeticError(f"the mixture's rates did not converge in {_MAX_STEPS} steps")


def _with_pareto_ranks(df: DataFrame, max_copies: int) -> DataFrame:
    """Add each rate, its integer part and a rank (`place`) for one extra copy (Pareto sampling, Rosen 1997)."""
    rank_key = "draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))"
    rank_expr = f"if(fraction > 0, floor({rank_key} * {_BANDS**2}), NULL)"
    return derive(
        df,
        rate=_sampling_rate(max_copies),
        whole="floor(rate)",
        fraction="rate - whole",
        place=rank_expr,
    )


def _find_rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Return each source's cutoff (`last_place`): the last rank whose extra copies bring it closer to its target."""
    by_rank = ranked_df.groupBy(
        "source", "target", *named(band=f"place div {_BANDS}"), "place"
    )
    by_rank = materialize(
        by_rank.agg(
            *named(words="sum(if(place IS NULL, 0, size))", certain="sum(whole * size)")
        )
    )
    band_totals_df = by_rank.groupBy("source", "band").agg(
        *named(words="sum(words)", certain="sum(certain)")
    )
    preceding_band_words = Sum("words").over(Rows.BEFORE.window(["source"], ["band"]))
    band_offsets_df = band_totals_df.select(
        "source",
        "band",
        *named(
            start=f"sum(certain) OVER (PARTITION BY source) + {preceding_band_words}"
        ),
    )
    cumulative_df = derive(
        by_rank,
        earlier=Sum("words").over(Rows.BEFORE.window(["source", "band"], ["place"])),
    )
    selected_df = lookup_join(cumulative_df, band_offsets_df, ["source", "band"]).where(
        "start + earlier + words / 2 <= target"
    )
    return selected_df.groupBy("source").agg(*named(last_place="max(place)"))


def _build_plan(
    docs: DataFrame, mixture: MixtureConfig, with_rows: bool = True
) -> DataFrame:
    """Compute each document's copy count. `with_rows` includes the full `row`, which reads the text a second time."""
    wrapped_df = wrap_rows(
        docs,
        ["doc_id", "text", "source"],
        doc_id="doc_id",
        source="source",
        size=f"greatest(cast({mixture.size} AS bigint), 0)",
        draw=hash_uniform(str(mixture.seed), "doc_id", "text"),
    )
    doc_sizes_df = materialize(wrapped_df.drop("row"))
    size_counts_df = materialize(
        doc_sizes_df.groupBy("source", "size").agg(*named(documents="count(*)"))
    )
    weighted_mean_size = f"try_divide({_exact_sum('double(documents) * size * size')}, sum(documents * size))"
    totals_df = size_counts_df.groupBy("source").agg(
        *named(source_size="sum(documents * size)", typical_size=weighted_mean_size)
    )
    sources_df = materialize(
        derive(mixture.weigh(totals_df), weight="greatest(double(weight), 0D)")
    )
    num_sources = sources_df.count()

    def rank_documents(df: DataFrame, plan_df: DataFrame) -> DataFrame:
        return _with_pareto_ranks(
            lookup_join(df, broadcast_if_small(plan_df, num_sources), ["source"]),
            mixture.max_copies,
        )

    tilts_df = _with_tilts(
        size_counts_df,
        _with_targets(sources_df, mixture),
        num_sources,
        mixture.max_copies,
    )
    plan_df = materialize(
        lookup_join(
            tilts_df,
            broadcast_if_small(
                _find_rank_cutoffs(rank_documents(doc_sizes_df, tilts_df)), num_sources
            ),
            ["source"],
        )
    )
    ranked_df = rank_documents(wrapped_df if with_rows else doc_sizes_df, plan_df)
    return derive(
        ranked_df,
        copies="int(whole) + if(place <= last_place, 1, 0)",
        taken="copies * size",
    )


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the documents with their sampling plan.

    Adds `size`, the source's `source_size` and `target`, `rate`, `copies` and `taken` (the sampled word count).

    Rates are stochastically rounded using a hash of the seed, id and text, so reruns are deterministic. Rounding up
    stops at the target: a source's error is at most half the total size of one of its roughly one million rank buckets,
    which usually holds a single document. Duplicate rows are counted separately and get the same number of copies.

    Null sources are grouped as one source. A null or negative size or weight is treated as 0. A document with no words
    uses none of the budget and is kept once, unless its source has zero weight. There is no text length limit, ids may
    be null, and empty input returns no rows.
    """
    return unwrap_rows(
        _build_plan(docs, mixture),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "taken",
    )


def mixture_manifest(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the `plan_mixture` rows with only `doc_id` and `source` from the input columns. Reads the text once."""
    plan_df = _build_plan(docs, mixture, with_rows=False)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def resample_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each document with its original columns, repeated by its copy count from `plan_mixture`."""
    return unwrap_rows(
        _build_plan(docs, mixture).selectExpr("row", "explode(array_repeat(0, copies))")
    )
