"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.errors import InputError
from lotledger.functions.columns import derive, named
from lotledger.llm.pivotal_grams import PREFIX_LENGTH, find_one_edit_pairs
from lotledger.llm.rows import settle
from lotledger.schemas import require_columns
from lotledger.sources.scratch import materialize


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    Words need at least `min_length` code points and `min_count` occurrences. A preferred form must be at least
    `dominance` times as frequent as its variant.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.dominance < 2:
            raise InputError(
                "a form must be at least twice as common as its variant, or forms could run in a circle"
            )


def _build_vocabulary(occurrences: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return each `word` with its count `n` and an `id` ordered by descending count, then by word."""
    words = require_columns(occurrences, ["word"], "occurrences").where(
        f"length(word) >= {max(config.min_length, 1)}"
    )
    word_counts = words.groupBy(*named(word="make_valid_utf8(word)")).agg(
        *named(n="count(*)")
    )
    ranked = settle(word_counts.where(f"n >= {config.min_count}")).orderBy(
        ["n", "word"], ascending=[False, True]
    )
    return materialize(derive(ranked, id="monotonically_increasing_id()"))


def _find_neighbours(vocabulary: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return the neighbour count `n_near` and nullable `form_id` for each `id` with neighbours at edit distance 1."""
    # Pad so that the shortest words have enough q-grams. A common suffix does not change edit distances.
    padded = derive(
        vocabulary,
        word=f"word || repeat(' ', {max(0, PREFIX_LENGTH + 1 - config.min_length)})",
    )
    endpoints = find_one_edit_pairs(padded).selectExpr(
        f"""inline(array(
            struct(id, if(other_n >= {config.dominance} * n, other_id, NULL) AS form_id),
            struct(other_id AS id, if(n >= {config.dominance} * other_n, id, NULL) AS form_id)))"""
    )
    return settle(
        endpoints.groupBy("id").agg(*named(n_near="count(*)", form_id="min(form_id)"))
    )


def _resolve_roots(neighbours: DataFrame) -> DataFrame:
    """Resolve the `root_id` of each `id` that has a preferred form, using pointer jumping.

    Each iteration doubles the number of hops. Word counts increase with every hop, so there are no cycles.
    """
    ancestors = neighbours.where("form_id IS NOT NULL").selectExpr(
        "id", "form_id AS root_id"
    )
    while True:
        jumps = materialize(
            lookup_join(ancestors, ancestors.toDF("root_id", "further"), ["root_id"])
        )
        if jumps.where("further IS NOT NULL").isEmpty():
            return ancestors
        ancestors = jumps.selectExpr("id", "coalesce(further, root_id) AS root_id")


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return the `form`, `root`, `n`, `n_near` and `form_n` of each distinct `word` in `occurrences`.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. A word's `form`
    is its most frequent neighbour, with ties broken by code-point order, or null if no neighbour is at least
    `dominance` times as frequent. Its `root` is the end of its chain of forms, or the word itself if it has no form.

    Every row counts as one occurrence, including duplicates. Null and empty words are ignored, as are other columns.
    There is no maximum word length, and empty input returns no rows.
    """
    vocabulary = _build_vocabulary(occurrences, config)
    neighbours = _find_neighbours(vocabulary, config)
    joined = vocabulary.join(neighbours, "id", "left").join(
        _resolve_roots(neighbours), "id", "left"
    )
    # Words without a form join on their own id, to avoid skew from null join keys.
    variants = derive(
        joined, form_id="coalesce(form_id, id)", root_id="coalesce(root_id, id)"
    )
    variants = lookup_join(
        variants,
        vocabulary.selectExpr("id AS form_id", "word AS form", "n AS form_n"),
        ["form_id"],
    )
    variants = lookup_join(
        variants, vocabulary.selectExpr("id AS root_id", "word AS root"), ["root_id"]
    )
    form_expr, form_n_expr = (
        f"if(form_id = id, NULL, {column}) AS {column}" for column in ("form", "form_n")
    )
    return variants.selectExpr(
        "word", form_expr, "root", "n", "coalesce(n_near, 0) AS n_near", form_n_expr
    )
