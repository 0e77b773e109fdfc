"""Mix sources to target weights by sampling each document an integer number of times.

A source's target determines its sampling rate, such as 1.4 copies per document. Rounding each
document independently would let the source drift from its target. Pivotal sampling
(Deville and Tillé, 1998) pairs two fractional copies and randomly moves mass between them until
one is 0 or 1, preserving each inclusion probability and the total word count. The remaining
fraction is paired with the next, and each small group's remainder is merged up a tree until a
source has one undecided document. Only DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import select_texts, working_steps
from martwright.operators.joins import skew_join
from martwright.operators.numbering import number_rows, running_total
from martwright.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _uniform(*seeds: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_cycle = F.array(*(F.lit(float(value)) for value in weights))
    numbered = number_rows(sources, [source_name.asc_nulls_last()], "place", start=0)
    return numbered.withColumn(
        "weight", weight_cycle[F.col("place") % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, most_copies: float) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing whatever exceeds a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that all
    sources before a given one are saturated yields a candidate level, in words per unit weight, for
    the rest. The true level is the maximum of these candidates.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(most_copies)
    active_sources = sources.filter(weight > 0).withColumn(
        "fills_at", capacity / weight
    )
    cumulative = running_total(
        active_sources, [], ["fills_at", "origin"], capacity, "room_so_far"
    )
    descending_order = [F.desc("fills_at"), F.desc("origin")]
    cumulative = running_total(
        cumulative, [], descending_order, weight, "weight_from_here"
    )
    candidate_level = (budget - (F.col("room_so_far") - capacity)) / F.col(
        "weight_from_here"
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", F.least(capacity, weight * level))


def _pivotal_sampling_step(state: Column, candidate: Column, seed: Column) -> Column:
    """Move ``mass``, an extra copy's expected word count, between the pivot and ``candidate``.

    One of the two receives as much mass as its size allows. If it saturates, it is selected for an
    extra copy and the other becomes the pivot with the remaining mass. Otherwise it becomes the
    pivot and the other is dropped.
    """
    pivot = state["pivot"]
    total_mass = pivot["mass"] + candidate["mass"]
    max_mass = F.least(pivot["size"], total_mass)
    min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
    pivot_receives = (
        _uniform(seed, candidate["doc_id"]) * (max_mass - min_mass)
        < pivot["mass"] - min_mass
    )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        saturated = F.struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("pivot"),
            F.array_append(state["winners"], receiver["doc_id"]).alias("winners"),
        )
        unsaturated = state.withField("pivot", receiver.withField("mass", total_mass))
        return F.when(total_mass >= receiver["size"], saturated).otherwise(unsaturated)

    return F.when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _sample_within_nodes(candidates: DataFrame, seed: Column) -> DataFrame:
    """Return each tree node's selected ids (``winners``) and its undecided ``pivot``."""
    # Process long documents first so the undecided one, and thus the rounding error, tends to be small.
    queue = F.sort_array(F.collect_list("pivot"), asc=False).alias("queue")
    initial_state = F.struct(
        F.col("queue")[0].alias("pivot"), F.array().cast("array<long>").alias("winners")
    )
    remaining = F.slice("queue", 2, F.size("queue"))
    final_state = F.aggregate(
        remaining, initial_state, lambda acc, x: _pivotal_sampling_step(acc, x, seed)
    )
    nodes = candidates.groupBy("origin", "node").agg(queue)
    return materialize(nodes.select("origin", "node", F.inline(F.array(final_state))))


def _sample_extra_copies(
    fractions: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return ``(origin, doc_id)`` for the documents whose fractional copy is rounded up."""
    leaf = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("source_docs") / fan_in)
    )
    pivot = F.struct("size", "doc_id", "mass").alias("pivot")
    candidates = fractions.select("origin", leaf.alias("node"), pivot)
    selected_by_level = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_source_docs:
        nodes = _sample_within_nodes(
            candidates, F.lit(f"{seed}/{len(selected_by_level)}")
        )
        selected_by_level.append(
            nodes.select("origin", F.explode("winners").alias("doc_id"))
        )
        candidates = nodes.select(
            "origin", F.floor(F.col("node") / fan_in).alias("node"), "pivot"
        )
    rounded_up = candidates.filter(2 * F.col("pivot.mass") >= F.col("pivot.size"))
    return reduce(
        DataFrame.union, selected_by_level, rounded_up.select("origin", "pivot.doc_id")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Return a sampling plan of ``(doc_id, size, source_size, target, taken, source, copies)``.

    Sizes are in words. ``weights`` maps sources to weights, defaulting to 0; a sequence is instead
    cycled over the sources in code point order, nulls last. The total budget is ``scale`` times the
    corpus size, but no document is sampled more than ``most_copies`` times. A source misses its
    target by at most half of one document. The same ``seed`` gives the same plan regardless of
    partitioning.

    Null is treated as a separate source. Rows with the same id within a source count as one
    document of their combined size. Texts without words have size zero and are rounded
    independently. An empty corpus returns no rows.
    """
    if fan_in < 2 or not weights:
        raise ValueError(
            "a mix needs weights, and a tree that joins at least two fractions"
        )
    with working_steps(docs.sparkSession):
        word_count = F.sum(F.regexp_count("text", F.lit(_WORD_PATTERN))).alias("size")
        doc_sizes = materialize(
            select_texts(docs, _source_join_key())
            .groupBy("origin", "doc_id")
            .agg(word_count)
        )
        totals = F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
        sources = materialize(doc_sizes.groupBy("origin").agg(*totals))
        total_words, max_source_docs = sources.agg(
            F.sum("source_size"), F.max("source_docs")
        ).first()
        targets = _with_targets(
            _with_weights(sources, weights), scale * (total_words or 0), most_copies
        )

        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        with_mass = skew_join(doc_sizes, targets, ["origin"]).withColumn(
            "mass", rate % 1 * F.col("size")
        )
        extra_copies = _sample_extra_copies(
            with_mass.filter(F.col("mass") > 0), max_source_docs or 0, fan_in, seed
        )
        flagged = with_mass.join(
            extra_copies.withColumn("won", F.lit(True)), ["origin", "doc_id"], "left"
        )
        round_up_empty = (F.col("size") == 0) & (
            _uniform(F.lit(seed), F.col("doc_id")) < rate % 1
        )
        copies = F.floor(rate) + F.coalesce("won", round_up_empty).cast("long")
        plan = flagged.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "origin.source",
            copies.alias("copies"),
        )
        return materialize(plan, lasting=True)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    rows = docs.select("doc_id", _source_join_key(), F.struct("*").alias("row"))
    copy_counts = plan.filter(F.col("copies") > 0).select(
        "doc_id", _source_join_key(), "copies"
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        rows.join(copy_counts, ["doc_id", "origin"])
        .select("row", copy_number)
        .select("row.*")
    )
