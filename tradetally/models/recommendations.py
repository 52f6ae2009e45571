"""Project recommendations using item-based collaborative filtering."""

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_midnight
from tradetally.operators.joins import join_many_to_many, join_lookup
from tradetally.operators.numbering import with_row_index
from tradetally.operators.order_statistics import top_rows
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import ScratchSpace

# Weight of market-wide popularity, relative to the weights of a user's own projects, which sum to 1.
_MARKET_WEIGHT = 0.001
# Search depth multiplier for each pass over the affinity lists. Affects performance only, not results.
_DEPTH_GROWTH_FACTOR = 4
# Tolerance well above the floating-point error in a sum of affinities.
_ROUNDING_MARGIN = 1e-9


def recommend_projects(events: DataFrame, cutoff: dt.date, count: int = 5) -> DataFrame:
    """Recommend to each user the top `count` projects that they had not traded in before `cutoff`.

    Each project has an affinity list: all projects its users trade in, ranked by their share of those users'
    activity. A candidate's `score` is the sum of its affinities to every project in the user's history, weighted by
    the user's activity in each. A market-wide popularity list covering all projects is added with a small weight, so
    a user gets fewer than `count` results only when no other projects remain. Ties go to the lower project_id.

    Results are exact: the search depth increases until no other project can enter the user's top `count`.
    The cost is quadratic in the number of projects per user.
    """
    scratch = ScratchSpace.until_exit(events.sparkSession)
    past_events = events.filter(F.col("ts") < utc_midnight(cutoff)).filter(
        all_not_null("user_id", "project_id")
    )
    interactions = past_events.groupBy("user_id", "project_id").agg(
        F.log1p(F.count("*")).alias("strength")
    )
    user_totals = interactions.groupBy("user_id").agg(F.sum("strength").alias("total"))
    share = (F.col("strength") / F.col("total")).alias("share")
    user_projects = join_lookup(interactions, user_totals, ["user_id"]).select(
        "user_id", "project_id", share
    )
    user_projects = scratch.keep(user_projects)
    affinities = scratch.keep(_compute_affinities(user_projects, scratch))

    user_origins = user_projects.select(
        "user_id", F.col("project_id").alias("origin"), "share"
    )
    market_origins = user_projects.select(
        "user_id", F.lit(None), F.lit(_MARKET_WEIGHT)
    ).distinct()
    pending = scratch.keep(user_origins.union(market_origins))
    depth = _DEPTH_GROWTH_FACTOR * max(count, 1)
    results = []
    while True:
        top_projects = scratch.keep(
            _recommend_at_depth(pending, affinities, depth, count, scratch)
        )
        pending, num_pending = scratch.keep_counted(
            _unsettled(pending, affinities, depth, top_projects, count)
        )
        results.append(
            join_lookup(
                top_projects, pending.select("user_id"), ["user_id"], "left_anti"
            )
        )
        if not num_pending:
            return functools.reduce(DataFrame.union, results).select(
                "user_id", "rank", "project_id", "score"
            )
        depth *= _DEPTH_GROWTH_FACTOR


def _recommend_at_depth(
    origins: DataFrame,
    affinities: DataFrame,
    depth: int,
    count: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each user's top new projects within `depth` of any of their affinity lists, scored on the full lists."""
    candidates = scratch.keep(_generate_candidates(origins, affinities, depth, count))
    terms = join_lookup(
        join_many_to_many(candidates, origins, ["user_id"]),
        affinities,
        ["origin", "project_id"],
        "inner",
    )
    scores = terms.groupBy("user_id", "project_id").agg(_score().alias("score"))
    return top_rows(scores, ["user_id"], [F.desc("score"), "project_id"], count)


def _generate_candidates(
    origins: DataFrame, affinities: DataFrame, depth: int, count: int
) -> DataFrame:
    """Return new projects in the first `depth` entries of a user's affinity lists that could rank in the top `count`.

    A project's score from those entries is its lower bound. The upper bound adds the next entry's affinity from each
    list where it has not appeared. Each truncated list is joined as an array, which avoids shuffling the many pruned
    candidates as individual rows.
    """
    share = F.col("share")
    affinity = F.col("standing")
    next_affinity = F.col("following")
    entry = F.struct("project_id", "standing")
    top_affinities = (
        affinities.filter(F.col("place") <= depth)
        .groupBy("origin")
        .agg(
            F.collect_list(F.when(F.col("place") < depth, entry)).alias("top"),
            F.max(F.when(F.col("place") == depth, affinity).otherwise(0.0)).alias(
                "following"
            ),
        )
        .select("origin", "top.project_id", "top.standing", "following")
    )
    # Append the origin to its own list with a null affinity to mark it as already traded.
    entries = F.arrays_zip(
        F.concat("project_id", F.array("origin")).alias("project_id"), "standing"
    )
    user_window = Window.partitionBy("user_id")
    joined = join_lookup(origins, top_affinities, ["origin"], "inner").repartition(
        "user_id"
    )
    score_bounds = (
        joined.withColumn("unseen", F.sum(share * next_affinity).over(user_window))
        .select("user_id", "share", "following", "unseen", F.inline(entries))
        .groupBy("user_id", "project_id")
        .agg(
            F.sum(share * affinity).alias("at_least"),
            (F.max("unseen") + F.sum(share * (affinity - next_affinity))).alias(
                "at_most"
            ),
            F.bool_and(affinity.isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    rank_window = user_window.orderBy(F.desc("at_least")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = F.coalesce(
        F.nth_value("at_least", max(count, 1)).over(rank_window), F.lit(0.0)
    )
    is_candidate = F.col("at_most") + _ROUNDING_MARGIN >= threshold
    return (
        score_bounds.withColumn("contends", is_candidate)
        .filter("contends")
        .select("user_id", "project_id")
    )


def _unsettled(
    origins: DataFrame,
    affinities: DataFrame,
    depth: int,
    top_projects: DataFrame,
    count: int,
) -> DataFrame:
    """Return the origins of users whose top `count` could still change by searching beyond `depth`.

    An unseen project's affinity in each list is bounded by that of the next entry, as in the threshold algorithm
    (Fagin, Lotem and Naor, 2001).
    """
    next_entries = join_lookup(
        origins, affinities.filter(F.col("place") == depth), ["origin"], "inner"
    )
    upper_bounds = next_entries.groupBy("user_id").agg(_score().alias("bound"))
    kth_scores = top_projects.filter(F.col("rank") == count).select("user_id", "score")
    pending_users = join_lookup(upper_bounds, kth_scores, ["user_id"]).filter(
        "score IS NULL OR score <= bound"
    )
    return join_lookup(
        origins, pending_users.select("user_id"), ["user_id"], "left_semi"
    )


def _score() -> Column:
    return F.round(F.sum(F.col("share") * F.col("standing")), 12)


def _compute_affinities(user_projects: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each project's affinity (`standing`) and rank (`place`) per `origin`.

    An origin is a project, or null for the whole market. Affinities sum to 1 per origin.
    """
    origins = user_projects.select(
        "user_id", F.col("project_id").alias("origin"), F.sqrt("share").alias("say")
    )
    pairs = join_many_to_many(origins, user_projects, ["user_id"]).unionByName(
        user_projects, allowMissingColumns=True
    )
    # Use integer weights so that their sums, and therefore the ranks, do not depend on row order.
    weight = 1 + F.rint(F.coalesce("say", F.lit(1.0)) * F.col("share") * 1e6).cast(
        "long"
    )
    pair_weights = scratch.keep(
        pairs.groupBy("origin", "project_id").agg(F.sum(weight).alias("votes"))
    )
    ranked = with_row_index(
        pair_weights, "origin", [F.desc("votes"), "project_id"], "place", scratch
    )
    origin_totals = pair_weights.groupBy("origin").agg(F.sum("votes").alias("turnout"))
    return join_lookup(ranked, origin_totals, ["origin"]).withColumn(
        "standing", F.col("votes") / F.col("turnout")
    )
