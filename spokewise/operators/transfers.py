"""Distributed passes of greedy matching between givers and takers, lowest-cost pairs first.

*Members* have a unique `member` id, an `amount`, a `gives` flag (true for supply, false for demand),
and a `queue` grouping members with identical costs, such as the givers at one location. *Links*
connect a `giving` queue to a `taking` queue at a `cost`, with each queue's lowest member id as
`giver` and `taker`. A large queue therefore adds members without adding candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    spark_partition_id,
    struct,
)

from spokewise.operators.time_joins import as_of_join
from spokewise.operators.timeline import TimelineSpec, with_preceding
from spokewise.session import materialize

_ROLE_BY_SIDE = {"giving": "giver", "taking": "taker"}


def get_remaining_members(members_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Subtract the transferred amounts and return the members with supply or demand left."""
    transferred_df = (
        transfers_df.select(explode(array("giver", "taker")).alias("member"), "amount")
        .groupBy("member")
        .agg(F.sum("amount").alias("moved"))
    )
    return materialize(
        members_df.join(transferred_df, "member", "left")
        .withColumn("amount", expr("amount - coalesce(moved, 0)"))
        .filter("amount > 0")
        .drop("moved")
    )


def _find_uncontested_members(
    members_df: DataFrame, links_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return the members whose next transfers are already determined, with the `link` they use.

    A link ranked first by both its queues matches their head members before any other link. If
    neither queue has another link of equal cost, it matches both queues until one is exhausted.
    """
    link = struct("cost", *_ROLE_BY_SIDE.values(), *group)
    best_links_df = (
        links_df.withColumn("queue", explode(array(*_ROLE_BY_SIDE)))
        .groupBy(*group, "queue", "cost")
        .agg(
            struct(F.min(link).alias("link"), (count("*") == 1).alias("alone")).alias(
                "best"
            )
        )
        .groupBy(*group, "queue")
        .agg(F.min("best").alias("best"))
    )
    mutual_best_df = (
        best_links_df.groupBy(*group, "best.link")
        .agg(collect_list("queue").alias("ends"), every("best.alone").alias("alone"))
        .filter("size(ends) = 2")
        .select(*group, "link", "alone", explode("ends").alias("queue"))
    )
    candidates_df = members_df.join(mutual_best_df, [*group, "queue"])
    return materialize(
        candidates_df.filter("alone OR member IN (link.giver, link.taker)")
    )


def _match_queues(members_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the transfers between each link's two queues without iterating over them.

    A prefix sum of each queue's amounts gives every member an interval, and a transfer's amount is
    the overlap of a giver's and a taker's intervals. An as-of join finds every overlap, because one
    of the two intervals always starts within the other.
    """
    partitioned_df = members_df.repartitionByRange("link", "gives", "member")
    members_df = materialize(partitioned_df.withColumn("range", spark_partition_id()))
    queue_spec = TimelineSpec(["link", "gives"], ["member"], col("range"))
    intervals_df = materialize(
        with_preceding(members_df, queue_spec, "start", F.sum, col("amount"))
        .fillna(0, ["start"])
        .selectExpr("link", "gives", "member", "start", "start + amount AS stop")
    )
    left_df = intervals_df.withColumn("side", expr("struct(link, NOT gives AS gives)"))
    right_df = intervals_df.selectExpr(
        "struct(link, gives) AS side", "member", "start", "stop"
    )
    overlaps_df = as_of_join(left_df, right_df, "side", "start")
    return overlaps_df.filter(
        "partner.stop > start AND (gives OR partner.start < start)"
    ).selectExpr(
        *(f"link.{name}" for name in group),
        "if(gives, member, partner.member) AS giver",
        "if(gives, partner.member, member) AS taker",
        "link.cost",
        "least(stop, partner.stop) - start AS amount",
    )


def find_uncontested_transfers(
    members_df: DataFrame, links_df: DataFrame, group: Sequence[str]
) -> DataFrame | None:
    """Return the transfers that no other can precede, with their `amount`, or None if no links exist.

    Links are aggregated to the best ones per queue as they are produced, and are never materialized.
    """
    uncontested_df = _find_uncontested_members(members_df, links_df, group)
    return (
        None
        if uncontested_df.isEmpty()
        else materialize(_match_queues(uncontested_df, group))
    )
