"""Apportion seats among parties across successive shards using the Sainte-Laguë method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import isolate_skew_join
from tillhouse.operators.ordered import numbered


def sainte_lague(parties: DataFrame, n_seats: int, n_shards: int) -> DataFrame:
    """Return the seat `quota` per `party` and `shard`, and the party's total in `earlier` shards.

    Seats are assigned in descending order of the quotients votes/1, votes/3, votes/5 and so on,
    with ties broken by the lowest party, and fill the shards in order. Shard sizes differ by at
    most one seat. Every prefix of the shards is itself a valid apportionment, so rounding errors
    do not accumulate.

    Only quotients near the cutoff are computed. With n parties and a house size (cumulative seat
    count) of h, the last seat is assigned at a multiplier within n/2 of h, so all but about 2n
    seats are guaranteed and only the remainder need sorting.

    Args:
        parties: one row per `party` with its `votes`. Read more than once, so it should be cheap to
            recompute. Parties with no votes are omitted from the result.
    """
    parties = parties.filter("votes > 0")
    n_parties, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()
    vote_share = F.col("votes") / (total_votes or 1)
    n_filled = F.col("shard").cast("long") + 1
    house_size = n_filled * (n_seats // n_shards) + F.least(
        n_filled, F.lit(n_seats % n_shards)
    )
    bounds = parties.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    bounds = bounds.withColumns(
        {
            "house": house_size,
            "certain": F.greatest(
                F.floor(vote_share * (house_size - n_parties / 2)), F.lit(0)
            ),
            "last_in_reach": F.floor(vote_share * (house_size + n_parties / 2)),
        }
    )

    candidates = bounds.withColumn(
        "seat", F.explode(F.sequence("certain", "last_in_reach"))
    )
    quotient = F.col("votes") / (2 * F.col("seat") + 1)
    ranked = numbered(candidates, "place", [quotient.desc(), "party"], by=["shard"])
    unallocated = bounds.groupBy("shard").agg(
        (F.max("house") - F.sum("certain")).alias("vacant")
    )
    cumulative_seats = (
        ranked.join(isolate_skew_join(unallocated), "shard")
        .groupBy("party", "shard")
        .agg(
            (F.max("certain") + F.count_if(F.col("place") <= F.col("vacant"))).alias(
                "held"
            )
        )
    )
    prior_seats = F.lag("held", default=0).over(
        Window.partitionBy("party").orderBy("shard")
    )
    return cumulative_seats.withColumn("earlier", prior_seats).selectExpr(
        "party", "shard", "earlier", "held - earlier AS quota"
    )
