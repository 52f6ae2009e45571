"""Currency co-movement based on the similarity of daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.amounts import with_symbols
from tradetally.operators.neighbours import nearest_by_cosine
from tradetally.operators.returns import plausible_returns
from tradetally.sinks.scratch import ScratchSpace


def find_comoving_currencies(
    rates: DataFrame, events: DataFrame, k: int = 3, min_returns: int = 30
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each traded currency by daily returns.

    Neighbours share the currency's risk and can serve as proxies when its rates are missing. Return vectors are
    compared by cosine similarity, with missing returns treated as 0. Currencies with fewer than `min_returns`
    returns or only zero returns are excluded.
    """
    traded_symbols = with_symbols(events).select("symbol").distinct()
    returns, dates = ScratchSpace.until_exit(rates.sparkSession).keep_measured(
        plausible_returns(rates).join(traded_symbols, "symbol", "semi"),
        F.sort_array(F.collect_set(F.unix_date("date"))),
    )
    date_index = (
        F.array_position(F.lit(dates).cast("array<int>"), F.unix_date("date")) - 1
    )
    vectors = (
        returns.groupBy(F.col("symbol").alias("id"))
        .agg(
            F.collect_list(F.struct(date_index.alias("axis"), "rate_return")).alias(
                "moves"
            ),
            F.bool_or(F.col("rate_return") != 0).alias("has_moved"),
        )
        .filter((F.size("moves") >= min_returns) & F.col("has_moved"))
        .select(
            "id",
            F.col("moves.axis").alias("axes"),
            F.col("moves.rate_return").alias("values"),
        )
    )
    neighbours = nearest_by_cosine(vectors, len(dates), k)
    return neighbours.select(
        F.col("id").alias("symbol"), "rank", "neighbour", "similarity"
    )
