"""Parallel greedy allocation of a skewed market that exactly matches the sequential result.

Under the greedy policy a keyword's winner changes only when a budget runs out, so part of the query
log can be allocated speculatively, without knowing its exact opening budgets. The log is
partitioned into slices, and each *epoch* runs two distributed steps:

* Allocate many slices in parallel, each against its own assumed opening budgets.
* Compute each advertiser's cumulative spend across slices to refine the opening budgets, and flag
  the slices where the difference could have changed a winner.

All slices before the first flagged one are final. Only flagged slices are recomputed, after which
the first of them is guaranteed to be correct. There are therefore never more epochs than slices,
and usually far fewer, since independent budgets are corrected in the same epoch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when, zeroifnull

from emberkit.operators.ads.bids import ADVERTISER_KEY, KEYWORD_KEY, MONEY_TYPE
from emberkit.operators.ads.slices import partition_into_slices
from emberkit.runtime import (
    MaterializedTable,
    materialize,
    new_scratch_path,
    create_local_df,
)

_SLICE_KEY = ["market", "slice"]
_ACCOUNT_KEY = [*_SLICE_KEY, "advertiser_id"]
_LEDGER_SCHEMA = f"market string, slice bigint, advertiser_id bigint, assumed {MONEY_TYPE}, spent decimal(28,4)"


def _is_allocation_valid() -> Column:
    """Check that an account wins the same queries with its ``opening`` and ``assumed`` budgets.

    The opening budget must cover the spend. If it is higher than assumed, it must not make any bid
    affordable that was skipped for insufficient budget.
    """
    opening, assumed, spent = map(col, ("opening", "assumed", "spent"))
    no_extra_wins = (assumed - spent >= col("dearest")) | (opening < col("cheapest"))
    return coalesce(
        (opening >= spent) & ((opening <= assumed) | no_extra_wins), lit(False)
    )


def _validate_ledger(
    offers: DataFrame, ledger: DataFrame, start_slice: int
) -> MaterializedTable:
    """Derive ``opening`` budgets from the ``ledger`` and flag rows to recompute as ``doubtful``.

    Finalized slices, those before ``start_slice``, are rolled up into one row per advertiser.
    """
    rolled_up = ledger.withColumn("slice", greatest("slice", lit(start_slice - 1)))
    entries = offers.select(*_ACCOUNT_KEY, "bid", "remaining")
    accounts = entries.unionByName(rolled_up, allowMissingColumns=True).groupBy(
        *_ACCOUNT_KEY
    )
    accounts = accounts.agg(
        F.max("remaining").alias("funds"),
        F.min("bid").alias("cheapest"),
        F.max("bid").alias("dearest"),
        F.max("assumed").alias("assumed"),
        zeroifnull(F.sum("spent")).cast("decimal(28,4)").alias("spent"),
    )
    prior_slices = Window.partitionBy(*ADVERTISER_KEY).orderBy("slice")
    prior_slices = prior_slices.rowsBetween(Window.unboundedPreceding, -1)
    remaining = col("funds") - zeroifnull(F.sum("spent").over(prior_slices))
    balances = accounts.withColumn(
        "opening", greatest(remaining, lit(0)).cast(MONEY_TYPE)
    )
    validated = balances.withColumn(
        "doubtful", (col("slice") >= start_slice) & ~_is_allocation_valid()
    )
    return MaterializedTable(
        validated, first=F.min(when(col("doubtful"), col("slice")))
    )


def allocate_in_epochs(
    queries: DataFrame,
    bids: DataFrame,
    allocate_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    horizon: int | None = None,
) -> DataFrame:
    """Return the rows of the greedy ``allocate_fn(queries, bids, key)`` with their final ``epoch``.

    ``queries`` is the output of ``filter_sellable_queries``. Each epoch processes up to ``horizon``
    slices per market. The default is one per core, so speculative work takes no longer than waiting
    for the preceding slice would. The horizon never affects the sales.
    """
    spark = queries.sparkSession
    horizon = horizon or spark.sparkContext.defaultParallelism
    bids = materialize(
        bids.join(queries.select(*KEYWORD_KEY).distinct(), KEYWORD_KEY, "semi")
    )
    query_log = partition_into_slices(queries, bids, ["market"], lit(1))
    schema = allocate_fn(
        query_log.frame, bids.withColumn("slice", lit(0).cast("bigint")), _SLICE_KEY
    ).schema
    scratch_dir = new_scratch_path(spark, "sales")
    epoch_paths = []
    ledger = create_local_df(spark, [], _LEDGER_SCHEMA)
    start_slice = 0
    prev_validation = None

    while query_log.rows and start_slice <= query_log.metrics["last"]:
        epoch_queries = query_log.frame.filter(
            col("slice").between(start_slice, start_slice + horizon - 1)
        )
        offers = bids.join(
            epoch_queries.select(*_SLICE_KEY, "keyword").distinct(), KEYWORD_KEY
        )
        validation = _validate_ledger(offers, ledger, start_slice)
        if prev_validation:
            prev_validation.discard()
        prev_validation = validation
        ledger = validation.frame.select(*_ACCOUNT_KEY, "assumed", "spent")
        if validation.metrics["first"] is None:
            start_slice += horizon
            continue

        flagged_slices = (
            validation.frame.filter("doubtful").select(*_SLICE_KEY).distinct()
        )
        accounts = validation.frame.join(flagged_slices, _SLICE_KEY, "semi").select(
            *_ACCOUNT_KEY, "opening"
        )
        eligible_bids = offers.join(accounts, _ACCOUNT_KEY).withColumn(
            "remaining", col("opening")
        )
        eligible_bids = eligible_bids.filter(col("bid") <= col("remaining")).drop(
            "opening"
        )
        sales = allocate_fn(
            epoch_queries.join(flagged_slices, _SLICE_KEY, "semi"),
            eligible_bids,
            _SLICE_KEY,
        )
        epoch_paths.append(f"{scratch_dir}/{len(epoch_paths)}")
        sales.withColumn("epoch", lit(len(epoch_paths))).write.parquet(epoch_paths[-1])

        wins = (
            spark.read.schema(schema)
            .parquet(epoch_paths[-1])
            .dropna(subset="advertiser_id")
        )
        ledger = (
            ledger.join(flagged_slices, _SLICE_KEY, "anti")
            .union(accounts.withColumn("spent", lit(None)))
            .union(wins.select(*_ACCOUNT_KEY, lit(None), "price"))
        )
        start_slice = validation.metrics["first"] + 1

    all_sales = spark.read.schema(schema.add("epoch", "integer")).parquet(*epoch_paths)
    latest_epochs = all_sales.groupBy(*_SLICE_KEY).agg(F.max("epoch").alias("epoch"))
    return all_sales.join(latest_epochs, [*_SLICE_KEY, "epoch"], "semi")
