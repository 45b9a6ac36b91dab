"""Revenue and competitive ratio of the allocation policies.

Each trial orders a market's queries by a hash of the seed, trial and query number. A task sorts a
market's query log by that hash for as many trials as fit in memory, then simulates them as one
vectorized batch. A small market therefore needs one task per policy, and a large one needs a few.
If a log is too large even for that, each trial is treated as a separate market and allocated in
slices.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    split,
    when,
    zeroifnull,
)

from emberkit.functions.arrays import hash_longs
from emberkit.functions.numbers import long_hash
from emberkit.operators.ads.allocation import allocate_per_policy
from emberkit.operators.ads.auction import BidBook, simulate_revenue
from emberkit.operators.ads.bids import from_ticks, convert_to_ticks, normalize_queries
from emberkit.operators.ads.policies import POLICIES
from emberkit.runtime import MaterializedTable, max_task_rows, repartition_by_keys

# This many trials of a query or bid use as much memory as one narrow row.
_TRIALS_PER_ROW = 10
# Large markets get dedicated tasks, where each query uses four bytes per trial.
_ORDERED_PER_ROW = 64
# Below this many trials, vectorizing is slower than running them one at a time.
_MIN_VECTORIZED_TRIALS = 8


def _run_vectorized_trials(
    queries: DataFrame,
    bids: DataFrame,
    policies: Sequence[str],
    trials: int,
    seed: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Simulate trials in vectorized batches, returning ``(market, policy, trial, revenue)``.

    Both inputs need a ``shares`` column with the number of trial batches for their market.
    Pass ``num_partitions`` when each batch is large enough to occupy a whole task.
    """

    def simulate_batch(key, query_log, market_bids):
        num_batches, job = (part.as_py() for part in key[1:])
        batch_idx = job % num_batches
        policy = policies[job // num_batches]
        book = BidBook(market_bids)
        trial_ids = np.arange(batch_idx, trials, num_batches)
        keywords = book.numbers(query_log["keyword"])
        query_nos = query_log["query_no"].to_numpy()[keywords >= 0]
        keywords = keywords[keywords >= 0]
        orderings = np.empty((len(keywords), len(trial_ids)), np.int32)
        for column, trial in enumerate(trial_ids):
            orderings[:, column] = keywords[
                hash_longs(seed, trial, query_nos).argsort()
            ]
        revenue = simulate_revenue(book, orderings, POLICIES[policy])
        labels = {
            "market": pa.repeat(key[0], len(trial_ids)),
            "policy": pa.repeat(policy, len(trial_ids)),
        }
        return pa.table({**labels, "trial": trial_ids, "revenue": revenue})

    def group_by_job(df: DataFrame) -> GroupedData:
        key = ["market", "shares", "job"]
        num_jobs = col("shares") * len(policies)
        # Re-alias the columns so ``shares`` is not ambiguous between the two cogroup sides.
        df = df.toDF(*df.columns)
        replicated = df.withColumn("job", explode(sequence(lit(0), num_jobs - 1)))
        return (
            replicated.repartition(num_partitions, *key)
            if num_partitions
            else repartition_by_keys(replicated, *key)
        ).groupBy(*key)

    schema = "market string, policy string, trial bigint, revenue bigint"
    results = (
        group_by_job(queries)
        .cogroup(group_by_job(bids))
        .applyInArrow(simulate_batch, schema)
    )
    return results.withColumn("revenue", from_ticks("revenue"))


def _trials_as_markets(
    queries: DataFrame, bids: DataFrame, policies: Sequence[str], trials: int, seed: int
) -> DataFrame:
    def replicate_per_trial(df: DataFrame) -> DataFrame:
        replicated = df.withColumn("trial", explode(sequence(lit(0), lit(trials - 1))))
        return replicated.withColumn("market", concat_ws(":", "trial", "market"))

    trial_queries = replicate_per_trial(queries).withColumn(
        "query_no", long_hash(seed, "trial", "query_no")
    )
    sales = allocate_per_policy(
        trial_queries, replicate_per_trial(bids).drop("trial"), policies
    )
    trial, market = (split("market", ":", 2)[i] for i in (0, 1))
    by_trial = sales.groupBy(
        market.alias("market"), "policy", trial.cast("bigint").alias("trial")
    )
    return by_trial.agg(F.sum("price").alias("revenue"))


def simulate_shuffled_revenue(
    queries: DataFrame, bids: DataFrame, policies: Sequence[str], trials: int, seed: int
) -> DataFrame:
    """Return ``(market, policy, trial, revenue)`` for random orderings of each market's full log.

    Markets without queries may have no rows.
    """
    max_rows = max_task_rows(queries.sparkSession)
    inputs = (normalize_queries(queries), convert_to_ticks(bids))
    small_market_limit = max(
        1, max_rows * _TRIALS_PER_ROW // max(trials, _TRIALS_PER_ROW)
    )
    query_flags = queries.select("market", lit(True).alias("is_query"))
    by_market = query_flags.union(bids.select("market", lit(False))).groupBy("market")
    rows_per_trial = count_if("is_query") / _ORDERED_PER_ROW
    rows_per_trial += count_if(~col("is_query")) / _TRIALS_PER_ROW
    sizes = by_market.agg(
        count("*").alias("rows"), floor(max_rows / rows_per_trial).alias("in_step")
    )
    num_batches = when(
        col("in_step") >= _MIN_VECTORIZED_TRIALS, ceil(trials / col("in_step"))
    )
    large_markets = MaterializedTable(
        sizes.filter(col("rows") > small_market_limit).select(
            "market", num_batches.cast("int").alias("shares")
        ),
        shares=F.sum("shares"),
        oversize=count_if(isnull("shares")),
    )
    small_inputs = (
        df.join(large_markets.frame, "market", "anti") if large_markets.rows else df
        for df in inputs
    )
    single_batch_inputs = (df.withColumn("shares", lit(1)) for df in small_inputs)
    results = _run_vectorized_trials(*single_batch_inputs, policies, trials, seed)
    if large_markets.metrics["shares"]:
        batched_inputs = (
            df.join(large_markets.frame.dropna(), "market") for df in inputs
        )
        # Over-partition so that two long-running batches rarely hash to the same partition.
        num_partitions = 4 * len(policies) * large_markets.metrics["shares"]
        results = _run_vectorized_trials(
            *batched_inputs, policies, trials, seed, num_partitions
        ).unionByName(results)
    if large_markets.metrics["oversize"]:
        oversize_markets = large_markets.frame.filter(isnull("shares"))
        oversize_inputs = (
            df.join(oversize_markets, "market", "semi") for df in (queries, bids)
        )
        results = results.unionByName(
            _trials_as_markets(*oversize_inputs, policies, trials, seed)
        )
    return results


def build_revenue_report(
    queries: DataFrame,
    bids: DataFrame,
    markets: DataFrame,
    policies: Sequence[str] = tuple(POLICIES),
    trials: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Report revenue in log order and mean revenue over random orderings, by market and policy.

    ``competitive_ratio`` is that mean divided by the ``total_budget`` in ``markets``, an upper
    bound on any policy's revenue.
    """
    key = ["market", "policy"]
    log_revenue = (
        allocate_per_policy(queries, bids, policies)
        .groupBy(*key)
        .agg(F.sum("price").alias("sales"))
    )
    shuffled_revenue = simulate_shuffled_revenue(
        queries, bids, policies, trials, seed
    ).groupBy(*key)
    shuffled_revenue = shuffled_revenue.agg(
        (F.sum("revenue").cast("double") / trials).alias("mean")
    )
    markets = markets.withColumn("policy", explode(lit(list(policies))))
    mean_revenue = zeroifnull("mean")
    total_budget = col("total_budget")
    return (
        markets.join(log_revenue, key, "left")
        .join(shuffled_revenue, key, "left")
        .select(
            *key,
            zeroifnull("sales").cast("decimal(28,4)").alias("revenue"),
            total_budget,
            mean_revenue.alias("mean_revenue"),
            when(total_budget > 0, F.round(mean_revenue / total_budget, 2)).alias(
                "competitive_ratio"
            ),
        )
    )
