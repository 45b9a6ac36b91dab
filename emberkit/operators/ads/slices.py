"""Query allocation for markets too large for a single task.

Queries that no budget could cover are filtered out first, so the sequential work is bounded by the
budgets rather than the log size. Each market is then split into connected components of keywords
linked by shared bidders (the ``circle`` column). Components share no budgets, so they are allocated
in parallel, each in slices that fit in a task. The only state carried between slices is each
advertiser's cumulative spend.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when, xxhash64, zeroifnull

from emberkit.functions.numbers import int_divide
from emberkit.operators.ads.bids import (
    ADVERTISER_KEY,
    KEYWORD_KEY,
    deduct_spend,
    aggregate_spend,
)
from emberkit.operators.graph.components import components
from emberkit.operators.graph.edges import EDGE_KEY
from emberkit.operators.ordering import with_row_number, with_running_totals
from emberkit.operators.skew import lookup_join
from emberkit.runtime import (
    MaterializedTable,
    materialize,
    max_task_rows,
    new_scratch_path,
)

COMPONENT_KEY = ["market", "circle"]


def filter_sellable_queries(queries: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the queries a policy could sell, with their per-keyword ``rank`` and ``bidders``.

    Budgets only decrease, so once a query goes unsold, so do all later ones for that keyword.
    A keyword's sales are therefore a prefix of its queries, capped at the number its bidders could
    afford with their entire remaining budgets.
    """
    max_affordable = F.sum(floor(col("remaining") / col("bid")))
    supply = bids.groupBy(*KEYWORD_KEY).agg(
        max_affordable.alias("supply"), count("*").alias("bidders")
    )
    ranked = with_row_number(
        lookup_join(queries, supply, KEYWORD_KEY), ["query_no"], "rank", KEYWORD_KEY
    )
    return ranked.filter(col("rank") < col("supply")).drop("supply")


def find_keyword_components(bids: DataFrame) -> DataFrame:
    """Return each keyword's connected component as ``(market, keyword, circle)``.

    Vertex ids are hashes. A collision is safe because it can only merge components.
    """
    vertex = xxhash64("keyword").alias("vertex")
    component_df = components(
        bids.select("market", xxhash64("advertiser_id"), vertex).toDF(*EDGE_KEY)
    )
    labels = component_df.drop("size").toDF("market", "vertex", "circle")
    return (
        bids.select(*KEYWORD_KEY, vertex)
        .distinct()
        .join(labels, ["market", "vertex"])
        .drop("vertex")
    )


def partition_into_slices(
    orders: DataFrame, bids: DataFrame, key: list[str], rows_per_order: Column
) -> MaterializedTable:
    """Materialize ``orders`` partitioned by ``slice``.

    A slice is a range of consecutive orders within one ``key`` that fits in a task with its bids.
    """
    max_rows = max_task_rows(orders.sparkSession)
    # If the full bid book does not fit in a task, weight each order by the number of bids it needs.
    load = when(col("count") <= max_rows, rows_per_order).otherwise(col("bidders"))
    weighted = lookup_join(orders, bids.groupBy(*key).count(), key).withColumn(
        "load", load
    )
    cumulative = with_running_totals(weighted, ["query_no"], key, through="load")
    slice_id = int_divide(col("through") - col("load"), max_rows).alias("slice")
    sliced = cumulative.select(*orders.columns, slice_id)
    return MaterializedTable(sliced, ["slice"], last=zeroifnull(F.max("slice")))


def allocate_in_slices(
    orders: DataFrame,
    bids: DataFrame,
    allocate_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    rows_per_order: Column,
) -> DataFrame:
    """Apply ``allocate_fn(orders, bids, key)`` one slice at a time and return the combined sales.

    Each order has ``market``, ``keyword``, ``bidders`` and a ``query_no`` sort key. It produces at
    most ``rows_per_order`` sales rows, each with an ``advertiser_id`` and a ``price``.
    """
    spark = orders.sparkSession
    bids = materialize(
        bids.join(orders.select(*KEYWORD_KEY).distinct(), KEYWORD_KEY, "semi")
    )
    keyword_components = materialize(find_keyword_components(bids))
    slices = partition_into_slices(
        *(lookup_join(df, keyword_components, KEYWORD_KEY) for df in (orders, bids)),
        COMPONENT_KEY,
        rows_per_order,
    )

    sales_path = new_scratch_path(spark, "sales")
    spend = None
    for slice_id in range(slices.metrics["last"] + 1):
        slice_orders = slices.frame.filter(col("slice") == slice_id)
        slice_bids = bids.join(
            slice_orders.select(*KEYWORD_KEY, "circle").distinct(), KEYWORD_KEY
        )
        sales = allocate_fn(
            slice_orders,
            deduct_spend(slice_bids, spend.frame) if spend else slice_bids,
            COMPONENT_KEY,
        )
        sales.dropna(subset="advertiser_id").write.parquet(f"{sales_path}/{slice_id}")
        if slice_id < slices.metrics["last"]:
            charges = spark.read.schema(sales.schema).parquet(
                f"{sales_path}/{slice_id}"
            )
            charges = charges.select(*ADVERTISER_KEY, "price")
            prev_spend = spend
            spend = MaterializedTable(
                aggregate_spend(
                    charges.union(prev_spend.frame) if prev_spend else charges
                )
            )
            if prev_spend:
                prev_spend.discard()
    return spark.read.schema(sales.schema).parquet(f"{sales_path}/*")
