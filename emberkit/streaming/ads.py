"""Ad allocation over a stream of search queries, with budgets stored as keyed state.

The grouping key is a *connected component*: keywords in one market linked by shared bidders. Its
state has two maps, keyword to bids and advertiser to remaining budget. A micro-batch reads only the
entries for its queried keywords and writes only those of the advertisers it charged, so its cost
scales with the batch size, not the bid book size. Map state requires the RocksDB state store.

Streaming DataFrames cannot be sorted, so each component sorts its own queries. Queries beyond the
task row limit spill to a third map as sorted runs, which are removed by the end of the batch.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from emberkit.operators.ads.allocation import SALES_SCHEMA
from emberkit.operators.ads.auction import BidBook
from emberkit.operators.ads.bids import (
    KEYWORD_KEY,
    MONEY_TYPE,
    from_ticks,
    convert_to_ticks,
    normalize_queries,
)
from emberkit.operators.ads.policies import Policy, policy_named
from emberkit.operators.ads.slices import COMPONENT_KEY, find_keyword_components
from emberkit.operators.skew import lookup_join
from emberkit.runtime import materialize, max_task_rows
from emberkit.streaming.jobs import StreamJob
from emberkit.streaming.sinks import AppendSink

# A keyword's bids are serialized into one binary value, with one record of this dtype per bid.
_BID_DTYPE = np.dtype([("advertiser_id", "<i8"), ("bid", "<i8"), ("budget", "<i8")])
_SALES_SCHEMA = "query_no bigint, market string, advertiser_id bigint, price bigint"
_MAX_BUFFERED_ROWS = 100_000
_PAGE_ROWS = 1_000


class _ExternalSorter:
    """External merge sort for ``(query_no, keyword_code)`` integer pairs.

    When the buffer is full at ``buffer_size`` rows, it is sorted and spilled to ``spill_state``.
    """

    def __init__(self, spill_state, buffer_size: int):
        self._pages = spill_state
        self._limit = buffer_size
        self._fresh: list[tuple[int, int]] = []
        self._runs: list[range] = []

    def extend(self, queries: Iterable[tuple[int, int]]) -> None:
        for query in queries:
            if len(self._fresh) == self._limit:
                self._set_aside()
            self._fresh.append(query)

    def _set_aside(self) -> None:
        run, self._fresh = np.array(sorted(self._fresh), np.int64), []
        pages = np.split(run, range(_PAGE_ROWS, len(run), _PAGE_ROWS))
        first_page_id = self._runs[-1].stop if self._runs else 0
        for page_id, page in enumerate(pages, first_page_id):
            self._pages.updateValue((page_id,), (page.tobytes(),))
        self._runs.append(range(first_page_id, first_page_id + len(pages)))

    def _take(self, run: range) -> Iterator[tuple[int, int]]:
        for page_id in run:
            page = np.frombuffer(self._pages.getValue((page_id,))[0], np.int64)
            self._pages.removeKey((page_id,))
            yield from zip(map(int, page[::2]), map(int, page[1::2]))

    def drain(self) -> Iterator[np.ndarray]:
        """Yield sorted chunks as two-row arrays: query numbers and keyword codes."""
        merged = heapq.merge(sorted(self._fresh), *map(self._take, self._runs))
        while chunk := list(islice(merged, min(self._limit, _MAX_BUFFERED_ROWS))):
            yield np.array(chunk, np.int64).T


class _AllocationProcessor(StatefulProcessor):
    """Allocates one component's queries in a micro-batch and tracks its budgets in ticks."""

    def __init__(self, policy: Policy, task_row_limit: int):
        self._policy = policy
        self._task_rows = task_row_limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        string_schema, binary_schema, long_schema = (
            StructType().add("value", dtype)
            for dtype in (StringType(), BinaryType(), LongType())
        )
        self._bids = handle.getMapState("bids", string_schema, binary_schema)
        self._remaining = handle.getMapState("remaining", long_schema, long_schema)
        self._backlog = handle.getMapState("backlog", long_schema, binary_schema)

    def _bids_on(self, keyword: str) -> np.ndarray:
        stored = self._bids.getValue((keyword,))
        return np.frombuffer(stored[0] if stored else b"", _BID_DTYPE)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Load a component's bids and budgets into state; a large bid book arrives in chunks."""
        records = (
            initialState[list(_BID_DTYPE.names)]
            .to_records(index=False)
            .astype(_BID_DTYPE)
        )
        for keyword, row_indices in initialState.groupby("keyword").indices.items():
            serialized_bids = (
                self._bids_on(keyword).tobytes() + records[row_indices].tobytes()
            )
            self._bids.updateValue((keyword,), (serialized_bids,))
        budgets = initialState[["advertiser_id", "remaining"]].drop_duplicates()
        for advertiser, remaining in budgets.to_numpy().tolist():
            self._remaining.updateValue((advertiser,), (remaining,))

    def _book(self, keywords: list[str]) -> BidBook:
        bids_per_keyword = [self._bids_on(keyword) for keyword in keywords]
        bids = np.concatenate(bids_per_keyword)
        advertisers, advertiser_idx = np.unique(
            bids["advertiser_id"], return_inverse=True
        )
        remaining = [
            self._remaining.getValue((advertiser,))[0]
            for advertiser in advertisers.tolist()
        ]
        keyword_idx = np.repeat(
            np.arange(len(keywords)), [len(group) for group in bids_per_keyword]
        )
        columns = {name: bids[name] for name in _BID_DTYPE.names}
        columns["keyword"] = pa.array(keywords).take(keyword_idx)
        return BidBook(
            pa.table(
                {**columns, "remaining": np.array(remaining, np.int64)[advertiser_idx]}
            )
        )

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator:
        keyword_to_code = {}
        sorter = _ExternalSorter(self._backlog, self._task_rows)
        for pdf in rows:
            codes = [
                keyword_to_code.setdefault(kw, len(keyword_to_code))
                for kw in pdf["keyword"]
            ]
            sorter.extend(zip(pdf["query_no"].tolist(), codes))
        book = self._book(list(keyword_to_code))
        keyword_ids = book.numbers(pa.array(list(keyword_to_code)))
        initial_remaining = book.remaining.copy()

        for query_numbers, codes in sorter.drain():
            winning_bids = book.winning_bids(keyword_ids[codes], self._policy)
            sales = winning_bids.to_pandas(
                types_mapper={pa.int64(): pd.Int64Dtype()}.get
            )
            yield sales.assign(query_no=query_numbers, market=key[0])

        budgets = np.column_stack(
            [np.unique(book.bids["advertiser_id"]), book.remaining]
        )
        for advertiser, remaining in budgets[
            book.remaining != initial_remaining
        ].tolist():
            self._remaining.updateValue((advertiser,), (remaining,))

    def close(self) -> None:
        pass


class AdServer(StreamJob):
    """Allocates queries that arrive in order, with the same result as a batch run on the full log.

    The active ``bids`` are loaded as initial state in the first micro-batch; pass the same bids
    when resuming. A retried batch starts from the previous batch's state, so no advertiser is
    charged twice. A task buffers up to ``max_task_rows`` queries, plus one page per spilled run
    of that length.
    """

    def __init__(self, bids: DataFrame, policy: str, folder: str):
        super().__init__(bids.sparkSession, folder)
        self._accounts = _AllocationProcessor(
            policy_named(policy), max_task_rows(self.spark)
        )
        self._circles = materialize(find_keyword_components(bids))
        self._opening = lookup_join(convert_to_ticks(bids), self._circles, KEYWORD_KEY)
        self._sales = AppendSink(self.spark, f"{folder}/allocations", SALES_SCHEMA)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        queries = normalize_queries(stream)
        grouped_queries = queries.join(self._circles, KEYWORD_KEY).groupBy(
            *COMPONENT_KEY
        )
        allocations = grouped_queries.transformWithStateInPandas(
            self._accounts,
            _SALES_SCHEMA,
            "append",
            "none",
            self._opening.groupBy(*COMPONENT_KEY),
        )
        unmatched_df = queries.join(self._circles, KEYWORD_KEY, "anti")
        sales = allocations.union(
            unmatched_df.select("query_no", "market", lit(None), lit(0))
        )
        output_df = sales.withColumn("price", from_ticks("price").cast(MONEY_TYPE))
        return [self._each_batch(output_df, self._sales.append, "append")]

    def result(self) -> DataFrame:
        return self._sales.read().drop("batch_id")
