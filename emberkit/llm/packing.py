"""Pack tokenised documents into training sequences with minimal padding.

There are three steps: :func:`tokenize_into_pieces` tokenises the documents, :func:`pack_pieces`
assigns each piece a sequence and an offset, and :func:`assemble_sequences` concatenates the token
ids. Only the packing plan, whose size is bounded by the context window, is held on the driver.
Token ids are stored as binary, encoded as little-endian 32-bit integers.

Sequences are numbered by packing pattern, so shuffle them before training. To preserve a
curriculum order, use :func:`pack_pieces_in_order` instead.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    concat,
    count_if,
    desc,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import StructType

from emberkit.functions.arrays import concatenated_ranges
from emberkit.functions.numbers import int_divide
from emberkit.llm.documents import texts
from emberkit.llm.packing_plan import PackingPlan, assign_sequence_ids
from emberkit.llm.tokens import TOKEN_DTYPE, Encoder
from emberkit.llm.words import split_into_byte_strings, split_batches
from emberkit.operators.ordering import (
    collect_in_order,
    with_row_number,
    with_running_totals,
)
from emberkit.runtime import (
    MaterializedTable,
    broadcast_object,
    materialize,
    repartition_by_keys,
    using_setting,
)

_NUM_LENGTH_BUCKETS = 256
# Cap the Arrow batch size: both the executor and its Python worker hold each batch off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    window: int,
    eos_id: int,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split it into pieces of up to ``window`` tokens.

    Returns ``(doc_id, start, length, ids, doc_tokens)`` plus ``passthrough_cols``; other columns are
    ignored. A document is split only if it exceeds the window, into as many full windows as needed
    plus a remainder. Null or empty text yields the single token ``eos_id``. Duplicate rows and null
    ids are encoded like any other row. Empty input returns no rows.
    """
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_file))
    passthrough_schema = docs.select(*passthrough_cols).schema

    def tokenize_batches(batches):
        for batch in split_batches(batches):
            ids, token_counts = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), eos_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // window)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            start = (
                concatenated_ranges(np.zeros_like(piece_counts), piece_counts) * window
            )
            length = np.minimum(window, token_counts[doc_idx] - start)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "ids": split_into_byte_strings(ids, length * TOKEN_DTYPE.itemsize),
                    "doc_tokens": token_counts[doc_idx],
                    **{
                        name: batch[name].take(doc_idx)
                        for name in passthrough_schema.names
                    },
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return texts(docs, *passthrough_cols).mapInArrow(
        tokenize_batches, StructType([*StructType.fromDDL(schema), *passthrough_schema])
    )


def _build_packing_plan(histogram: np.ndarray, depth: int) -> PackingPlan:
    return PackingPlan(
        histogram, -(-(len(histogram) - 1) // _NUM_LENGTH_BUCKETS), depth
    )


def _validate_pieces(pieces: DataFrame, window: int) -> MaterializedTable:
    """Materialise ``(length, piece)`` and check that every length is between 1 and ``window``.

    ``piece`` is a struct of the input row without any existing ``sequence_id`` or ``offset``.
    """
    pieces_df = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    with using_setting(pieces.sparkSession, _BATCH_SETTING, _BATCH_BYTES):
        pieces_table = MaterializedTable(
            pieces_df, fitting=count_if(col("length").between(1, window))
        )
    if invalid_count := pieces_table.rows - pieces_table.metrics["fitting"]:
        raise ValueError(
            f"{invalid_count} pieces have no length between 1 and {window}"
        )
    return pieces_table


def _with_offsets(
    packed_df: DataFrame, order_col: str, *extra_cols: Column
) -> DataFrame:
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(order_col)
    )
    offset = (running_length - col("length")).alias("offset")
    return packed_df.select("piece.*", "sequence_id", offset, *extra_cols)


def pack_pieces(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``window``.

    ``depth`` is the maximum number of pieces per pattern in the least-squares fit.

    Pieces of equal length are ranked by their other columns in a distributed sort, so the result is
    deterministic and a very common length does not cause a skewed task. Existing ``sequence_id``
    and ``offset`` columns are overwritten.
    """
    pieces_table = _validate_pieces(pieces, window)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces_table.frame.groupBy("length").count().collect():
        histogram[length] = count
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_packing_plan(histogram, depth).slots
    )

    @arrow_udf("bigint")
    def lookup_sequence_ids(ranks: pa.Array) -> pa.Array:
        return pa.array(assign_sequence_ids(ranks.to_numpy(), slots.value))

    ranked_df = with_row_number(pieces_table.frame, [desc("length"), "piece"], "rank")
    pieces_table.discard()
    return _with_offsets(
        ranked_df.withColumn("sequence_id", lookup_sequence_ids("rank")), "rank"
    )


def pack_pieces_in_order(
    pieces: DataFrame,
    order_col: str,
    window: int,
    depth: int = 3,
    phase_tokens: int = 1 << 22,
    position: str | None = None,
) -> DataFrame:
    """Pack like :func:`pack_pieces`, but order the sequences by ``order_col``, which is dropped.

    The sorted pieces are split into phases of ``phase_tokens`` tokens, with no limit on the number
    of phases, and each phase is planned independently. Sequences within a phase are numbered by the
    mean position of their pieces, so no piece moves more than one phase from its sorted position.
    If ``position`` is given, a column of that name holds the number of tokens that precede each
    piece in the sort order.
    """

    def plan_phase(phase):
        phase = phase.sort_by([("length", "descending"), ("end", "ascending")])
        plan = _build_packing_plan(
            np.bincount(phase["length"], minlength=window + 1), depth
        )
        planned_ids = assign_sequence_ids(np.arange(len(phase)), plan.slots)
        mean_positions = np.bincount(planned_ids, phase["end"]) / np.bincount(
            planned_ids
        )
        ordered_ids = np.argsort(np.argsort(mean_positions, kind="stable"))[planned_ids]
        return phase.select(["phase", "end"]).append_column(
            "number", pa.array(ordered_ids)
        )

    pieces_table = _validate_pieces(pieces, window)
    ordered_df = materialize(
        with_running_totals(
            pieces_table.frame, [f"piece.{order_col}", "piece"], end="length"
        )
    )
    pieces_table.discard()
    phase = int_divide(col("end") - col("length"), phase_tokens).alias("phase")
    phase_groups = repartition_by_keys(
        ordered_df.select(phase, "end", "length"), "phase"
    ).groupBy("phase")
    plans_df = materialize(
        phase_groups.applyInArrow(plan_phase, "phase bigint, end bigint, number bigint")
    )
    phase_sizes_df = plans_df.groupBy("phase").agg((F.max("number") + 1).alias("size"))
    sequence_ids_df = plans_df.join(
        with_running_totals(phase_sizes_df, ["phase"], through="size"), "phase"
    ).select("end", (col("through") - col("size") + col("number")).alias("sequence_id"))
    extra_cols = [(col("end") - col("length")).alias(position)] if position else []
    return _with_offsets(
        ordered_df.join(sequence_ids_df, "end"), "end", *extra_cols
    ).drop(order_col)


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``(sequence_id, n_tokens, offsets, doc_ids, ids)``. Each sequence is padded to
    ``window`` tokens, unless ``n_tokens`` is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        collect_in_order("offset", struct("offset", "doc_id", "ids")).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    pieces = col("pieces")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * TOKEN_DTYPE.itemsize
    )
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        pieces["offset"].alias("offsets"),
        pieces["doc_id"].alias("doc_ids"),
        rpad(
            ids, padded_bytes.cast("int"), lit(TOKEN_DTYPE.type(pad_id).tobytes())
        ).alias("ids"),
    )
