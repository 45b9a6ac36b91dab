import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberkit.llm import queries
from emberkit.llm.documents import file_order_key
from emberkit.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces_in_order,
    pack_pieces,
)
from emberkit.llm.packing_plan import (
    PackingPlan,
    integer_partitions,
    solve_pattern_counts,
    assign_sequence_ids,
)
from emberkit.llm.tokens import Encoder
from tests.llm.corpus import counted, frame, make_edge_case_rows
from tests.support import group_by_key


def vocabulary(name: str = queries.TOKENIZER_NAME) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(vocabulary())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_length):
            yield doc_id, start, len(ids), ids[start : start + max_length].tobytes()


def get_sequence_lengths(packed_rows) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    totals = []
    for pieces in group_by_key(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    ).values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        totals.append(sum(lengths))
    return totals


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    texts = [row[1] or "" for row in make_edge_case_rows()]
    texts += ["e ́ ΟΔΟΣ İ it 's\x1c\x85x", "<|endoftext|> a<|endoftext|>b", "   "]
    texts += [" ".join(f"{c} A{c}b{c}. {c}," for c in map(chr, range(0x250)))]
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encoder = Encoder(vocabulary(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.goes_by_words == name.startswith("word")
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_packed_sequences_preserve_all_token_ids(spark, many_partitions):
    packed_df = pack_pieces(
        tokenize_into_pieces(frame(spark, make_edge_case_rows()), vocabulary(), 300, 2),
        300,
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 300, pad_id=7).collect()
    }
    pieces = packed_df.collect()
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in pieces
    ]
    assert counted(actual) == counted(expected_pieces(make_edge_case_rows(), 300))
    assert max(get_sequence_lengths(pieces)) <= 300
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("text, ending", [("a b c", [2]), ("a b c d", [2, 7, 7, 7])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ending):
    packed_df = pack_pieces(
        tokenize_into_pieces(frame(spark, [(1, text, None)]), vocabulary(), 8, 2), 8
    )
    ids = np.frombuffer(assemble_sequences(packed_df, 8, pad_id=7).first().ids, "<u4")
    assert ids[len(text.split()) :].tolist() == ending


def test_packing_preserves_file_order_across_many_phases(
    spark, tmp_path, many_partitions
):
    lengths = [1 + i * 37 % 60 for i in range(2_000)]
    # Write part files whose numbers cross from five to six digits.
    for start in range(0, 2_000, 500):
        columns = {
            "doc_id": range(-start, -start - 500, -1),
            "length": lengths[start : start + 500],
        }
        pq.write_table(
            pa.table(columns), tmp_path / f"part-{99_998 + start // 500}-c000.parquet"
        )
    pieces = spark.read.parquet(str(tmp_path)).withColumn("order", file_order_key())
    packed_rows = pack_pieces_in_order(
        pieces, "order", 64, phase_tokens=1_500
    ).collect()

    starts = [0, *accumulate(lengths)]
    phases = sorted(
        {(row.sequence_id, starts[-row.doc_id] // 1_500) for row in packed_rows}
    )
    assert (
        phases == list(enumerate(sorted(phase for _, phase in phases)))
        and phases[-1][1] == 40
    )
    assert len(packed_rows) == 2_000 and max(get_sequence_lengths(packed_rows)) <= 64
    assert sum(lengths) >= 0.95 * 64 * len(phases)


def test_packing_handles_empty_input(spark):
    assert queries.pack_documents(frame(spark, [])).collect() == []


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(spark.range(1, 10).toDF("length"), 8)


def test_least_squares_counts_are_optimal():
    patterns = np.array(list(integer_partitions(24, 3, 24)))
    assert len(patterns) == len(np.unique(patterns, axis=0)) == round(27**2 / 12)
    target_counts = np.append(0, np.random.default_rng(0).integers(0, 5_000, 24))
    matrix = np.stack(
        [np.bincount(pattern, minlength=25) for pattern in patterns], axis=1
    )[1:]
    counts = solve_pattern_counts(patterns, target_counts)
    negative_gradient = matrix.T @ (target_counts[1:] - matrix @ counts)
    assert counts.min() >= 0 and negative_gradient.max() <= 0.1
    assert np.allclose(negative_gradient[counts > 0], 0, atol=1e-6)


@pytest.mark.parametrize("middle, count", [(600, 300_000), (600, 2_000), (20, 100_000)])
def test_packing_plan_has_low_padding_overhead(middle, count):
    samples = np.random.default_rng(1).lognormal(np.log(middle), 1, count).astype(int)
    lengths = np.sort(samples % 4_096 + 1)[::-1]
    plan = PackingPlan(np.bincount(lengths, minlength=4_097), 16, 3)
    sequence_lengths = np.bincount(
        assign_sequence_ids(np.arange(count), plan.slots), lengths
    )
    assert (
        len(sequence_lengths) == plan.sequences
        and 0 < sequence_lengths.min()
        and sequence_lengths.max() <= 4_096
    )
    assert sequence_lengths.mean() > 0.99 * 4_096


def test_plan_for_billions_of_pieces_mostly_uses_fitted_patterns():
    histogram = np.append(0, np.random.default_rng(2).integers(10**7, 2 * 10**7, 4_096))
    plan = PackingPlan(histogram, 16, 3)
    assert plan.fitted_sequences > 0.9 * plan.sequences
    assert histogram @ np.arange(4_097) > 0.99 * 4_096 * plan.sequences


def test_query_packs_all_documents_with_high_utilization(sample_tables):
    packed_rows = sample_tables.run(queries.sequence_packing)
    pieces = expected_pieces(sample_tables.sql("FROM documents"), 4_096)
    expected = [
        (i, start, len(ids) // 4, zlib.crc32(ids), n) for i, start, n, ids in pieces
    ]
    assert counted(row[:5] for row in packed_rows) == counted(expected)
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert max(sequence_lengths) <= 4_096 and np.mean(sequence_lengths) > 0.98 * 4_096
