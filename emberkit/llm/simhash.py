"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from emberkit.llm.documents import ROW_KEY, id_sort_fields, select_keyed_texts
from emberkit.llm.gray_index import find_spanning_edges
from emberkit.llm.words import Words, join_as_bytes, map_texts, segments
from emberkit.operators.graph.components import find_component_roots
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, materialize

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _bit_vote_margins(words: Words, shingle: int) -> np.ndarray:
    """Return, per text and bit position, the count of ones minus zeros across its shingle hashes."""
    is_short = (words.counts > 0) & (words.counts < shingle)
    first_word = np.append(
        words.window_starts(shingle), (np.cumsum(words.counts) - words.counts)[is_short]
    )
    text_idx = words.text_of[first_word]
    last_word = first_word + np.minimum(shingle, words.counts)[text_idx] - 1

    joined_words = join_as_bytes(words.flat, b" ")
    offsets = np.append(0, np.cumsum(pc.binary_length(words.flat).to_numpy() + 1))
    shingle_slices = map(
        slice, memoryview(offsets[first_word]), memoryview(offsets[last_word + 1] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(joined_words.__getitem__, shingle_slices),
        repeat(_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )

    n_texts = len(words.counts)
    set_bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=n_texts * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    return (
        2 * np.hstack(set_bit_counts)
        - np.bincount(text_idx, minlength=n_texts)[:, None]
    )


def _fingerprint_batch(texts: pa.Array, shingle: int) -> dict[str, np.ndarray]:
    text_segments = segments(pc.ascii_lower(texts), before=shingle - 1)
    majority_bits = (
        sum(_bit_vote_margins(words, shingle) for words, _ in text_segments) > 0
    )
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Compute each document's SimHash and return ``(doc_id, text_key, fingerprint)``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle
    is ``shingle`` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batch, shingle=shingle)
    return map_texts(select_keyed_texts(docs), fingerprint_fn, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, page_size: int = 2_048
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, text_key, fingerprint, component_id, kept)``.

    Fingerprints within Hamming distance ``distance`` are connected by an edge. Each connected
    component is identified by its smallest document id, and that document is marked ``kept``.
    Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no
    more to search than one document.

    Texts are not truncated; null, empty and blank texts all have fingerprint zero. Null ids sort
    last, so ``component_id`` is null only if the component has no other id. Duplicate rows get
    identical results, and different texts with the same id are evaluated independently. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle))
    first_doc = F.min(struct(*id_sort_fields())).alias("first")
    doc_count = count("*").alias("copies")
    stats = MaterializedTable(
        fingerprints.groupBy("fingerprint").agg(first_doc, doc_count),
        largest=F.max("copies"),
    )
    unique_fingerprints = stats.frame
    edges = find_spanning_edges(
        unique_fingerprints.select(col("fingerprint").alias("code")),
        distance,
        page_size,
    )
    roots = find_component_roots(edges.withColumn("network", lit("")))
    members = roots.select(col("vertex").alias("fingerprint"), "root")
    canonical_docs = (
        members.join(unique_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("head"))
    )
    labeled_members = lookup_join(members, canonical_docs, "root", at_most=stats.rows)
    components = unique_fingerprints.join(
        labeled_members, "fingerprint", "left"
    ).select("fingerprint", coalesce("head", "first").alias("head"))
    return lookup_join(
        fingerprints, components, "fingerprint", at_most=stats.metrics["largest"]
    ).select(
        *ROW_KEY,
        "fingerprint",
        col("head.doc_id").alias("component_id"),
        (col("head") == struct(*id_sort_fields())).alias("kept"),
    )
