"""Vectorized NumPy kernels that run on bounded batches of rows inside Spark tasks."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COUNTS_SCHEMA = pa.schema(
    {"item_a": pa.int64(), "item_b": pa.int64(), "count": pa.int64()}
)

_PAIRS_PER_CHUNK = 2_000_000
_PAIRS_PER_MERGE = 500_000
_ITEMS_PER_CHUNK = 1024


def _flatten_and_encode(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten and dictionary-encode lists. Return the distinct items, each element's code and each list's length."""
    items, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    return items, codes, lists.value_lengths().to_numpy().astype(np.int64)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def count_cooccurrences(
    baskets: pa.ListArray, anchor_counts: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count co-occurring item pairs and yield those that occur at least `min_count` times.

    The first `anchor_counts[i]` items of basket i are its anchors; each is paired with every later item in the basket.
    All baskets must list their items in the same order. This is a sparse matrix product computed in chunks of rows,
    so memory scales with the batch size rather than with the square of the largest basket size.
    """
    items, codes, lengths = _flatten_and_encode(baskets)
    ends = np.cumsum(lengths)
    anchor_idx = _concat_ranges(ends - lengths, anchor_counts)
    suffix_lengths = np.repeat(ends, anchor_counts) - anchor_idx - 1
    pairs_per_item = np.bincount(codes[anchor_idx], suffix_lengths, len(items))
    chunk_ids = ((np.cumsum(pairs_per_item) - pairs_per_item) // _PAIRS_PER_CHUNK)[
        codes[anchor_idx]
    ]
    for chunk_id in np.unique(chunk_ids):
        chunk_anchors = anchor_idx[chunk_ids == chunk_id]
        chunk_lengths = suffix_lengths[chunk_ids == chunk_id]
        pair_keys = (
            np.repeat(codes[chunk_anchors], chunk_lengths) * len(items)
            + codes[_concat_ranges(chunk_anchors + 1, chunk_lengths)]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        is_frequent = counts >= min_count
        left, right = (
            items[code] for code in np.divmod(pair_keys[is_frequent], len(items))
        )
        yield pa.record_batch(
            [np.minimum(left, right), np.maximum(left, right), counts[is_frequent]],
            PAIR_COUNTS_SCHEMA,
        )


def count_cooccurrences_batched(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs like `count_cooccurrences` across `(tail, anchors)` batches, keeping one count per distinct pair."""
    items = pa.array([], pa.int64())
    pair_keys = counts = np.zeros(0, np.int64)
    pending_keys = [pair_keys]
    for batch in batches:
        # Dictionary codes are assigned in order of first appearance, so they are stable across batches.
        encoded = pa.concat_arrays([items, batch["tail"].flatten()]).dictionary_encode()
        codes, items = (
            encoded.indices[len(items) :].to_numpy().astype(np.int64),
            encoded.dictionary,
        )
        lengths = batch["tail"].value_lengths().to_numpy()
        anchor_counts = batch["anchors"].to_numpy()
        ends = np.cumsum(lengths)
        anchor_idx = _concat_ranges(ends - lengths, anchor_counts)
        suffix_lengths = np.repeat(ends, anchor_counts) - anchor_idx - 1
        split_idx = (
            np.flatnonzero(np.diff(np.cumsum(suffix_lengths) // _PAIRS_PER_MERGE)) + 1
        )
        for chunk_anchors, chunk_lengths in zip(
            np.split(anchor_idx, split_idx), np.split(suffix_lengths, split_idx)
        ):
            pending_keys.append(
                np.repeat(codes[chunk_anchors] << 32, chunk_lengths)
                | codes[_concat_ranges(chunk_anchors + 1, chunk_lengths)]
            )
            if sum(map(len, pending_keys)) >= _PAIRS_PER_MERGE:
                pair_keys, counts = _merge_counts(
                    pair_keys, counts, np.concatenate(pending_keys)
                )
                pending_keys = pending_keys[:1]
    pair_keys, counts = _merge_counts(pair_keys, counts, np.concatenate(pending_keys))
    for start in range(0, len(pair_keys), _PAIRS_PER_MERGE):
        frequent_idx = start + np.flatnonzero(
            counts[start : start + _PAIRS_PER_MERGE] >= min_count
        )
        left, right = (
            items.to_numpy()[code]
            for code in np.divmod(pair_keys[frequent_idx], 1 << 32)
        )
        yield pa.record_batch(
            [np.minimum(left, right), np.maximum(left, right), counts[frequent_idx]],
            PAIR_COUNTS_SCHEMA,
        )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, batch_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the occurrences in `batch_keys` into the sorted, distinct `keys` and their `counts`, and return both."""
    batch_keys, batch_counts = np.unique(batch_keys, return_counts=True)
    positions = np.searchsorted(keys, batch_keys)
    is_new = np.append(keys, -1)[positions] != batch_keys
    counts[positions[~is_new]] += batch_counts[~is_new]
    return np.insert(keys, positions[is_new], batch_keys[is_new]), np.insert(
        counts, positions[is_new], batch_counts[is_new]
    )


def component_leaders(
    edge_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within each batch of `(a, b, rank_a, rank_b)` edges.

    Each `node` is mapped to its `leader`, the lowest-ranked node in its component.
    """
    for edges in edge_batches:
        ids = np.concatenate(edges.columns[:2])
        ranks = np.concatenate(edges.columns[2:])
        _, first_idx, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = ids[first_idx]
        parent = np.arange(len(first_idx))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is invertible and mixes bits well."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def minhash_buckets(
    sets: pa.ListArray, num_bands: int, hashes_per_band: int
) -> pa.ListArray:
    """Compute one LSH bucket per band for each non-empty set by hashing the band index and its MinHash values."""
    items, codes, lengths = _flatten_and_encode(sets)
    starts = np.cumsum(lengths) - lengths
    seeds = _splitmix64(
        np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64)
    ).reshape(num_bands, -1)
    buckets = np.tile(seeds[:, 0], (len(sets), 1))
    for band in range(num_bands):
        for seed in seeds[band]:
            hashes = _splitmix64(items.view(np.uint64) ^ seed)
            buckets[:, band] = _splitmix64(
                buckets[:, band] ^ np.minimum.reduceat(hashes[codes], starts)
            )
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1) * num_bands, buckets.view(np.int64).ravel()
    )


def compute_parity_bitmaps(sets: pa.ListArray, num_words: int) -> pa.ListArray:
    """Build a bitmap of `num_words` 64-bit words per set, where each item toggles one bit selected by its hash."""
    bit_idx = (
        _splitmix64(sets.flatten().to_numpy().view(np.uint64)) % (64 * num_words)
    ).astype(np.int64)
    word_offsets = np.repeat(
        np.arange(len(sets)) * num_words, sets.value_lengths().to_numpy()
    )
    bitmaps = np.zeros(len(sets) * num_words, np.int64)
    np.bitwise_xor.at(bitmaps, word_offsets + bit_idx // 64, 1 << bit_idx % 64)
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1) * num_words, bitmaps)


def find_top_k_neighbours(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` most similar candidates for each `(id, items, weights)` query row, breaking ties by lowest id.

    The score is the weighted cosine similarity times n / (n + 1), where n is the number of shared items. A candidate
    is excluded if its id is the query's id or one of the query's items.
    """
    combined = pa.concat_tables([queries, candidates.sort_by("id")])
    num_queries = len(queries)
    items, codes, lengths = _flatten_and_encode(combined["items"].combine_chunks())
    ids = combined["id"].to_numpy()
    row_idx = np.repeat(np.arange(len(combined)), lengths)
    weights = combined["weights"].combine_chunks().flatten().to_numpy()
    weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]

    cosines, shared_counts = np.zeros((2, num_queries, len(candidates)))
    for start in range(0, len(items), _ITEMS_PER_CHUNK):
        in_chunk = (codes >= start) & (codes < start + _ITEMS_PER_CHUNK)
        dense_chunk = np.zeros(
            (len(combined), min(_ITEMS_PER_CHUNK, len(items) - start))
        )
        dense_chunk[row_idx[in_chunk], codes[in_chunk] - start] = weights[in_chunk]
        cosines += dense_chunk[:num_queries] @ dense_chunk[num_queries:].T
        shared_counts += (
            np.sign(dense_chunk[:num_queries]) @ np.sign(dense_chunk[num_queries:]).T
        )

    similarity = np.round(cosines * shared_counts / (shared_counts + 1), 9)
    for row, query_items in enumerate(queries["items"].to_pylist()):
        similarity[row, np.isin(ids[num_queries:], [ids[row], *query_items])] = 0
    top_k_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    query_idx, ranks = np.nonzero(np.take_along_axis(similarity, top_k_idx, axis=1))
    pair_idx = query_idx, top_k_idx[query_idx, ranks]
    columns = [
        ids[query_idx],
        ids[num_queries + pair_idx[1]],
        shared_counts[pair_idx].astype(np.int64),
        similarity[pair_idx],
    ]
    return pa.table(
        columns,
        names=["product_id", "substitute_id", "shared_companions", "similarity"],
    )
