"""Computes TF-IDF vectors for one Arrow batch of texts inside a task.

Spark map lookups are linear scans, so built-in functions cannot efficiently apply a vocabulary to a list of terms
in place. These helpers vectorize the lookup over a whole batch, without a Python loop over rows.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class TermIndex:
    """A vocabulary's ``columns``, with a hash index on its terms that is built only once."""

    def __init__(self, columns: pa.RecordBatch):
        self.columns = columns
        self._terms = pd.Index(
            columns["term"].to_numpy(zero_copy_only=False), dtype=object
        )

    def slots(self, terms: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each term, or -1 for out-of-vocabulary terms."""
        encoded = terms.dictionary_encode()
        distinct_terms = pd.Index(
            encoded.dictionary.to_numpy(zero_copy_only=False), dtype=object
        )
        return self._terms.get_indexer(distinct_terms)[encoded.indices.to_numpy()]


class SparseEntries(NamedTuple):
    """The non-zero entries of L2-normalized vectors, sorted by ``text`` index and vocabulary index (``slot``)."""

    text: np.ndarray
    slot: np.ndarray
    uses: np.ndarray
    value: np.ndarray


def compute_tfidf_vectors(term_lists: pa.Array, vocabulary: TermIndex) -> SparseEntries:
    """Compute an L2-normalized TF-IDF vector for each list of terms, ignoring out-of-vocabulary terms."""
    vocab_indices = vocabulary.slots(term_lists.flatten())
    vocab_size = max(1, len(vocabulary.columns))
    flat_indices, term_counts = np.unique(
        (get_parent_indices(term_lists) * vocab_size + vocab_indices)[
            vocab_indices >= 0
        ],
        return_counts=True,
    )
    text_indices, term_indices = np.divmod(flat_indices, vocab_size)
    tfidf = term_counts * vocabulary.columns["idf"].to_numpy()[term_indices]
    norms = np.sqrt(np.bincount(text_indices, tfidf**2))
    return SparseEntries(
        text_indices,
        term_indices,
        term_counts.astype(np.int32),
        tfidf / norms[text_indices],
    )


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def group_by_parent(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group structs built from ``fields`` into ``num_lists`` lists. ``parent_indices`` must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
