"""Detect near duplicates of labelled texts by the exact cosine similarity of their full-text shingle sets.

Only one representative per duplicate group is indexed, so a large group costs no more than a single text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    segment_ids,
    ragged_range,
)
from clickloom.llm.shingles import shingle_hashes
from clickloom.llm.tasks import Columns, map_texts
from clickloom.llm.word_blocks import WordBlock
from clickloom.sources.scratch import ScratchSpace

SHINGLE_WORDS = 5

# Minimum cosine similarity for near duplicates. For texts of equal length, this means sharing half of their shingles.
DUPLICATE_COSINE_THRESHOLD = 0.5

# Number of a text's smallest hashes used to look up its representative. With no match, the text becomes one itself.
PROBES = 8


class Representative(NamedTuple):
    doc_id: int
    toxic: bool
    shingles: np.ndarray


class DuplicateIndex:
    """An inverted index from each shingle to the representatives that contain it."""

    def __init__(self, representatives: list[Representative]):
        self.ids = np.array([rep.doc_id for rep in representatives], np.int64)
        self.labels = np.array([rep.toxic for rep in representatives], bool)
        self._sizes = np.array([len(rep.shingles) for rep in representatives], np.int64)
        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(rep.shingles for rep in representatives)]
        )
        order = np.argsort(shingles)
        self._shingles, self._owners = (
            shingles[order],
            segment_ids(self._sizes).astype(np.int32)[order],
        )

    def match(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each near duplicate's row index, nearest representative (the first on ties) and cosine similarity."""
        nearest = np.zeros(len(batch), np.int64)
        cosines = np.zeros(len(batch))
        for row, shingles in enumerate(_shingle_sets(batch) if len(self.ids) else []):
            starts = np.searchsorted(self._shingles, shingles)
            is_indexed = self._shingles.take(starts, mode="clip") == shingles
            # The fraction of the text's shingles found in the index is an upper bound on the squared cosine.
            if len(
                shingles
            ) and is_indexed.sum() >= DUPLICATE_COSINE_THRESHOLD**2 * len(shingles):
                starts = starts[is_indexed]
                ends = np.searchsorted(self._shingles, shingles[is_indexed], "right")
                intersection_sizes = np.bincount(
                    self._owners[ragged_range(starts, ends - starts)],
                    minlength=len(self.ids),
                )
                similarities = intersection_sizes / np.sqrt(self._sizes * len(shingles))
                nearest[row], cosines[row] = similarities.argmax(), similarities.max()
        matched_rows = np.flatnonzero(cosines >= DUPLICATE_COSINE_THRESHOLD)
        return matched_rows, nearest[matched_rows], cosines[matched_rows]


@dataclass(frozen=True)
class KnownDuplicates:
    """Near-duplicate groups: an index of their representatives, with per-group counts of `examples` and `toxic` ones."""

    index: DuplicateIndex
    examples: np.ndarray
    toxic: np.ndarray


NO_DUPLICATES = KnownDuplicates(DuplicateIndex([]), np.zeros(0), np.zeros(0))


def group_near_duplicates(
    scratch: ScratchSpace, toxic_examples: DataFrame, examples: DataFrame
) -> KnownDuplicates:
    """Cluster `examples` into near-duplicate groups seeded by `toxic_examples`. Both have `doc_id`, `toxic` and `text`.

    Non-toxic examples similar to a toxic one get their own representative, so their duplicates are grouped with them.
    """
    sc = examples.sparkSession.sparkContext
    toxic_representatives = _select_representatives(scratch, toxic_examples)
    if not toxic_representatives:
        return NO_DUPLICATES
    broadcast_toxic_index = sc.broadcast(DuplicateIndex(toxic_representatives))

    def filter_similar_to_toxic(batch: pa.RecordBatch) -> Columns:
        return (
            batch.select(["doc_id", "toxic", "text"])
            .take(broadcast_toxic_index.value.match(batch)[0])
            .columns
        )

    non_toxic_matches = map_texts(
        examples.filter(~F.col("toxic")),
        filter_similar_to_toxic,
        "doc_id long, toxic boolean, text string",
    )
    index = DuplicateIndex(
        toxic_representatives + _select_representatives(scratch, non_toxic_matches)
    )
    broadcast_index = sc.broadcast(index)

    def assign_groups(batch: pa.RecordBatch) -> Columns:
        matched_rows, groups, _ = broadcast_index.value.match(batch)
        return (
            batch["doc_id"].take(matched_rows),
            batch["toxic"].take(matched_rows),
            groups,
        )

    members = (
        map_texts(examples, assign_groups, "doc_id long, toxic boolean, group long")
        .distinct()
        .toArrow()
    )
    groups = members["group"].to_numpy()
    labels = members["toxic"].to_numpy()
    num_groups = len(index.ids)
    return KnownDuplicates(
        index,
        np.bincount(groups, minlength=num_groups),
        np.bincount(groups, labels, num_groups),
    )


def _select_representatives(
    scratch: ScratchSpace, examples: DataFrame
) -> list[Representative]:
    """Select representatives so that every other example is a near duplicate of one. Texts without words are skipped."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["toxic"],
            [shingles.tobytes() for shingles in _shingle_sets(batch)],
        )

    # Materialize the examples, which come from a Python UDF. Two in one task would double an executor's Python workers,
    # which are reused across later jobs and each retain whatever those jobs load, such as a tokenizer.
    examples = scratch.store(examples)
    sets = map_texts(
        examples, compute_shingles, "doc_id long, toxic boolean, shingles binary"
    ).filter(F.length("shingles") > 0)
    distinct_sets = scratch.store(
        sets.groupBy("toxic", "shingles").agg(F.min("doc_id").alias("doc_id")),
        replacing=examples,
    )
    representatives, sets_by_hash = [], {}
    for row in distinct_sets.orderBy(
        "doc_id", F.xxhash64("shingles")
    ).toLocalIterator():
        shingles = np.frombuffer(row.shingles, np.uint64)
        probe_hashes = shingles[:PROBES].tolist()
        if not any(
            _cosine(shingles, sets_by_hash[key]) >= DUPLICATE_COSINE_THRESHOLD
            for key in probe_hashes
            if key in sets_by_hash
        ):
            representatives.append(Representative(row.doc_id, row.toxic, shingles))
            sets_by_hash |= dict.fromkeys(probe_hashes, shingles)
    return representatives


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    hashes, counts = shingle_hashes(
        WordBlock.of(batch["doc_id"], batch["text"]), SHINGLE_WORDS
    )
    for start, end in pairwise(lengths_to_offsets(counts)):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[is_run_start(sorted_hashes)]


def _cosine(left: np.ndarray, right: np.ndarray) -> float:
    return len(np.intersect1d(left, right, assume_unique=True)) / math.sqrt(
        len(left) * len(right)
    )
