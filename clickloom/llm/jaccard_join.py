"""Find near duplicates as connected components of an exact Jaccard join on word shingles, using grouped prefix filtering.

1. Count all shingles and sort each document's shingles by ascending frequency. Two documents can only be
   similar if their first few shingles, the *prefix*, overlap. A shingle that occurs once cannot match,
   so most documents end up with an empty prefix and are pruned here.
2. Collapse documents with the same prefix and size into a *group* (Bouros, Ge and Mamoulis, 2012).
   Sort the groups so that similar ones are adjacent, and split them into *blocks* of bounded size.
3. Pair each block with itself and with every block that shares a prefix shingle. Within each block pair,
   or *tile*, filter the candidate group pairs and verify the members of the remaining pairs exactly.

Pairs are never materialized: a tile returns only the edges that merge its components. The first pass
compares a shingle's blocks only with its first block, which connects a large near-duplicate cluster in
linear work. A second pass compares only what is still in different components, so no edge that affects
connectivity is missed. Link counting instead visits all tiles, each returning one count per member.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import is_run_start, segment_ids, ragged_range
from clickloom.llm.components import store_component_roots
from clickloom.llm.shingles import store_shingle_sets
from clickloom.llm.tasks import Columns, map_groups
from clickloom.llm.word_blocks import PACKED_ROWS
from clickloom.operators.skew import shuffle_partitions, skew_join
from clickloom.sources.scratch import ScratchSpace

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum documents per block. Blocks of long documents hold fewer, to stay within about `BLOCK_SHINGLES` shingles.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18

_GROUP = ["block", "group"]
_TILE = ["low_block", "high_block"]


def find_similar_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return a materialized table of each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Two rows are linked if the Jaccard similarity of their shingle sets is at least `threshold`, which is
    treated as an exact decimal. A text shorter than `shingle_words` forms a single shingle. Null text or
    text without words has no shingles and no links. Rows with a duplicate id all appear in the output, in
    the same component. Rows with a null id are dropped.
    """
    min_similarity, overlap = _thresholds(shingle_words, threshold)
    with ScratchSpace(documents.sparkSession, "jaccard-join", **PACKED_ROWS) as scratch:
        sets = store_shingle_sets(scratch, documents, shingle_words, min_similarity)
        sizes = scratch.store(sets.select("doc_id", "n_shingles"))
        members = scratch.store(
            _in_blocks(sets.filter(F.isnotnull("anchor")), block_documents)
        )
        scratch.free(sets)
        roots = _find_components(scratch, members, overlap)
        return scratch.keep(
            scratch.store(
                _with_component(sizes, roots).withColumnRenamed(
                    "component", "component_id"
                )
            )
        )


def count_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `n_links`, the exact number of other rows linked to it.

    Links and edge cases follow `find_similar_components`, except that a repeated row is a separate document.
    Rows of equal size that differ only in shingles found in no other row get the same `twin` key. They link
    to the same rows, so only one representative is compared, and exact duplicates add no comparisons.
    """
    min_similarity, overlap = _thresholds(shingle_words, threshold)
    spark = documents.sparkSession
    set_columns = ["n_shingles", "n_shared", "anchor", "prefix", "shared"]
    dedup_key = F.unhex(
        F.sha2(
            F.concat(F.format_string("%d:", "n_shingles").cast("binary"), "shared"), 256
        )
    )
    with ScratchSpace(spark, "jaccard-links", **PACKED_ROWS) as scratch:
        sets = store_shingle_sets(
            scratch, documents, shingle_words, min_similarity
        ).withColumn("twin", dedup_key)
        representatives = sets.filter(F.isnotnull("anchor")).groupBy(
            "twin", *set_columns
        )
        representatives = scratch.store(
            representatives.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("twins")
            )
        )
        members = scratch.store(
            _in_blocks(representatives, block_documents), replacing=representatives
        )
        entries = scratch.store(_get_cross_block_entries(members))
        tiles = _build_diagonal_tiles(members).unionByName(
            skew_join(
                _assign_groups_to_tiles(entries, entries, overlap), members, _GROUP
            )
        )
        schema = "twin binary, n_links long"
        num_partitions = shuffle_partitions(spark)
        link_counts = map_groups(
            tiles,
            _TILE,
            lambda tile: _count_tile_links(_Tile(tile, overlap)),
            schema,
            num_partitions,
        )
        link_counts = link_counts.groupBy("twin").agg(F.sum("n_links").alias("n_links"))
        doc_link_counts = skew_join(
            sets.select("doc_id", "n_shingles", "twin"), link_counts, "twin", "left"
        )
        return scratch.keep(
            scratch.store(doc_link_counts.drop("twin").fillna(0, "n_links"))
        )


def _thresholds(shingle_words: int, threshold: float) -> tuple[Fraction, Fraction]:
    """Return the minimum similarity t and the required overlap, t / (1 + t), as a fraction of the summed set sizes."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"shingles need a word and the threshold must be in (0, 1], not {shingle_words}, {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    return min_similarity, min_similarity / (1 + min_similarity)


def _in_blocks(sets: DataFrame, block_documents: int) -> DataFrame:
    """Assign each document a `group` and `block`, sorting by `anchor` because similar documents usually share it."""
    rounded_size = F.pow(2, F.ceil(F.log2("n_shingles")))
    block_capacity = F.greatest(
        F.least(F.floor(BLOCK_SHINGLES / rounded_size), F.lit(block_documents)),
        F.lit(1),
    )
    sort_keys = ["seats", "anchor", "n_shingles", "group", "doc_id"]
    return (
        sets.withColumns(
            {"seats": block_capacity, "group": F.xxhash64("n_shingles", "prefix")}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("seat", F.monotonically_increasing_id())
        .withColumn("block", F.col("seat") - F.col("seat") % F.col("seats"))
        .drop("seats", "seat", "anchor")
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles that compare each block with itself."""
    return members.withColumns({name: F.col("block") for name in _TILE})


def _find_components(
    scratch: ScratchSpace, members: DataFrame, overlap: Fraction
) -> DataFrame:
    """Return an edge from each non-root document (`high`) to the minimum id in its connected component (`low`)."""
    entries, entry_count = scratch.store_and_count(_get_cross_block_entries(members))
    singletons = members.withColumn("component", F.col("doc_id"))
    tiles = _build_diagonal_tiles(singletons)
    if not entry_count:
        return store_component_roots(scratch, _verified(tiles, overlap))

    is_first_block = F.col("block") == F.col("first_block")
    assignments = _assign_groups_to_tiles(
        entries.filter(is_first_block), entries.filter(~is_first_block), overlap
    )
    roots = store_component_roots(
        scratch,
        _verified(
            tiles.unionByName(skew_join(assignments, singletons, _GROUP)), overlap
        ),
    )

    labelled = _with_component(members, roots)
    remaining = scratch.store(
        _with_settled_flag(entries.filter(~is_first_block), labelled)
    )
    assignments, assignment_count = scratch.store_and_count(
        _assign_groups_to_tiles(remaining.filter(~F.col("settled")), remaining, overlap)
    )
    if not assignment_count:
        return roots
    tiles = skew_join(assignments, labelled, _GROUP)
    return store_component_roots(scratch, roots.unionByName(_verified(tiles, overlap)))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.select(F.col("high").alias("doc_id"), F.col("low").alias("component")),
        "doc_id",
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _get_cross_block_entries(members: DataFrame) -> DataFrame:
    """Return each group's prefix shingles that also occur in another block, with the shingle's `first_block`.

    `reach` counts the group's shingles from this one onward: an upper bound on the overlap if this is the first match.
    """
    groups = members.groupBy(*_GROUP).agg(
        *(F.first(name).alias(name) for name in ("n_shingles", "prefix")),
        F.first("n_shared").alias("n_shared"),
    )
    entries = groups.select(
        *_GROUP,
        "n_shingles",
        "n_shared",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    entries = entries.select(
        *_GROUP,
        "shingle",
        "n_shingles",
        (F.col("n_shared") - F.col("place")).alias("reach"),
    )
    block_ranges = entries.groupBy("shingle").agg(
        F.min("block").alias("first_block"), F.max("block").alias("last_block")
    )
    return skew_join(
        entries,
        block_ranges.filter(F.col("first_block") < F.col("last_block")).drop(
            "last_block"
        ),
        "shingle",
    )


def _with_settled_flag(entries: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `settled`: whether the entire group belongs to the most common component among the shingle's groups."""
    group_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    entries = entries.join(
        labelled.groupBy(*_GROUP).agg(group_component.alias("component")), _GROUP
    )
    group_counts = entries.groupBy("shingle", "component").count()
    largest_components = group_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).component.alias("largest")
    )
    in_largest_component = F.coalesce(
        F.col("component") == F.col("largest"), F.lit(False)
    )
    return skew_join(entries, largest_components, "shingle").withColumn(
        "settled", in_largest_component
    )


def _assign_groups_to_tiles(
    index_entries: DataFrame, probe_entries: DataFrame, overlap: Fraction
) -> DataFrame:
    """Assign groups to tiles, pairing each index entry with the probe entries for its shingle in other blocks."""

    def build_postings(entries: DataFrame, alias: str) -> DataFrame:
        summary = F.struct(
            "block",
            F.collect_list("group").alias("groups"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
        )
        return (
            entries.groupBy("shingle", "block").agg(summary.alias(alias)).drop("block")
        )

    index_side = F.col("host")
    probe_side = F.col("guest")
    max_overlap = F.least(index_side.reach, probe_side.reach)
    min_total_size = index_side.smallest + probe_side.smallest
    return (
        skew_join(
            build_postings(probe_entries, "guest"),
            build_postings(index_entries, "host"),
            "shingle",
        )
        .filter(
            (index_side.block != probe_side.block)
            & (max_overlap * overlap.denominator >= min_total_size * overlap.numerator)
        )
        .select(
            F.least(index_side.block, probe_side.block).alias("low_block"),
            F.greatest(index_side.block, probe_side.block).alias("high_block"),
            F.inline(F.array(index_side, probe_side)),
        )
        .groupBy(*_TILE, "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
        .select(*_TILE, "block", F.explode("groups").alias("group"))
    )


def _verified(tiles: DataFrame, overlap: Fraction) -> DataFrame:
    rows = tiles.select(*_TILE, *_GROUP, "component", "n_shingles", "prefix", "shared")
    num_partitions = shuffle_partitions(tiles.sparkSession)
    return map_groups(
        rows,
        _TILE,
        lambda tile: _link_tile(_Tile(tile, overlap)),
        "high long, low long",
        num_partitions,
    )


class _Tile:
    """The members of one or two blocks, held as `rows` sorted by group, with their shingles encoded as bitsets."""

    def __init__(self, rows: pa.Table, overlap: Fraction):
        self.rows = rows.sort_by([(name, "ascending") for name in _GROUP])
        self._overlap = overlap
        shared_shingles = [
            np.frombuffer(value, np.int64) for value in self.rows["shared"].to_pylist()
        ]
        self._sizes = self.rows["n_shingles"].to_numpy()
        self._reach = np.array(list(map(len, shared_shingles)))
        self._sets = _build_bitsets(np.concatenate(shared_shingles), self._reach)

    def candidates(self) -> Iterator[tuple[range, np.ndarray]]:
        """Filter group pairs by size and prefix. Yield each group's members and its candidates from that group onward."""
        blocks, groups = (self.rows[name].to_numpy() for name in _GROUP)
        group_starts = np.flatnonzero(is_run_start(blocks) | is_run_start(groups))
        group_sizes = np.diff(group_starts, append=len(blocks))
        max_overlap = self._reach[group_starts]
        prefixes = self.rows["prefix"].take(group_starts)
        prefixes = _build_bitsets(
            pc.list_flatten(prefixes).to_numpy(),
            pc.list_value_length(prefixes).to_numpy(),
        )
        num_low_groups = np.count_nonzero(blocks[group_starts] == blocks[0])
        for group, start in enumerate(group_starts[:num_low_groups]):
            candidates = np.arange(
                group if num_low_groups == len(group_starts) else num_low_groups,
                len(group_starts),
            )
            candidates = candidates[
                self._suffices(
                    np.minimum(max_overlap[group], max_overlap[candidates]),
                    start,
                    group_starts[candidates],
                )
            ]
            candidates = candidates[
                (prefixes[candidates] & prefixes[group]).any(axis=1)
            ]
            yield range(start, start + group_sizes[group]), ragged_range(
                group_starts[candidates], group_sizes[candidates]
            )

    def linked(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that are similar to `member`, verified against their full shingle sets."""
        intersection_sizes = np.bitwise_count(
            self._sets[candidates] & self._sets[member]
        ).sum(axis=1, dtype=np.int64)
        return candidates[self._suffices(intersection_sizes, member, candidates)]

    def _suffices(
        self, intersection_sizes: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self._overlap.denominator
            >= (self._sizes[member] + self._sizes[candidates]) * self._overlap.numerator
        )


def _link_tile(tile: _Tile) -> Columns:
    """Merge the components linked within a tile, and return the old and new labels of those that changed."""
    old_labels = tile.rows["component"].to_numpy()
    labels = old_labels.copy()
    for members, candidates in tile.candidates():
        for member in members:
            unconnected = candidates[labels[candidates] != labels[member]]
            if len(unconnected):
                merged_labels = np.append(
                    labels[tile.linked(member, unconnected)], labels[member]
                )
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return old_labels[labels != old_labels], labels[labels != old_labels]


def _count_tile_links(tile: _Tile) -> Columns:
    """Return each `twin` key that has links in the tile, and the number of rows it links to."""
    duplicate_counts = tile.rows["twins"].to_numpy()
    link_counts = np.zeros(len(duplicate_counts), np.int64)
    for members, candidates in tile.candidates():
        for member in members:
            matches = tile.linked(member, candidates[candidates >= member])
            link_counts[member] += duplicate_counts[matches].sum() - (member in matches)
            link_counts[matches[matches > member]] += duplicate_counts[member]
    return (
        tile.rows["twin"].filter(link_counts > 0).combine_chunks(),
        link_counts[link_counts > 0],
    )


def _build_bitsets(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode concatenated sets as a bit matrix with one row per set and one column per distinct value."""
    distinct_values, columns = np.unique(values, return_inverse=True)
    bits = np.zeros((len(lengths), len(distinct_values) // 64 + 1), np.uint64)
    word_indexes = segment_ids(lengths) * bits.shape[1] + (columns >> 6)
    np.add.at(
        bits.ravel(), word_indexes, np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    return bits
