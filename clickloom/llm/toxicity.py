"""Score text toxicity with a k-nearest-neighbours classifier, returning the neighbours as evidence.

Similarity is the exact cosine of TF-IDF vectors. Toxicity usually comes from a few words, whose signal
would be diluted over the full vocabulary, so the vectors only use terms associated with the toxic
label. A term is a lower-cased word, or a word prefix that acts as a stem to match its inflections.

The model is fitted on a sample of at most `max_examples` labelled rows and about `max_postings`
non-zero weights, which bound the data collected and broadcast. All significant terms in the sample are
used. Document frequencies are computed over the whole corpus. Scoring requires no shuffle.

A toxic text with unique wording yields no significant terms, however often it is duplicated. Toxic
examples missed by the term model are therefore indexed on all their words, with one representative per
near-duplicate group. That index is also broadcast, and is bounded only by the size of the sampled text.
"""

import math
import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    list_column,
    lengths_to_offsets,
    segment_ids,
    utf8_to_texts,
    texts_to_utf8,
)
from clickloom.llm.block_max import BlockMaxIndex
from clickloom.llm.columns import select_id_and_text
from clickloom.llm.known_copies import (
    NO_DUPLICATES,
    KnownDuplicates,
    group_near_duplicates,
)
from clickloom.llm.shingles import shingle_hashes
from clickloom.llm.tasks import Columns, map_texts
from clickloom.llm.word_blocks import WordBlock, combine_hashes
from clickloom.sources.scratch import ScratchSpace

MAX_EXAMPLES = 50_000
MAX_POSTINGS = 1_000_000
NEIGHBOURS = 15
STEM_LENGTHS = (4, 6)

# Minimum factor by which a term must raise the odds of toxicity. In a large sample, even tiny effects are significant.
MIN_ODDS_RATIO = 4

# A term may be redundant if a single stronger term covers this fraction of its toxic examples.
COOCCURRENCE_THRESHOLD = 0.8

# Number of MinHash values per example. Examples that share any of them count once during term selection.
SIGNATURES = 6
SIGNATURE_WORDS = 5

# Maximum number of deduplicated examples used for leave-one-out calibration of votes to probabilities.
CALIBRATION_EXAMPLES = 5_000

# Prior weight for "not toxic" in every vote, which limits the influence of a few distant neighbours.
DOUBT = 2.0

# Weight of an extra dimension, unique to each text, for its out-of-vocabulary words. It is worth about two or three
# terms. Without it, a text with one incidental term would be as similar to toxic examples as a text with many.
OTHER_WORDS_WEIGHT = 12.0

_SCORES_SCHEMA = "doc_id long, score double, terms array<string>, evidence array<struct<doc_id:long,toxic:boolean,cosine:double>>"

# A byte lookup table that maps ASCII punctuation to spaces, and the non-ASCII punctuation to trim from words.
_PUNCTUATION_TO_SPACE = np.array(
    [0x20 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
_TRIM_CHARS = "«»‹›“”„‘’‚¡¿…–—"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected terms, their IDF weights, and an index of the examples that contain at least one term."""

    terms: list[str]
    idf: np.ndarray
    example_ids: np.ndarray
    example_labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    calibration: tuple[np.ndarray, np.ndarray]
    copies: KnownDuplicates = NO_DUPLICATES


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int | None = None,
    max_postings: int = MAX_POSTINGS,
    num_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of `documents` and their `labels` (`doc_id`, `toxic`).

    Null labels and labels with no matching document are ignored. A document with conflicting labels is
    treated as toxic, and rows with the same id count as one example. Raises `ValueError` if `max_terms`
    is set and the number of significant terms exceeds it.
    """
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with ScratchSpace(documents.sparkSession, "toxicity") as scratch:
        sampled_labels = F.broadcast(
            scratch.store(_sample_by_hash(valid_labels, max_examples))
        )
        sample = scratch.store(texts.join(sampled_labels, "doc_id"))
        deduplicated = F.broadcast(scratch.store(_drop_near_duplicates(sample)))
        terms = _select_discriminative_terms(
            scratch, sample.join(deduplicated, "doc_id", "semi")
        )
        if max_terms is not None and len(terms) > max_terms:
            raise ValueError(
                f"the examples have {len(terms)} significant terms, but max_terms is {max_terms}"
            )
        vectors, metrics = scratch.store_and_measure(
            _term_counts(texts, terms).join(sampled_labels, "doc_id", "left"),
            documents=F.count("*"),
            examples=F.count("toxic"),
            postings=F.sum(F.when(F.isnotnull("toxic"), F.size("terms"))),
        )
        doc_freqs = np.zeros(len(terms))
        for term_id, count in (
            vectors.select(F.explode("terms")).groupBy("col").count().collect()
        ):
            doc_freqs[term_id] = count
        example_limit = (
            metrics["examples"]
            * max_postings
            // max(metrics["postings"] or 0, max_postings)
        )
        labelled = (
            vectors.dropna()
            .groupBy("doc_id", "toxic")
            .agg(F.max(F.struct("terms", "counts")).alias("vector"))
        )
        examples = _sample_by_hash(
            labelled.select("doc_id", "toxic", "vector.*"), example_limit
        ).toArrow()
        is_representative = np.isin(
            examples["doc_id"].to_numpy(), deduplicated.toArrow()["doc_id"].to_numpy()
        )
        model = _build_model(
            examples,
            is_representative,
            terms,
            1 + np.log((1 + metrics["documents"]) / (1 + doc_freqs)),
            num_neighbours,
        )
        return replace(
            model,
            copies=group_near_duplicates(
                scratch, _find_missed_toxic_examples(sample, model), sample
            ),
        )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, matched `terms` and supporting `evidence`.

    The evidence lists the `doc_id`, `toxic` label and `cosine` of the nearest examples, nearest first.
    The score depends only on the text. A near-duplicate of a toxic example missed by the term model has its
    score raised towards the group's toxic rate, with the group's representative as evidence. Any other text
    without terms, including null or empty text, has no evidence and gets the toxic rate of deduplicated
    examples without terms. Duplicate rows are scored separately, and rows with a null id are dropped.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        duplicates = broadcast_model.value.copies
        scores, terms, evidence = _score_by_terms(batch["text"], broadcast_model.value)
        rows, groups, cosines = duplicates.index.match(batch)
        # Weight each labelled duplicate by its squared cosine, and count the term-based score as one extra vote.
        blended = scores.copy()
        blended[rows] = (cosines**2 * duplicates.toxic[groups] + scores[rows]) / (
            cosines**2 * duplicates.examples[groups] + 1
        )
        match_counts = np.bincount(rows, minlength=len(batch))
        duplicate_evidence = _build_evidence(
            duplicates.index.ids[groups],
            duplicates.index.labels[groups],
            cosines,
            match_counts,
        )
        return (
            batch["doc_id"],
            np.maximum(scores, blended),
            terms,
            pc.if_else(blended > scores, duplicate_evidence, evidence),
        )

    return map_texts(select_id_and_text(documents), score_batch, _SCORES_SCHEMA)


def _score_by_terms(
    texts: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's term-based score, matched terms and evidence."""
    vocabulary = pa.array(model.terms, pa.string())
    sizes, term_ids, counts = count_terms(texts, vocabulary)
    weights = _normalized_tfidf(sizes, term_ids, counts, model.idf)
    offsets = lengths_to_offsets(sizes)
    votes = np.zeros(len(texts))
    match_counts = np.zeros(len(texts), int)
    neighbours = [term_ids[:0]]
    cosines = [weights[:0]]
    for row in np.flatnonzero(sizes):
        row_slice = slice(offsets[row], offsets[row + 1])
        row_neighbours, row_cosines = model.index.nearest(
            term_ids[row_slice], weights[row_slice], model.neighbours
        )
        votes[row], match_counts[row] = _weighted_vote(
            model.example_labels[row_neighbours], row_cosines
        ), len(row_neighbours)
        neighbours.append(row_neighbours)
        cosines.append(row_cosines)
    neighbours = np.concatenate(neighbours)
    evidence = _build_evidence(
        model.example_ids[neighbours],
        model.example_labels[neighbours],
        np.concatenate(cosines),
        match_counts,
    )
    return (
        np.interp(votes, *model.calibration),
        list_column(vocabulary.take(term_ids), sizes),
        evidence,
    )


def _build_evidence(
    doc_ids: np.ndarray,
    labels: np.ndarray,
    cosines: np.ndarray,
    match_counts: np.ndarray,
) -> pa.Array:
    return list_column(
        pa.StructArray.from_arrays(
            [doc_ids, labels, cosines], ["doc_id", "toxic", "cosine"]
        ),
        match_counts,
    )


def _find_missed_toxic_examples(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one example per toxic text whose term-based score is at most n / (n + 1), given its n toxic labels."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def filter_missed(batch: pa.RecordBatch) -> Columns:
        scores = _score_by_terms(batch["text"], broadcast_model.value)[0]
        label_counts = batch["copies"].to_numpy()
        return (
            batch.select(["doc_id", "toxic", "text"])
            .filter(scores <= label_counts / (label_counts + 1))
            .columns
        )

    texts = examples.filter("toxic").groupBy("toxic", "text")
    texts = texts.agg(
        F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies")
    )
    return map_texts(texts, filter_missed, "doc_id long, toxic boolean, text string")


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct `vocabulary` terms per text, and their ids and counts flattened in text order."""
    return _count_vocabulary_matches(*_extract_terms(texts), vocabulary)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return token counts per text, each token's dictionary index, and the dictionary's words and stems (or null)."""
    data, offsets = texts_to_utf8(texts)
    tokens = pc.ascii_split_whitespace(
        utf8_to_texts(_PUNCTUATION_TO_SPACE[data], offsets)
    )
    encoded = pc.dictionary_encode(tokens.values)
    words = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), _TRIM_CHARS
    )
    word_lengths = pc.utf8_length(words)
    forms = [pc.if_else(pc.greater(word_lengths, 0), words, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
        )
    return tokens.value_lengths().to_numpy(), encoded.indices.to_numpy(), forms


def _count_vocabulary_matches(
    lengths: np.ndarray,
    word_ids: np.ndarray,
    forms: list[pa.Array],
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices = segment_ids(lengths)
    occurrences = []
    for form in forms:
        term_ids = (
            pc.index_in(form, value_set=vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        occurrences.append(doc_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    pairs, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    return np.bincount(pairs >> 32, minlength=len(lengths)), pairs & 0xFFFFFFFF, counts


def _term_counts(texts: DataFrame, terms: list[str]) -> DataFrame:
    def count_batch_terms(batch: pa.RecordBatch) -> Columns:
        sizes, term_ids, counts = count_terms(
            batch["text"], pa.array(terms, pa.string())
        )
        return batch["doc_id"], list_column(term_ids, sizes), list_column(counts, sizes)

    return map_texts(
        texts, count_batch_terms, "doc_id long, terms array<int>, counts array<int>"
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the `doc_id` and `toxic` label of examples that have the lowest id for all of their MinHash values.

    Without deduplication, a heavily duplicated toxic text would make all of its words look toxic.
    """

    def compute_minhashes(batch: pa.RecordBatch) -> Columns:
        hashes, counts = shingle_hashes(
            WordBlock.of(batch["doc_id"], batch["text"]), SIGNATURE_WORDS
        )
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        minhashes = np.zeros((len(batch), SIGNATURES), np.int64)
        for seed in range(SIGNATURES):
            minhashes[counts > 0, seed] = np.minimum.reduceat(
                combine_hashes(hashes, np.array([seed])).view(np.int64), starts
            )
        return (
            batch["doc_id"],
            batch["toxic"],
            list_column(minhashes.ravel(), np.full(len(batch), SIGNATURES)),
        )

    return (
        map_texts(
            examples,
            compute_minhashes,
            "doc_id long, toxic boolean, signatures array<long>",
        )
        .select(
            "doc_id", "toxic", F.posexplode("signatures").alias("seed", "signature")
        )
        .groupBy("seed", "signature")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("toxic", "doc_id").alias("toxic")
        )
        .groupBy("doc_id", "toxic")
        .count()
        .filter(F.col("count") == SIGNATURES)
        .drop("count")
    )


def _select_discriminative_terms(
    scratch: ScratchSpace, examples: DataFrame
) -> list[str]:
    """Return terms that are much more frequent in toxic examples and significant by the G-test, strongest first."""

    def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
        """Count the toxic and total examples containing each term. The null term holds the batch totals."""
        lengths, word_ids, forms = _extract_terms(batch["text"])
        vocabulary = pc.unique(pa.concat_arrays(forms)).drop_null()
        labels = batch["toxic"].to_numpy(False)
        sizes, term_ids, _ = _count_vocabulary_matches(
            lengths, word_ids, forms, vocabulary
        )
        toxic_freq = np.append(
            np.bincount(term_ids[np.repeat(labels, sizes)], minlength=len(vocabulary)),
            labels.sum(),
        )
        doc_freq = np.append(np.bincount(term_ids), len(batch))
        return (
            pa.concat_arrays([vocabulary, pa.nulls(1, pa.string())]),
            toxic_freq,
            doc_freq,
        )

    counts = map_texts(
        examples, count_doc_freqs, "term string, toxic long, holders long"
    ).groupBy("term")
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    is_total = F.col("term").isNull()
    counts, metrics = scratch.store_and_measure(
        counts.agg(
            F.sum(toxic_freq).alias("toxic"), F.sum(doc_freq).alias("holders")
        ).filter((toxic_freq > 1) | is_total),
        toxic=F.max(toxic_freq),
        examples=F.max(doc_freq),
        tested=F.count("*"),
    )
    if not metrics["toxic"] or metrics["toxic"] == metrics["examples"]:
        return []
    num_toxic = F.lit(metrics["toxic"])
    num_examples = F.lit(metrics["examples"])
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    gain = split_log_likelihood - _log_likelihood(num_toxic, num_examples)
    # Correct for multiple testing: among n uninformative terms, the largest log-likelihood gain is just below log n.
    is_significant = gain > 1 + math.log(metrics["tested"])
    is_discriminative = is_significant & (
        toxic_freq * (num_examples - num_toxic)
        >= MIN_ODDS_RATIO * num_toxic * (doc_freq - toxic_freq)
    )
    return [
        row.term
        for row in counts.filter(is_discriminative)
        .orderBy(gain.desc(), "term")
        .collect()
    ]


def _log_likelihood(num_toxic: Column, total: Column) -> Column:
    """Return the Bernoulli log likelihood of a group's labels at its observed toxic rate."""
    return sum(
        F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
        for count in (num_toxic, total - num_toxic)
    )


def _build_model(
    examples: pa.Table,
    is_representative: np.ndarray,
    vocabulary: list[str],
    idf: np.ndarray,
    num_neighbours: int,
) -> ToxicityModel:
    doc_ids = examples["doc_id"].to_numpy()
    labels = examples["toxic"].to_numpy().astype(bool)
    doc_indices = segment_ids(pc.list_value_length(examples["terms"]).to_numpy())
    term_ids, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
    )

    is_independent = _is_independent_term(
        doc_indices, term_ids, labels, len(vocabulary)
    )
    posting_mask = is_independent[term_ids]
    new_term_ids = np.cumsum(is_independent) - 1
    doc_indices = doc_indices[posting_mask]
    counts = counts[posting_mask]
    term_ids = new_term_ids[term_ids[posting_mask]]
    vocabulary, idf = [
        term for term, selected in zip(vocabulary, is_independent) if selected
    ], idf[is_independent]
    sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    weights = _normalized_tfidf(sizes, term_ids, counts, idf)
    offsets = lengths_to_offsets(sizes)

    # Cluster examples into blocks by their highest-weighted term to tighten the block-max bounds.
    top_postings = np.lexsort((-weights, doc_indices))[offsets[:-1][sizes > 0]]
    indexed_rows = doc_indices[top_postings][
        np.lexsort((-weights[top_postings], term_ids[top_postings]))
    ]
    index_positions = np.zeros(len(doc_ids), np.int64)
    index_positions[indexed_rows] = np.arange(len(indexed_rows))
    index = BlockMaxIndex(
        index_positions[doc_indices], term_ids, weights, len(vocabulary)
    )

    # Count each near-duplicate group once, or its label would dominate the score of all texts with the same vote.
    held_out = np.flatnonzero(is_representative)[:CALIBRATION_EXAMPLES]
    votes = np.zeros(len(doc_ids))
    for row, start, end in zip(held_out, offsets[held_out], offsets[held_out + 1]):
        if start < end:
            neighbours, cosines = index.nearest(
                term_ids[start:end], weights[start:end], num_neighbours + 1
            )
            non_self = np.flatnonzero(neighbours != index_positions[row])[
                :num_neighbours
            ]
            votes[row] = _weighted_vote(
                labels[indexed_rows[neighbours[non_self]]], cosines[non_self]
            )
    calibration = _fit_calibration(votes[held_out], labels[held_out])
    return ToxicityModel(
        vocabulary,
        idf,
        doc_ids[indexed_rows],
        labels[indexed_rows],
        index,
        num_neighbours,
        calibration,
    )


def _is_independent_term(
    doc_indices: np.ndarray, term_ids: np.ndarray, labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return a mask excluding terms that mostly co-occur with one stronger term, as in a duplicated toxic text.

    A co-occurring term is still kept if it has higher precision than the stronger term, or if it
    predicts toxicity among the examples that contain no stronger term.
    """
    order = np.argsort(term_ids, kind="stable")
    precision = np.bincount(term_ids, labels[doc_indices], num_terms) / np.maximum(
        np.bincount(term_ids, minlength=num_terms), 1
    )
    strongest_term = np.full(len(labels), num_terms)
    is_independent = np.zeros(num_terms, bool)
    for term_id, (start, end) in enumerate(
        pairwise(np.searchsorted(term_ids[order], np.arange(num_terms + 1)))
    ):
        term_docs = doc_indices[order[start:end]]
        toxic_docs = term_docs[labels[term_docs]]
        uncovered_labels = labels[term_docs[strongest_term[term_docs] > term_id]]
        is_covering = np.bincount(strongest_term[toxic_docs], minlength=term_id)[
            :term_id
        ] >= COOCCURRENCE_THRESHOLD * len(toxic_docs)
        if (
            precision[:term_id][is_covering] < precision[term_id]
        ).all() or uncovered_labels.sum() > labels.mean() * len(uncovered_labels):
            is_independent[term_id], strongest_term[term_docs] = True, np.minimum(
                strongest_term[term_docs], term_id
            )
    return is_independent


def _normalized_tfidf(
    sizes: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return sublinear TF-IDF weights, L2-normalized per text with `OTHER_WORDS_WEIGHT` included in the norm."""
    weights = (1 + np.log(counts)) * idf[term_ids]
    doc_indices = segment_ids(sizes)
    return (
        weights
        / np.sqrt(np.bincount(doc_indices, weights**2) + OTHER_WORDS_WEIGHT**2)[
            doc_indices
        ]
    )


def _weighted_vote(labels: np.ndarray, cosines: np.ndarray) -> float:
    """Return the smoothed fraction of toxic neighbours, weighted by squared cosine to favour closer ones."""
    weights = cosines**2
    return weights[labels].sum() / (weights.sum() + DOUBT)


def _fit_calibration(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending votes and their toxicity probabilities by isotonic regression, or 0 if no example is toxic.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on small samples.
    """
    if not labels.any():
        return np.zeros(1), np.zeros(1)
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    bins, bin_indices, counts = np.unique(
        votes.round(2), return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [bins * counts, np.bincount(bin_indices, targets), counts]
    ):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2] + 1e-9:
            pool = pool + pools.pop()
        pools.append(pool)
    vote_sums, target_sums, sizes = np.array(pools).T
    return vote_sums / sizes, target_sums / sizes
