"""Exact deduplication using content-defined chunking. Runs entirely in the JVM.

Chunk boundaries depend on the content, so identical passages produce identical chunks at any offset.
Each distinct chunk gets an identifier that is verified against its bytes, and each text is represented
by its *recipe*: the ordered list of its chunk identifiers. Two texts are equal if and only if their
recipes are. Text is shuffled once, in small chunks and after map-side deduplication; all later stages
shuffle only recipes, which are about 1% of the size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.columns import ascii_lower, select_id_and_text
from clickloom.operators.skew import skew_join
from clickloom.sources.scratch import ScratchSpace

# A phrase ends with a period or a newline, or after 512 characters without one.
PHRASE_PATTERN = r"[^.\n]{1,512}+[.\n]?|[.\n]"

# A chunk ends after a phrase whose hash is a multiple of this, and always after every `MAX_CHUNK_LENGTH`th phrase.
PHRASES_PER_CHUNK = 16
MAX_CHUNK_LENGTH = 1024

Fingerprint = Callable[[Column], Column]


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    phrases_per_chunk: int = PHRASES_PER_CHUNK,
    fingerprint: Fingerprint = F.xxhash64,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `documents`.

    Rows whose texts are identical after `normalize` form a duplicate group, in which the largest `doc_id`
    is kept. Null text is treated as empty. Every occurrence of a repeated row counts toward the group
    size and appears in the output. Rows with a null id are dropped.
    """
    recipes = build_chunk_recipes(documents, normalize, phrases_per_chunk, fingerprint)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_join(
        recipes, groups.filter(F.col("group_size") > 1), "recipe", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def build_chunk_recipes(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    phrases_per_chunk: int = PHRASES_PER_CHUNK,
    fingerprint: Fingerprint = F.xxhash64,
) -> DataFrame:
    """Return a materialized table of each row's `doc_id`, `recipe` and the `text_sha256` of its normalized text.

    A chunk is identified by its `fingerprint` and a `variant` that disambiguates hash collisions,
    so the result is exact even with a weak fingerprint function.
    """
    texts = select_id_and_text(documents).withColumn("text", normalize(F.col("text")))
    chunked = with_chunks(texts, phrases_per_chunk).select(
        "doc_id", "chunks", F.sha2("text", 256).alias("text_sha256")
    )
    with ScratchSpace(documents.sparkSession, "recipes") as scratch:
        collisions, collision_count = scratch.store_and_count(
            _find_fingerprint_collisions(chunked, fingerprint)
        )
        if collision_count:
            chunked = _with_collision_variants(
                scratch, chunked, collisions, fingerprint
            )
        else:
            chunked = chunked.withColumn(
                "variants", F.lit(None).cast("map<string,int>")
            )

        def build_chunk_id(chunk: Column) -> Column:
            variant = F.coalesce(F.try_element_at("variants", chunk), F.lit(0))
            return F.struct(
                fingerprint(chunk).alias("fingerprint"), variant.alias("variant")
            )

        recipes = chunked.select(
            "doc_id",
            F.transform("chunks", build_chunk_id).alias("recipe"),
            "text_sha256",
        )
        return scratch.keep(scratch.store(recipes))


def with_chunks(
    texts: DataFrame, phrases_per_chunk: int = PHRASES_PER_CHUNK
) -> DataFrame:
    """Return `doc_id`, `text` and the `chunks` that concatenate to the text. Empty text yields one empty chunk."""

    def get_chunk_boundary(phrase: Column, index: Column) -> Column:
        is_hash_boundary = F.pmod(F.xxhash64(phrase), F.lit(phrases_per_chunk)) == 0
        return F.when(
            is_hash_boundary | ((index + 1) % MAX_CHUNK_LENGTH == 0), index + 1
        )

    def build_chunk(start: Column, chunk_index: Column) -> Column:
        end = F.coalesce(F.get("ends", chunk_index), F.size("phrases"))
        return F.concat_ws(
            "",
            F.transform(
                F.sequence(start, end - 1), lambda index: F.get("phrases", index)
            ),
        )

    return (
        texts.select(
            "doc_id",
            "text",
            F.regexp_extract_all("text", F.lit(PHRASE_PATTERN), 0).alias("phrases"),
        )
        .withColumn(
            "ends",
            F.filter(
                F.transform("phrases", get_chunk_boundary),
                lambda end: end < F.size("phrases"),
            ),
        )
        .select(
            "doc_id",
            "text",
            F.transform(F.array_prepend("ends", 0), build_chunk).alias("chunks"),
        )
    )


def _find_fingerprint_collisions(
    chunked: DataFrame, fingerprint: Fingerprint
) -> DataFrame:
    """Deduplicate the chunks by content and return the fingerprints shared by more than one distinct chunk."""
    # explode_outer stops Spark from inferring a filter on empty arrays, which would chunk every text a second time.
    distinct_chunks = chunked.select(
        F.explode_outer("chunks").alias("chunk")
    ).distinct()
    chunk_counts = distinct_chunks.groupBy(
        fingerprint(F.col("chunk")).alias("fingerprint")
    ).count()
    return chunk_counts.filter(F.col("count") > 1).select("fingerprint")


def _with_collision_variants(
    scratch: ScratchSpace,
    chunked: DataFrame,
    collisions: DataFrame,
    fingerprint: Fingerprint,
) -> DataFrame:
    """Add `variants`, mapping each of a row's colliding chunks to its rank among chunks with the same fingerprint."""
    indexed = scratch.store(chunked.withColumn("row", F.monotonically_increasing_id()))
    row_chunks = indexed.select(
        "row", F.explode(F.array_distinct("chunks")).alias("chunk")
    )
    row_chunks = scratch.store(
        row_chunks.withColumn("fingerprint", fingerprint(F.col("chunk"))).join(
            collisions, "fingerprint"
        )
    )
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    ranked = (
        row_chunks.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", rank.alias("variant"))
    )
    variants = F.map_from_entries(F.collect_list(F.struct("chunk", "variant"))).alias(
        "variants"
    )
    return indexed.join(
        scratch.store(
            skew_join(row_chunks, ranked, "chunk").groupBy("row").agg(variants)
        ),
        "row",
        "left",
    )
