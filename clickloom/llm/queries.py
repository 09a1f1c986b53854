"""Predefined corpus queries. Each applies one operator to a full table at `<data_dir>/<name>.parquet`.

documents: doc_id, text, lang, source, n_chars.
labels: doc_id, quality, toxic, for a subset of the documents.
conversations: conv_id, turn, role, text.
embeddings: vec_id, embedding.
pages: page_id, url, html.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    chat,
    exact_dedup,
    jaccard_join,
    language_model,
    main_text,
    packing,
    permutation_index,
    toxicity,
)
from clickloom.llm.columns import assign_fold
from clickloom.llm.token_counts import count_tokens
from clickloom.llm.tokenizing import resolve_tokenizer_path
from clickloom.queries.dataset import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

TOXICITY_THRESHOLD = 0.3

_TEXTS_CTE = r"""WITH RECURSIVE texts AS (
    SELECT doc_id, source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum replacing its token ids."""
    pieces = packing.tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on four of five folds."""
    documents = read_corpus(spark, data_dir)
    is_held_out = assign_fold(F.col("doc_id"), 5) == 1
    model = language_model.train(documents.filter(~is_held_out))
    metadata_columns = {
        "held_out": is_held_out,
        "train_tokens": F.lit(model.tokens).cast("long"),
    }
    scores = language_model.score(documents, model).withColumns(metadata_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


# Returns every column except the trigram `score`. Requires a crc32(text) function, which DuckDB lacks.
UNIGRAM_SCORES_SQL = f"""{_TEXTS_CTE},
folds AS MATERIALIZED (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM texts),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences. Returns one row per piece, with its sequence and offset."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))


EXACT_DUPLICATES_SQL = f"""{_TEXTS_CTE}
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM texts WINDOW alike AS (PARTITION BY lowered)"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's exact token count and flag counts above 512."""
    counts = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with evidence, using a model fit on three of four label folds."""
    documents = read_corpus(spark, data_dir)
    is_held_out = assign_fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score(documents, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "terms", "evidence"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with the spans to train on."""
    return chat.render_perspectives(read_corpus(spark, data_dir, "conversations"))


# Reproduces the text from `chat_perspectives` for conversations short enough to fit in a single part.
WHOLE_DIALOGUES_SQL = """
SELECT conv_id, perspective, count(*) AS n_turns,
       string_agg('<|im_start|>' || CASE role WHEN perspective THEN 'assistant' WHEN 'system' THEN role
                                              ELSE 'user name=' || role END
                  || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
FROM conversations
JOIN (SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system') USING (conv_id)
GROUP BY ALL"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = permutation_index.build_index(embeddings)
    return permutation_index.search(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), neighbours=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.find_similar_components(
        read_corpus(spark, data_dir), shingle_words=4, threshold=0.85
    )


NEAR_DUPLICATES_SQL = f"""{_TEXTS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))]) AS s
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (SELECT doc_id, doc_id AS root FROM texts UNION SELECT other, root FROM reached JOIN links USING (doc_id))
SELECT doc_id, n AS n_shingles, min(root) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
