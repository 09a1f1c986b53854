import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from clickloom.llm import queries
from clickloom.llm.token_counts import count_tokens
from clickloom.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, table, drop_null_ids
from tests.rows import values

TOKENIZER_NAMES = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]

# Text fragments whose boundaries trigger special cases in tokenizers.
EDGE_CASE_FRAGMENTS = [
    "a",
    "Z",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\u2028",
    "'",
    "ll",
    "s",
    "1",
    ".",
    ",",
    "\u0301",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "É",
    "ß",
    "×",
    "한",
    "😀",
    "İ",
    "<|endoftext|>",
    "<|",
    " the",
    "ing",
]


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def numbered_words(start):
    return " ".join(f"w{i}" for i in range(start, start + 10_000))


@pytest.fixture(scope="module", params=TOKENIZER_NAMES)
def encoder(request):
    return WordEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(request.param)), memory_bytes=2_000
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encode_full_text(encoder.tokenizer, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_cached_words_are_not_reencoded(encoder, monkeypatch):
    fresh_encoder = WordEncoder(encoder.tokenizer)
    fresh_encoder.count(pa.array(["one two three, two."]))
    encode_each = fresh_encoder._encode_each
    cache_misses = []
    monkeypatch.setattr(
        fresh_encoder,
        "_encode_each",
        lambda words: cache_misses.extend(words.to_pylist()) or encode_each(words),
    )
    fresh_encoder.count(pa.array(["one three. two, four"]))
    assert cache_misses == [" four"]


def test_encoding_short_text_does_not_copy_entire_cache(encoder):
    fresh_encoder = WordEncoder(encoder.tokenizer)
    for start in range(0, 150_000, 10_000):
        fresh_encoder.count(pa.array([numbered_words(start)]))
    text = "w0 w149999 unheard w75001 w1"
    cache = fresh_encoder._known
    allocated_before = pa.total_allocated_bytes()

    ids, _ = fresh_encoder.encode(pa.array([text]))

    assert ids.tolist() == encode_full_text(encoder.tokenizer, text)
    assert pa.total_allocated_bytes() - allocated_before < cache.nbytes / 2


def test_evicted_words_are_freed_and_reencoded(encoder):
    max_bytes = 2 << 20
    fresh_encoder = WordEncoder(encoder.tokenizer, memory_bytes=max_bytes)
    for text in ["", "", *map(numbered_words, range(0, 90_000, 10_000))] * 2:
        assert fresh_encoder.encode(pa.array([text]))[0].tolist() == encode_full_text(
            encoder.tokenizer, text
        )
        assert fresh_encoder._known.get_total_buffer_size() <= max_bytes


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    # Synthetic vocabulary for this test.
    tokenizer = Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")]))
    assert WordEncoder(tokenizer).encode(pa.array(["q q"]))[0].tolist() == [2, 0]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_chunked_counts_match_full_text_even_when_overlap_must_grow(spark, name):
    edge_case_text = "".join(
        EDGE_CASE_FRAGMENTS[(i * i + i // 7) % len(EDGE_CASE_FRAGMENTS)]
        for i in range(20_000)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *[(20, edge_case_text)] * 2,
        (21, "a " * 99 + " " * 700 + "b " * 999),
        (22, "<|endoftext|>" * 99),
    ]
    counts_df = count_tokens(
        table(spark, rows),
        resolve_tokenizer_path(name),
        chunk_chars=150,
        overlap_chars=64,
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), len(encode_full_text(tokenizer, text)))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert values(counts_df) == sorted(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        values(
            count_tokens(table(spark, []), resolve_tokenizer_path(TOKENIZER_NAMES[0]))
        )
        == []
    )


def test_query_counts_match_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {
        row.doc_id: len(encode_full_text(tokenizer, row.text))
        for row in queries.read_corpus(spark, small_data).collect()
    }
    actual = values(
        queries.token_counts(spark, small_data), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted(
        (doc_id, count, count > 512) for doc_id, count in counts.items()
    )
