"""Test the utilities shared by several operators against pure Python reference implementations."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from fleetlife.llm import binomial, char_ngrams, tokenizer
from fleetlife.llm.char_ngrams import CharNgrams
from fleetlife.llm.components import connected_components
from fleetlife.llm.prefix_sums import hash_range_bucket, with_prefix_sum
from fleetlife.llm.words import Words
from tests.helpers import assert_same_rows, collect_by_key, frame
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000.,!?'aZs9éİΣ\u0301", "<|endoftext|>"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(st.none() | st.text() | TRICKY_TEXT)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary_name(request):
    return request.param


@pytest.fixture(scope="module")
def encoder(vocabulary_name):
    definition = Path(brute_force.vocabulary_file(vocabulary_name)).read_text()
    return tokenizer.Encoder(definition, np.dtype("<u2"))


@many_examples
@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.as_array().to_pylist()]
    by_text = [decoded[start:end] for start, end in zip(words.edges, words.edges[1:])]
    assert by_text == [brute_force.words(text) for text in texts]


@many_examples
@given(TEXTS)
def test_chunked_encoding_matches_reference_tokenizer(encoder, vocabulary_name, texts):
    expected = [brute_force.token_ids(vocabulary_name, text, 0)[:-1] for text in texts]
    assert encode_texts(encoder, texts) == expected


def test_plain_words_can_skip_pre_tokenization(encoder, vocabulary_name):
    letters = [
        chr(code_point)
        for code_point in range(0x500)
        if re.match(tokenizer.PLAIN_WORD, chr(code_point))
    ]
    for text in (
        f"{c} a{c}.\n{c}a {c}{c}," for c in [*letters, "\xd7", "\xf7", "\u0130"]
    ):
        assert encode_texts(encoder, [text]) == [
            brute_force.token_ids(vocabulary_name, text, 0)[:-1]
        ]


def test_full_cache_does_not_change_token_ids(encoder, vocabulary_name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 3000)
    for text in [prose(seed % 3, 80) for seed in range(9)]:
        assert encode_texts(encoder, [text]) == [
            brute_force.token_ids(vocabulary_name, text, 0)[:-1]
        ]


@pytest.mark.parametrize("change", ["merged spaces", "prefix space", "added word"])
def test_encoder_matches_custom_tokenizers(change):
    definition = json.loads(
        Path(brute_force.vocabulary_file("byte_bpe_50k.json")).read_text()
    )
    definition["pre_tokenizer"]["add_prefix_space"] = change == "prefix space"
    if change == "merged spaces":
        definition["model"]["vocab"]["ĠĠ"] = 60_000
        definition["model"]["merges"].append(["Ġ", "Ġ"])
    reference = tokenizer.Tokenizer.from_str(json.dumps(definition))
    reference.add_tokens(["hre"] if change == "added word" else [])
    texts = ["One, two.\nThree  ", "", "four"]
    encoder = tokenizer.Encoder(reference.to_str(), np.dtype("<u4"))
    assert encode_texts(encoder, texts) == [
        reference.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("segment", [7, 1 << 19])
def test_ngram_counts_are_independent_of_segment_size_and_batching(
    segment, monkeypatch
):
    ngrams = CharNgrams(2, 4, bits=24)
    texts = [*EDGE_CASE_TEXTS[:5], "Abab  ABAB\n", prose(0, 40)]
    unbatched_buckets = [
        ngrams.count(pa.array([text], pa.string())).buckets for text in texts
    ]
    monkeypatch.setattr(char_ngrams, "_SEGMENT_CHARS", segment)
    rows, buckets, counts = ngrams.count(pa.array(texts))
    for row, text in enumerate(texts):
        padded = re.sub(r"\s+", " ", f" {(text or '').lower()} ")
        expected = Counter(
            ngram for width in (2, 3, 4) for ngram in brute_force.windows(padded, width)
        )
        assert sorted(counts[rows == row]) == sorted(expected.values())
        assert list(buckets[rows == row]) == list(unbatched_buckets[row])


@pytest.mark.parametrize(("k", "n"), [(0, 1), (0, 59), (3, 200), (40, 1000), (5, 5)])
def test_binomial_cdf_and_upper_bound_are_exact(k, n):
    def reference_cdf(p):
        return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))

    assert binomial.cdf(k, n, 0.05) == pytest.approx(reference_cdf(0.05), rel=1e-10)
    upper_bound = binomial.clopper_pearson_upper_bound(k, n, 0.01)
    assert (
        upper_bound == 1
        if k == n
        else reference_cdf(upper_bound) == pytest.approx(0.01, rel=1e-6)
    )


def test_prefix_sums_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 20 END AS key", "id % 7 AS x"
    )
    id_hash = xxhash64("id")
    levels = [col("x"), hash_range_bucket(id_hash, 8)]
    result_df = with_prefix_sum(df, "before", col("x"), col("key"), levels, [id_hash])
    window_expr = (
        "sum(x) OVER (PARTITION BY key ORDER BY x, xxhash64(id)) - x AS before"
    )
    assert_same_rows(result_df, df.selectExpr("*", window_expr))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(200)
    ]
    result_df = connected_components(
        frame(spark, [*edges, (7, 7)], "a bigint, b bigint")
    )
    component_by_node = collect_by_key(result_df, "node", "component")
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert {
        node: expected[component] for node, component in component_by_node.items()
    } == expected
    assert len(set(component_by_node.values())) == len(set(expected.values()))
