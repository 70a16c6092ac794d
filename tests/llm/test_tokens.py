import json

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfroute.cli import main
from shelfroute.llm.__main__ import JOBS
from shelfroute.llm.encoding import get_default_tokenizer_path, broadcast_encoder
from shelfroute.llm.tokens import count_tokens, token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample,
    with_clashing_columns,
)
from tests.support import executed_plan, read_published, rows

FRAGMENTS = [
    *" \n\t\r.'<aé1的\u00a0\u2581\u0301\u3000",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def make_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_per_text(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    ("name", "by_ranks"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_splitting_texts_preserves_token_ids(spark, name, by_ranks):
    path = get_default_tokenizer_path().with_name(name)
    encoder = broadcast_encoder(spark, path, by_ranks=by_ranks)()
    reference_encode = make_reference_encoder(path)
    assert encoder.separators == (b" " if path.suffix == ".model" else b" \n")

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def check(texts):
        expected = list(map(reference_encode, texts))
        assert encode_per_text(encoder, texts) == expected
        assert encoder.lengths(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    check()
    assert encode_per_text(encoder, EDGE_CASE_TEXTS[1:]) == list(
        map(reference_encode, EDGE_CASE_TEXTS[1:])
    )


def test_rank_based_merging_matches_reference_on_all_supported_characters(spark):
    chars = map(chr, [*range(0x600), *range(0x2000, 0x2100)])
    texts = [f"a{c}b {c}{c} 1{c}'s .{c}\n\n{c}" for c in chars]
    encoder = broadcast_encoder(spark, None, by_ranks=True)()
    assert encode_per_text(encoder, texts) == list(
        map(make_reference_encoder(get_default_tokenizer_path()), texts)
    )


def test_prepend_normalizer_disables_text_splitting(spark, tmp_path):
    spec = json.loads(get_default_tokenizer_path().read_bytes())
    path = tmp_path / "marking.json"
    path.write_text(
        json.dumps(spec | {"normalizer": {"type": "Prepend", "prepend": "#"}})
    )
    encoder = broadcast_encoder(spark, path)()
    assert encoder.separators == b""
    assert encode_per_text(encoder, ["a b\nc"]) == [
        make_reference_encoder(path)("a b\nc")
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_reference_on_edge_case_and_long_texts(spark, name):
    path = get_default_tokenizer_path().with_name(name)
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), "字" * 20_000, " " * 20_000]
    counts = count_tokens(make_documents_df(spark, texts), path, batch_bytes=64)
    reference_encode = make_reference_encoder(path)
    assert rows(counts) == [
        (i, len((text or "").encode()), len(reference_encode(text or "")))
        for i, text in enumerate(texts)
    ]


def test_sample_counts_match_reference_without_shuffle(spark, sample_dir):
    reference_encode = make_reference_encoder(get_default_tokenizer_path())
    expected_counts = {
        row["doc_id"]: len(reference_encode(row["text"]))
        for row in sample(sample_dir, "documents")
    }
    counts = token_counts(spark, sample_dir)
    assert "Exchange" not in executed_plan(counts)
    assert rows(counts, "doc_id", "n_tokens", "over_limit") == sorted(
        (doc_id, n, n > 1024) for doc_id, n in expected_counts.items()
    )


def test_cli_publishes_token_counts(spark, sample_dir, output_dir):
    main(["token_counts", "--data", sample_dir, "--output", output_dir], spark, JOBS)
    n_docs = len(sample(sample_dir, "documents"))
    assert (
        read_published(spark, output_dir, "token_counts").filter("n_tokens > 0").count()
        == n_docs
    )


def test_edge_case_inputs(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, ["a b", "a b", None], ids=[1, 1, None])
    )
    assert rows(count_tokens(docs)) == [(1, 3, 2), (1, 3, 2), (None, 0, 0)]
    assert rows(count_tokens(docs.limit(0))) == []
    # Synthetic input containing an invalid UTF-8 byte.
    assert rows(count_tokens(spark.sql("SELECT 1 doc_id, string(X'FF') text"))) == [
        (1, 3, 1)
    ]
