"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import sys
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import RankQueue, Vocabulary, decode, encode
from tallyhouse.llm.pre_tokens import split
from tests.llm.support import DOCS_SCHEMA, prose
from tests.support import to_multiset, create_df, collect_records


def build_reference_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_rank_queue_pops_in_order_across_bitmaps():
    ranks = np.r_[
        0, 299_999, 300_000, np.random.default_rng(0).integers(300_000, size=500)
    ]
    queue, popped = RankQueue(300_000), []
    for _ in range(2):
        queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        assert sorted(positions) == sorted([*np.flatnonzero(ranks == rank)] * 2)
        popped.append(rank)
    assert popped == sorted(set(ranks) - {300_000})


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aab ", max_size=60), max_size=5),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, texts):
    all_tokens = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    vocab = Vocabulary({token: rank for rank, token in enumerate(all_tokens)})
    assert vocab.encode(texts).to_pylist() == list(
        map(build_reference_encoder(vocab), texts)
    )


def test_generated_documents_match_tiktoken(
    spark, generated_export, documents, vocabulary
):
    expected = {}
    reference_encode = build_reference_encoder(vocabulary)
    for doc in documents:
        ids = reference_encode(doc["text"])
        texts = (" ".join(map(str, ids)), doc["text"])
        expected[
            doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts)
        ] = 1
    assert to_multiset(queries.token_round_trip(spark, generated_export)) == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "it's  2 o'clock \r\n\n",
        "<|endoftext|>",
        "漢字 😀\x00\x1c\x85 ½",
        "twin",
    ]
    texts += [
        "twin",
        "a" * 9001,
        " " * 5000 + "x",
        prose(0, 2000).replace(" ", ""),
        "=" * 7777,
    ]
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, token_ids string",
        [(None, text, "old") for text in texts],
    )
    rows = collect_records(decode(encode(docs, vocabulary), vocabulary))
    reference_encode = build_reference_encoder(vocabulary)
    assert [row["token_ids"] for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert encode(create_df(spark, DOCS_SCHEMA, []), vocabulary).count() == 0


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_vocab = Vocabulary({bytes([value]): value for value in range(256)}, pattern)
    matched = bytes(build_reference_encoder(byte_vocab)(text)).decode()
    assert set(split(pattern, text)) == set(matched)


def test_recent_unicode_letters_match_tiktoken(vocabulary):
    # Letters added in Unicode 15, 16 and 17. "'s" is a separate pre-token only after a letter.
    texts = [
        f"é{letter}'s 1{letter}2 {letter}"
        for letter in "\U00011f04\U00010d4a\U000323b0"
    ]
    assert vocabulary.encode(texts).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_million_byte_pre_token_round_trips(vocabulary):
    text = "a" * 500_000 + prose(1, 100_000).replace(" ", "")
    assert vocabulary.decode(vocabulary.encode([text])).to_pylist() == [text.encode()]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, None], [-1], [vocabulary.size], [64, 65]]
    df = create_df(spark, "token_ids array<int>", [(ids,) for ids in token_id_lists])
    decoded = [row["decoded"] for row in collect_records(decode(df, vocabulary))]
    assert decoded == [None, b"", None, None, None, b"ab"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
