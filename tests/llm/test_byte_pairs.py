"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
from random import Random

import pytest
from tokenizers import Tokenizer

from bandwatch.llm.byte_pairs import decode_ids, encode_texts
from bandwatch.llm.vocabulary import Vocabulary
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = Random(1)
    fragments = [
        *"'''   stmdST1½é語🌡.!\n\t\r\0\x1c\x85\xa0\u2028\u0301",
        "re",
        "ve",
        "ll",
        "l",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|", "endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 14)) for n in range(6_000)),
    ]
    texts += [
        pattern * n
        for pattern in ("a", "ab", "-", "0", " ")
        for n in (*range(2, 20), 50_001)
    ]
    texts.append(prose(rng, 100_000))
    code_points = [cp for cp in range(0, 0x32000, 3) if not 0xD800 <= cp < 0xE000]
    texts += [
        "".join(f"{chr(cp)}'s" for cp in code_points[start::50]) for start in range(50)
    ]
    corpus = with_conflicting_columns(documents(spark, enumerate(texts)))

    encoded = encode_texts(corpus, vocabulary)
    actual = collect_sorted_rows(
        decode_ids(encoded, vocabulary, carry=["doc_id", "ids"])
    )
    texts = [text or "" for text in texts]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    for (_, ids, decoded), text, encoding in zip(actual, texts, expected, strict=True):
        assert (ids, decoded) == (encoding.ids, text)
    assert get_executed_plan(encoded).count("Exchange") == get_executed_plan(
        corpus
    ).count("Exchange")


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = Random(2)
    ids = [*range(120, 260), *rng.sample(range(50_000), 100), 50_256, 50_257, 99_999]
    sequences = [rng.choices(ids, k=n % 9) for n in range(500)]
    rows = enumerate([*sequences, None, [None, -1, 64]])
    df = spark.createDataFrame(rows, "doc_id INT, ids ARRAY<INT>")
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert [
        text for _, text in collect_sorted_rows(decode_ids(df, vocabulary))
    ] == expected


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(
    spark, vocabulary, library
):
    invalid_df = spark.range(2).selectExpr(
        "cast(NULL AS LONG) doc_id", "string(X'61FF') text"
    )
    assert (
        collect_sorted_rows(encode_texts(invalid_df, vocabulary))
        == [(None, library.encode("a�").ids)] * 2
    )
    assert collect_sorted_rows(
        encode_texts(documents(spark, [(1, None)]), vocabulary)
    ) == [(1, [])]
    assert decode_ids(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary.read(get_tokenizer_path("word_bpe_49k.json"))
