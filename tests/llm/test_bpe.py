import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from churnlens.llm import bpe, queries
from tests.llm.texts import to_multiset

FRAGMENTS = [
    *"aaeeinst019 '.!-=\n\t\r\x00\x1c\x85\u00a0\u2003\u3000é€中\U0001f600²\u0378\u1c89\ua7ce\U000323b0",
    *[
        "  ",
        " the",
        "'s",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|endoftext",
        "=====",
        "0000",
        "\n\n\n",
        "ing",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def test_encode_matches_reference_tokenizer_and_round_trips(
    frame, odd_pairs, vocabulary, library
):
    rng = random.Random(0)
    pairs = odd_pairs + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 40)))
        for doc_id in range(100, 4000)
    ]
    rows = bpe.encode(frame(pairs), vocabulary, round_trip=True).collect()
    texts = [(doc_id, text or "") for doc_id, text in pairs]
    expected = (
        (doc_id, text, *library.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    )
    assert to_multiset(
        (row.doc_id, row.decoded, *row.ids) for row in rows
    ) == to_multiset(expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(1)
    candidate_ids = [50256, 60000] * 50 + [*range(256), *rng.sample(range(50256), 256)]
    sequences = [rng.choices(candidate_ids, k=length) for length in range(200)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == expected | {
        -1: "",
        -2: "a",
    }


def test_encode_handles_empty_input_and_null_text(frame, no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).count() == 0
    assert tuple(
        bpe.encode(frame([(1, None)]), vocabulary, round_trip=True).first()
    ) == (1, [], "")


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_query_matches_reference_tokenizer(spark, sample_dir, library):
    rows = (
        queries.token_digests(spark, sample_dir)
        .join(queries.read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    for row, encoding in zip(
        rows, library.encode_batch([row.text for row in rows], add_special_tokens=False)
    ):
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, encoding.ids)), row.text)
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(encoding.ids),
            *digests,
        ]
