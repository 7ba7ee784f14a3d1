from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm.arrays import rebatch_by_bytes, tokenize_lowercase, rebatch_by_key
from tests.llm.texts import split_words

TEXTS = st.lists(st.text("aAbé\0 \t\n\x1c", max_size=40), min_size=1, max_size=12)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS, st.integers(1, 5), st.integers(1, 600))
def test_rebatch_by_bytes_preserves_rows_and_ignores_input_batch_size(
    texts, batch_size, byte_limit
):
    table = pa.table({"text": texts})
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(table.to_batches(batch_size), byte_limit)
    ]
    assert sum(batches, []) == texts
    assert batches == [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(table.to_batches(), byte_limit)
    ]


@deterministic_settings
@given(st.lists(st.integers(-3, 3), min_size=1).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            pa.table({"key": keys}).to_batches(batch_size), "key"
        )
    ]
    assert sum(batches, []) == keys and all(
        first[-1] < second[0] for first, second in pairwise(batches)
    )


@deterministic_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_lowercase(pa.array(["skipped", *texts])[1:])
    decoded = [word.decode() for word in words.strings().to_pylist()]
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == [
        split_words(text, True) for text in texts
    ]
    assert (
        len(set(decoded))
        == len(set(words.hashes()))
        == len(set(zip(decoded, words.hashes())))
    )
