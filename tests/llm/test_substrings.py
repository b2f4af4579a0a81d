import random

import pyarrow as pa
import pytest

from platebook.llm.substrings import (
    _hashed_twice,
    _pack_windows_by_shard,
    remove_repeated_passages,
)
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    in_order,
    generate_text,
    collect_checked_records,
    to_sorted_tuples,
    split_words,
)


def dedup_substrings_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_windows(doc_id, words):
        return [
            tuple(words[i : i + window])
            for i in range(len(words) - window + 1)
            if doc_id is not None
        ]

    min_doc_ids, result = {}, []
    for doc_id, text in rows:
        for passage in get_windows(doc_id, split_words(text)):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, passage in enumerate(get_windows(doc_id, words))
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return in_order(result)


@pytest.mark.parametrize("window", [1, 6, 50])
def test_remaining_words_match_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(70))) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 9)} {passage}\n{generate_text(rng, 9)}\t{passage}"
        for _ in range(20)
    ]
    texts += [
        *BLANK_TEXTS,
        long_text,
        f"{passage} {long_text[200_000:]}",
        "echo " * 300,
        "echo " * 49,
        "echo " * 200,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    rows += [
        rows[45],
        min(rows[40:60]),
        (None, passage),
        (max(rows[40:60])[0], generate_text(rng, 90)),
    ]
    result = collect_checked_records(
        remove_repeated_passages(make_corpus(spark, rows), window),
        "removed",
        "n_removed",
    )
    actual = in_order(
        (row["doc_id"], row["n_removed"], split_words(row["text"])) for row in result
    )
    assert actual == dedup_substrings_brute_force(rows, window)


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, " a b c x d e f x x x x "),
        (2, "Start\ta b c d e f\n\nEnd a b  c"),
        (3, None),
    ]
    result = collect_checked_records(
        remove_repeated_passages(make_corpus(spark, rows), window=3),
        "removed",
        "n_removed",
    )
    assert to_sorted_tuples(result, "doc_id", "text", "removed") == [
        (*rows[0], []),
        (2, "Start\n\nEnd", [{"start": 1, "end": 7}, {"start": 8, "end": 11}]),
        (3, None, []),
    ]


def test_repeated_window_in_a_batch_is_sent_to_its_shard_once():
    docs = pa.record_batch(
        {"doc_id": [*range(900), *[0] * 900], "text": ["echo " * 20] * 1800}
    )
    packed_windows = pa.table(_pack_windows_by_shard(docs, window=3, shards=9))
    sizes = [(row["known"], len(row["hash"])) for row in packed_windows.to_pylist()]
    assert [size for known, size in sizes if not known] == [1]
    assert max(sizes)[1] < 150


def test_windows_with_colliding_hashes_rarely_share_a_shard(monkeypatch):
    def hash_with_collisions(texts, window):
        hashes, routing_hashes, counts = _hashed_twice(texts, window)
        assert not set(hashes) & set(routing_hashes)
        return hashes * 0, routing_hashes, counts

    def get_shard(text):
        return _pack_windows_by_shard(
            pa.record_batch({"doc_id": [1], "text": [text]}), window=3, shards=1000
        )["shard"].item()

    monkeypatch.setattr("platebook.llm.substrings._hashed_twice", hash_with_collisions)
    assert len({get_shard(f"one two {i}") for i in range(100)}) > 90
    assert get_shard("one two three") == get_shard(" one\ttwo\nthree")


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
