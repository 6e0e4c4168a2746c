"""Source mixing: the rule against dealing one block at a time, and the words that a mix takes."""

import heapq

import numpy as np
import pyarrow as pa
import pytest

from dichot.llm.mixing import apportion, mix, target_words, word_counts


def test_blocks_go_to_the_highest_quotient():
    rng = np.random.default_rng(1)
    for _ in range(30):
        targets = rng.integers(1, 40, 5).astype(float)
        limits = rng.integers(2, 30, 5).astype(float)
        blocks = int(min(limits.sum(), rng.integers(1, 80)))
        heap, given, dealt = [(-t, i) for i, t in enumerate(targets)], [0] * 5, []
        heapq.heapify(heap)
        while len(dealt) < blocks:
            _, i = heapq.heappop(heap)
            dealt.append(i)
            given[i] += 1
            if given[i] < limits[i]:
                heapq.heappush(heap, (-targets[i] / (2 * given[i] + 1), i))
        deal = apportion(targets, limits, blocks)
        assert deal.quotas.tolist() == given
        for i in range(5):
            places = [k for k, source in enumerate(dealt) if source == i]
            assert np.abs(deal.before(i, np.arange(given[i])) - places).max(initial=0) <= 1  # equal quotients may round apart


def test_targets_above_the_limit_go_to_the_others():
    found = target_words(np.array([10, 100, 100, 0]), np.array([3.0, 1.0, 2.0, 1.0]), 210, 2)
    assert found == pytest.approx([20, 190 / 3, 380 / 3, 0])


def test_word_counts_stop_at_text_borders():
    assert word_counts(pa.array(["a b", "", None, "c", "d\te ", " \n", "é漢 f"])).tolist() == [2, 0, 0, 1, 2, 0, 2]


def test_a_mix_takes_near_its_targets(spark):
    rows = [(i, "w " * (7 * i % 90), "abc"[i % 3]) for i in range(300)]
    rows += [(1000, None, "a"), (1001, "", None), (None, "x y", None), (7, "again", "b"), (7, "again", "b"), (8, "left out", "z")]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id bigint, text string, source string, size int, place string")
    weights = {"a": 3, "b": 1, "c": 2, None: 1}
    found = mix(docs.repartition(4), weights, block=4, shard=100).collect()
    again = mix(docs.repartition(7), weights, block=4, shard=100).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    assert len(found) == len(rows)
    shards = {}
    for source in weights:
        own = [r for r in found if r["source"] == source]
        taken = [sum(s["words"] for s in r["spans"]) for r in own]
        assert abs(sum(taken) - own[0]["target"]) <= 4
        assert all(t <= 2 * r["size"] for t, r in zip(taken, own))
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        for r in own:
            for s in r["spans"]:
                assert 0 <= s["first"] and s["words"] > 0 and s["first"] + s["words"] <= r["size"]
                shards[s["shard"]] = shards.get(s["shard"], 0) + s["words"]
    assert all(abs(words - 400) <= 12 for shard, words in shards.items() if shard != max(shards))
    assert [r["spans"] for r in found if r["source"] == "z"] == [[]]


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id bigint, text string, source string"), {"a": 1}).count() == 0
