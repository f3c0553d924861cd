from collections import Counter

import numpy as np

from shelfmatch.llm.shards import CountLookup, Shards


def test_step_count_grows_with_shard_count():
    actual = [
        Shards.at_least(shard_count, 100) for shard_count in (1, 100, 101, 30_000_000)
    ]
    assert actual == [Shards(1, 1), Shards(100, 1), Shards(11, 2), Shards(75, 4)]


def test_shard_fan_in_is_bounded_for_hot_key():
    shards = Shards(fan_out=20, steps=3)
    hot_key_lookup = CountLookup().of(np.array([2**63 + 5], np.uint64))
    requester_ids = [
        partition << 33 | row for partition in range(800) for row in range(10)
    ]
    for step in range(shards.steps):
        requests_per_shard = Counter(
            shards.address(requester_id, hot_key_lookup, step)["shard"][0].as_py()
            for requester_id in requester_ids
        )
        assert max(requests_per_shard.values()) <= 2 * shards.fan_out
        requester_ids = list(requests_per_shard)
    assert requester_ids == [20**3 // 2]
