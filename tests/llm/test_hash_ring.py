import random
import zlib
from collections import Counter, defaultdict, deque

import pytest

from exam_analytics.llm.hash_ring import _taken, assign_shards

from .corpus import documents, odd_rows


def shares(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [len(slots[k]) for k in range(24)]


@pytest.mark.parametrize("rows", [
    [(i, f"text {i % 50}") for i in range(3000)] + odd_rows(),
    [(7, "one id for all")] * 1000 + [(i, None) for i in range(500)],
    [(i, "few") for i in range(5)],
    [],
])
def test_counts_differ_by_one_at_most(spark, rows):
    got = assign_shards(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    counts = shares(got)
    assert max(counts) - min(counts) <= 1
    key = lambda pair: str(pair)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=key) == sorted(
        ((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows),
        key=key)


def test_rows_stay_at_home_while_there_is_room_and_else_go_clockwise(spark):
    docs = documents(spark, [(i % 700, f"text {i}") for i in range(2000)] + [(5, "hot")] * 900)
    got = assign_shards(docs, 7).collect()
    homes, counts = Counter(r.home for r in got), Counter(r.shard for r in got)
    for shard in range(7):
        stayed = sum(r.home == r.shard == shard for r in got)
        assert stayed == min(homes[shard], counts[shard])


def test_ranges_equal_a_walk_around_the_ring(spark):
    rng = random.Random(4)
    shards = [rng.randrange(4) for _ in range(40)]
    over = [rng.randrange(6) if shard < 2 else 0 for shard in shards]
    free = [0, 0, sum(over) // 3, sum(over) - sum(over) // 3]
    places = spark.createDataFrame(list(zip(range(40), shards, over)),
                                   "place int, shard int, over bigint")
    got = {}
    for r in _taken(places, [100] * 4, free).collect():
        got |= {low: (r.shard, r.next_slot + low - r.low) for low in range(r.low, r.high)}

    room, waiting, expected, number = list(free), deque(), {}, 0
    for at in [*range(40), *range(40)]:
        for _ in range(over[at] if number < sum(over) else 0):
            waiting.append(number)
            number += 1
        while waiting and room[shards[at]]:
            expected[waiting.popleft()] = shards[at], 100 - room[shards[at]]
            room[shards[at]] -= 1
    assert got == expected and len(got) == sum(over)


def test_few_rows_leave_their_shard_when_one_is_added(spark):
    docs = documents(spark, [(i, "x") for i in range(20_000)])
    before = {r.doc_id: r.shard for r in assign_shards(docs, 24).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, 25).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.1 * len(before)
