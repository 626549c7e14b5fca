"""The trie of conversations against one built in memory, from made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerworks.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_matches_a_trie_in_memory(spark):
    """400 conversations: a third of them copies of one, most with a common start, one long and one without turns."""
    dice = random.Random(7)
    conversations = {i * 50: [("system", "Be brief.")] * (i % 4 > 0) + [
        (dice.choice(["user", "assistant", ""]), dice.choice(["yes", "no", "", "é 😀"])) for _ in range(i % 6)]
        for i in range(398)}
    conversations |= {i * 50: [("system", "Be brief."), ("user", "Hello"), ("assistant", "Hi")] for i in range(0, 398, 3)}
    conversations |= {5: [("user", str(i // 2)) for i in range(3000)], 7: []}
    rows = [(c, turn if turn else None, role or None, text or None, "clash")
            for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    dice.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    wanted = plain_trie(conversations)
    assert len(found) == len(wanted) and set(found) == wanted


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "a", "")], SCHEMA)
    assert sorted(r.depth for r in prefix_trie(turns).collect()) == [0, 1, 2]
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_hands_over_in_order_when_it_spills():
    dice = random.Random(3)
    queue, waiting = SpillingQueue(held=20), defaultdict(list)
    for key in range(500):
        assert sorted(queue.pop_for((key,))) == sorted(waiting.pop(key, []))
        for _ in range(dice.randrange(5)):
            item = (key + dice.randrange(1, 60), dice.random())
            queue.push(item)
            waiting[item[0]].append(item)
    assert queue.spilled
