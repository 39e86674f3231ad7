"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from wayline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and turns of the best repair, keeping the best edits for each last role."""
    best = {"": (0, "", [])}
    seen = set()

    def offer(options, last, found):
        if last not in options or found[:2] < options[last][:2]:
            options[last] = found

    def follower(last):
        return "assistant" if last == "u" else "user"

    def insert(options):
        for _ in range(3):
            for last, (cost, letters, out) in list(options.items()):
                offer(options, follower(last)[0], (cost + 2, letters + "I", [*out, (follower(last), "")]))

    insert(best)
    for role, text in turns:
        options = {}
        unfit = not text.strip(" \t\n\x0b\x0c\r") or (role, text) in seen
        seen.add((role, text))
        cut = int(not unfit and text.rstrip()[-1] not in ".!?")
        for last, (cost, letters, out) in best.items():
            offer(options, last, (cost + 3, letters + "D", out))
            if not unfit:
                offer(options, follower(last)[0], (cost + cut + 2, letters + "R", [*out, (follower(last), text)]))
                if role[:1] == follower(last)[0] or (role[:1] == "s" and not last):
                    offer(options, role[:1], (cost + cut, letters + "K", [*out, (role, text)]))
        insert(options)
        best = options
    return min((best[last] for last in ("", "a") if last in best), key=lambda found: found[:2])


@pytest.mark.parametrize("block_turns", [conversations.BLOCK_TURNS, 40])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    draw = random.Random(5)
    # Made-up turns with every kind of fault; conversation 0 spans many small blocks.
    chats = {c: [(draw.choice(["system", "user", "assistant", "assistant", "user", "tool"]),
                  draw.choice(["", " \t", "same.", f"cut {draw.random()}", *[f"fine {draw.random()}."] * 5]))
                 for _ in range(300 if c == 0 else draw.randrange(1, 9))] for c in range(40)}
    rows = [(c, t, role, text) for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    repair = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.digest for r in conversations.conversation_digests(repair.turns).collect()}
    for report in repair.reports.collect():
        cost, letters, out = cheapest_repair(chats.pop(report.conv_id))
        assert (report.cost, report.audit, report.gaps) == (cost, letters, 0)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(report.conv_id) == (hashlib.sha256(lines.encode()).hexdigest() if out else None)
    assert not chats


def test_runs_cross_like_single_turns():
    for symbol, length in itertools.product(range(12), (1, 2, 7, 1000)):
        costs = conversations.CLOSING
        for _ in range(length):
            costs = conversations._follow(conversations.power(symbol, 0), costs)
        assert conversations.cross(symbol, length, conversations.CLOSING) == costs


def test_counts_of_odd_turns(spark):
    # Made-up turns: NULLs, a gap, a repeated row, and text in another order than the numbers.
    rows = [(None, None, None, None), (None, 3, "user", "Why?"), (None, 6, "assistant", "So."),
            (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "user", "no end")]
    found = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).reports.collect()}
    assert tuple(found[None])[1:] == (2, 1, 0, 0, 1, 3, "DKK")
    # Deleting a turn and inserting an answer beats relabelling a turn that breaks off only if cheaper.
    assert tuple(found[1])[1:] == (0, 0, 1, 1, 2, 6, "KDR")


def test_no_turns(spark):
    repair = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.reports.count() == repair.turns.count() == 0
    assert conversations.conversation_digests(repair.turns).count() == 0
