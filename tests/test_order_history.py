"""Events of an order added in any order and split must equal one replay in their own order. All events are made up."""

import json
import random

import pytest

from bloomcart.streaming import order_history
from bloomcart.streaming.order_history import Event, State, add_events, apply_event


def made_up_events(rng, n):
    events = []
    for i in range(n):
        kind = rng.choice(["paid", "failed", "refunded", "admin", "admin"])
        admin = kind == "admin"
        events.append(Event(rng.randrange(n), i, "admin" if admin else "payment", kind, None if admin else rng.choice([None, f"r{i}"]),
                            rng.choice([None, "pending", "paid", "cancelled", "refunded", "shipped"]) if admin else None,
                            rng.choice([None, "", f"a{i}"]) if admin else None))
    return events


def replayed(events, state, method):
    changes = []
    for event in sorted(events, key=lambda e: e[:3]):
        before = state
        state, restock = apply_event(state, event, method)
        if restock or state != before:
            changes.append((event.event_id, event.source, before.status, state.status, restock))
    return state, changes


@pytest.mark.parametrize("part_events", [1, 3, 256])
@pytest.mark.parametrize("seed", range(40))
def test_any_arrival_order_equals_one_replay(monkeypatch, part_events, seed):
    monkeypatch.setattr(order_history, "PART_EVENTS", part_events)
    rng = random.Random(seed)
    events, method = made_up_events(rng, rng.choice([3, 40, 120])), rng.choice(["card", "cod"])
    stored = State("pending", None, None, None)
    arrivals = events + rng.sample(events, len(events) // 3)
    rng.shuffle(arrivals)
    parts, seen, standing = {}, [], []
    while arrivals:
        size = rng.randrange(1, 20)
        batch, arrivals = arrivals[:size], arrivals[size:]
        result = add_events(lambda n: json.loads(parts[n]) if n in parts else None, lambda n, part: parts.update({n: json.dumps(part)}),
                            batch, stored, method)
        if not set(batch) - set(seen):
            assert result is None
            continue
        seen += batch
        state, restocks, changes = result
        for change in changes:  # a change is taken back before another one of its event holds
            standing.append(change[:5]) if change.sign > 0 else standing.remove(change[:5])
        expected_state, expected = replayed(set(seen), stored, method)
        assert state == expected_state and sorted(standing) == sorted(expected)
        assert restocks == sum(change[-1] for change in expected)
    assert all(len(json.loads(part)["events"]) <= 2 * part_events for part in parts.values())


def test_late_event_reads_only_parts_that_change():
    parts, read = {}, []

    def load(number):
        read.append(number)
        return json.loads(parts[number]) if number in parts else None

    events = [Event(10 * i, i, "admin", "admin", None, "shipped", None) for i in range(5000)]
    add_events(load, lambda n, part: parts.update({n: json.dumps(part)}), events, State("pending", None, None, None), "card")
    read.clear()
    _, _, changes = add_events(load, lambda n, part: parts.update({n: json.dumps(part)}),
                               [Event(25_001, 9999, "admin", "admin", None, "cancelled", None)], State("pending", None, None, None), "card")
    assert [change.to_status for change in changes] == ["cancelled", "shipped"] and len(read) <= 3
