"""An order's events in their own order, whatever order they arrive in.

Events are kept in parts of bounded size, each with the order's state before its first event. A late event is put in
its place and the order is replayed from there, but only until its state equals the one stored before a later part: what
follows can't change then. The result is the difference: status changes that now happen, and earlier ones taken back.

Times are microseconds, so that states and events are plain JSON values.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable
from typing import NamedTuple

from bloomcart.operators.payments import RESTOCK_STATUSES

PART_EVENTS = 256


class State(NamedTuple):
    status: str
    paid_at: int | None
    payment_ref: str | None
    awb: str | None


class Event(NamedTuple):
    """A payment notification (``kind`` paid, failed or refunded) or a back-office edit (``kind`` admin)."""
    ts: int
    event_id: int
    source: str
    kind: str
    payment_ref: str | None
    status: str | None
    awb: str | None


class Change(NamedTuple):
    """A status change that an event causes (``sign`` 1), or no longer causes (-1)."""
    event_id: int
    source: str
    from_status: str
    to_status: str
    restock: bool
    sign: int


def apply_event(state: State, event: Event, payment_method: str | None) -> tuple[State, bool]:
    """The state after ``event``, and whether it returns the order's units to stock."""
    if event.kind == "admin":
        status = state.status if event.status is None else event.status
        paid_at = event.ts if event.status == "paid" and state.paid_at is None else state.paid_at
        awb = state.awb if event.awb is None else event.awb or None
        return State(status, paid_at, state.payment_ref, awb), status in RESTOCK_STATUSES and state.status not in RESTOCK_STATUSES
    ref = state.payment_ref if event.payment_ref is None else event.payment_ref
    if event.kind == "paid" and state.status == "pending":
        return State("paid", event.ts, ref, state.awb), False
    if event.kind == "failed" and state.status == "pending" and payment_method == "card":
        return state._replace(status="cancelled"), True
    if event.kind == "refunded" and state.status != "refunded":
        return state._replace(status="refunded", payment_ref=ref), True
    return state, False


def _outcome(before: State, after: State, restock: bool) -> list | None:
    return [before.status, after.status, restock] if restock or before != after else None


def add_events(load: Callable[[int], dict | None], save: Callable[[int, dict], None], events: Iterable[Event], stored: State,
               payment_method: str | None) -> tuple[State, int, list[Change]] | None:
    """Put ``events`` among the known ones of an order and return its state now, its number of restocks and the
    differences; None if all events were known. ``stored`` is the order's state before any event.

    ``load`` and ``save`` read and write the order's parts by number. Part 0 also lists where the later ones start."""
    first = load(0) or {"before": stored, "events": [], "later": [], "now": stored, "restocks": 0}
    starts = [tuple(start) for start, _ in first["later"]]
    waiting: dict[int, dict] = {}
    for event in events:
        waiting.setdefault(bisect_right(starts, event[:3]), {})[event[:3]] = event

    changes, later, state, place, last = [], list(first["later"]), None, 0, len(starts)
    grown, added = False, 0  # whether any event is new; parts made by splitting others
    while place <= last:
        if state is None:  # go on at the next part that gets events
            place = min((p for p in waiting if p >= place), default=last + 1)
            if place > last:
                break
        part = first if place == 0 else load(first["later"][place - 1][1])
        known = {(ts, event_id, source) for ts, event_id, source, *_ in part["events"]}
        new = [[*event, None] for key, event in waiting.pop(place, {}).items() if key not in known]
        grown = grown or bool(new)
        before = State(*part["before"])
        if not new and (state is None or state == before):
            state, place = None, place + 1
            continue
        state = before if state is None else state
        rows, states = sorted(part["events"] + new, key=lambda row: row[:3]), []
        for row in rows:
            states.append(state)
            state, restock = apply_event(state, Event(*row[:7]), payment_method)
            outcome = _outcome(states[-1], state, restock)
            if outcome != row[7]:
                changes += [Change(row[1], row[2], *was, sign) for was, sign in ((row[7], -1), (outcome, 1)) if was]
                row[7] = outcome

        size = PART_EVENTS if len(rows) > 2 * PART_EVENTS else len(rows)
        part["before"], part["events"] = states[0], rows[:size]
        if place:
            save(first["later"][place - 1][1], part)
        for start in range(size, len(rows), size):
            number = len(later) + 1
            later.insert(place + added, [rows[start][:3], number])
            save(number, {"before": states[start], "events": rows[start:start + size]})
            added += 1
        place += 1
        if place > last:
            first["now"] = state
    if not grown:
        return None
    first["later"] = later
    first["restocks"] += sum(change.sign for change in changes if change.restock)
    save(0, first)
    return State(*first["now"]), first["restocks"], changes
