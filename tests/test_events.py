"""Tests for ingesting paginated responses from the event API."""

from __future__ import annotations

import json
from random import Random

from tests.support import at, make_df, values
from tillhouse.jobs import events
from tillhouse.operators.events import follow_pull_cursors
from tillhouse.sources.event_pages import REQUEST_SCHEMA


def make_page(
    request_id: int, fetched_at: str, *page_events: dict, status: int = 200
) -> tuple:
    return (
        request_id,
        1,
        None,
        at(fetched_at),
        status,
        json.dumps({"events": page_events}),
    )


def test_ingest_handles_duplicate_and_out_of_order_pages(spark, lake):
    event = {"event_id": 1, "at": "2026-03-01 10:00:00"}
    newer_pages = [
        make_page(
            2, "2026-03-03", event | {"kind": "checkout"}, {"event_id": 2, "at": "soon"}
        )
    ]
    older_pages = [
        make_page(1, "2026-03-02", event | {"kind": "view"}),
        make_page(3, "2026-03-02", status=500),
    ]
    for pages in (newer_pages, older_pages, newer_pages + older_pages):
        events_df = events.ingest(lake, make_df(spark, REQUEST_SCHEMA, pages))
    assert values(events_df, "event_id", "kind", "deliveries") == [(1, "checkout", 2)]
    assert values(lake.table("rejects/events").read(), "reject_reason") == [
        "no_event_time"
    ]
    assert values(lake.table("rejects/event_pages").read(), "reason") == ["http_error"]


def follow_cursors(next_by_cursor: dict) -> tuple:
    """Traverse one pull's cursor chain sequentially, as a reference implementation."""
    visited, cursor = set(), None
    while cursor in next_by_cursor and cursor not in visited:
        visited.add(cursor)
        cursor = next_by_cursor[cursor]
    outcome = (
        "broken"
        if cursor not in visited
        else "loop" if cursor is not None else "complete"
    )
    return (
        outcome,
        cursor,
        len(visited),
        len(visited),
        len(next_by_cursor) - len(visited),
    )


def test_cursor_traversal_matches_sequential_reference(spark):
    rng = Random(3)
    long_chain = [None, *map(str, range(200))]
    pulls = [
        dict(zip(long_chain, [*long_chain[1:], last_cursor]))
        for last_cursor in (None, "77", "lost")
    ]
    for _ in range(200):
        cursors = [None, "", *"abcdef"]
        pulls.append({c: rng.choice(cursors) for c in rng.sample(cursors, 7)})

    edges = [
        (pull_id, *edge)
        for pull_id, next_by_cursor in enumerate(pulls)
        for edge in next_by_cursor.items()
    ]
    edges[50:300] = rng.sample(edges[50:300], 250)
    pages = [
        (
            request_id,
            pull_id,
            cursor,
            at("2026-03-01"),
            200,
            json.dumps({"next": next_cursor, "events": [{}]}),
        )
        for request_id, (pull_id, cursor, next_cursor) in enumerate(edges)
    ]
    expected = [
        (pull_id, *follow_cursors(next_by_cursor))
        for pull_id, next_by_cursor in enumerate(pulls)
    ]
    assert (
        values(follow_pull_cursors(make_df(spark, REQUEST_SCHEMA, pages))) == expected
    )
