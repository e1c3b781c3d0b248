-- Each pull walked page by page from its first.
WITH RECURSIVE answers AS (
    SELECT pull_id, page_cursor, page.next AS wanted, coalesce(len(page.events), 0) AS events
    FROM good_pages
    QUALIFY 1 = row_number() OVER (PARTITION BY pull_id, page_cursor
        ORDER BY fetched_at DESC, request_id DESC)
),
walk AS (
    SELECT pull_id, wanted, []::VARCHAR[] AS visited, events FROM answers WHERE page_cursor IS NULL
    UNION ALL
    SELECT w.pull_id, a.wanted, list_append(visited, w.wanted), w.events + a.events
    FROM walk w JOIN answers a ON a.pull_id = w.pull_id AND a.page_cursor = w.wanted
    WHERE NOT list_contains(visited, w.wanted)
),
ends AS (SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY pull_id))
SELECT pull_id,
    CASE WHEN visited IS NOT NULL AND wanted IS NULL THEN 'complete'
        WHEN list_contains(visited, wanted) THEN 'loop' ELSE 'broken' END AS outcome,
    wanted AS resume_cursor, coalesce(len(visited) + 1, 0) AS pages_walked,
    coalesce(events, 0) AS events_seen,
    (SELECT count(*) FROM answers a WHERE a.pull_id = p.pull_id) - pages_walked AS pages_unreached
FROM (SELECT DISTINCT pull_id FROM api_pages) p LEFT JOIN ends USING (pull_id)
