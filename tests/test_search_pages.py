import json

from lineloom.jobs.maintenance import SearchPageLoader
from tests.odd_tables import JSON_INJECTION_PAGE, PAGES_WITH_DUPLICATE_KEYS
from tests.support import timestamp_at, collect_multiset, make_df, values

# Synthetic responses, each with a single defect.
UNREADABLE_PAGES = [
    None,
    "",
    "<html>busy</html>",
    '{"error": {"code": "Throttled"}}',
    '{"value": null}',
    '{"value": {"id": "x"}}',
    '{"value": "[]"}',
    '{"Value": [{"id": "x"}]}',
    '{"value": [{"id": "x"}, {"id": "y',
    '{"value": [{"id": "x"}]',
    '{"value": [{"id": "x"}]} trailing',
    '{"value": [{"id": "x"}]}]}',
    '{"value": [{"id": "x"}]},{"value": []}',
    '{"value": [{"id": "x"}]}{"value": []}',
    '[{"value": [{"id": "x"}]}]',
    "{'value': [{'id': 'x'}]}",
    '{"value": [{"id": "x", "score": NaN}]}',
    '{"value": [{"id": "x"},]}',
    '{"value": [{"id": "x\ny"}]}',
    JSON_INJECTION_PAGE,
]


def load(spark, store, bodies):
    pages = [(index, "k", timestamp_at(), body) for index, body in enumerate(bodies)]
    loader = SearchPageLoader(spark, store)
    loader.rebuild(make_df(spark, pages, "search_pages"))
    return loader


def test_malformed_pages_are_quarantined_and_yield_no_hits(spark, store):
    loader = load(spark, store, UNREADABLE_PAGES)
    assert loader.entities.read().isEmpty()
    quarantined = collect_multiset(loader.quarantine.read(), "problem", "raw")
    assert quarantined == {("unreadable_page", body): 1 for body in UNREADABLE_PAGES}


def test_invalid_items_are_quarantined_without_rejecting_page(spark, store):
    items = [7, None, {"id": None}, '{"id": "only text"}', {"id": ""}]
    body = f" {json.dumps({'offset': '?', 'value': items})}\n"
    loader = load(spark, store, [body, '{"value": []}'])
    assert collect_multiset(loader.entities.read(), "guid") == {("",): 1}
    quarantined = collect_multiset(loader.quarantine.read(), "position", "problem")
    assert quarantined == {(position, "hit_without_id"): 1 for position in range(4)}


def test_keeps_latest_hit_even_with_missing_fields(spark, store):
    older_hits = [{"id": "x", "entityType": "t", "name": "old"}]
    newer_hits = [{"id": "x", "name": "first"}, {"id": "x", "name": "é\n", "more": [1]}]
    loader = load(
        spark, store, [json.dumps({"value": hits}) for hits in (older_hits, newer_hits)]
    )
    assert collect_multiset(loader.entities.read()) == {
        ("x", None, None, "é\n", timestamp_at(), 3): 1
    }


def test_duplicate_json_keys_do_not_invalidate_hit_or_page(spark, store):
    loader = load(spark, store, PAGES_WITH_DUPLICATE_KEYS)
    assert values(loader.entities.read(), "guid") == ["a1", "a2", "b1"]
    assert loader.quarantine.read().isEmpty()


def test_distinguishes_objects_from_strings_despite_escape_sequences(spark, store):
    body = r'{"value": [{"id": "a\\"}, "{\u0022id\u0022: 1}", {"id": "\"\\u0022"}]}'
    assert values(load(spark, store, [body]).entities.read(), "guid") == [
        '"\\u0022',
        "a\\",
    ]
