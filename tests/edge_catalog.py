"""A small hand-made catalog that reaches the lenient branches of every rule.

All records, tags and dates are invented for the tests.
"""

import json

EDGE_CATALOG = {
    "categories": [
        {"id": "worlds", "name": "Worlds", "records": [
            {"id": "w1", "title": "Amber", "summary": "Trade hub", "body": "Tariff is 5% flat",
             "level": "LEVEL-2", "tags": ["trade", "hub"], "date": "SE 2200"},
            {"id": "w2", "title": "Basalt", "summary": "ECHO site", "body": "a<b & \"c\"",
             "level": "LEVEL-5", "tags": ["hub", "ruin"], "date": "unknown"},
            {"id": "w3", "title": "Cinder", "summary": "Dry", "body": "Nothing here",
             "level": "LEVEL-4", "tags": [], "date": "SE 2100"}]},
        {"id": "people", "name": "People", "records": [
            {"id": "p1", "title": "Dara", "summary": "Pilot", "body": "Heard an echo",
             "level": "LEVEL-5", "tags": ["hub", "trade"], "date": "SE 2200"},
            {"id": "p2", "title": "Eli", "summary": "Clerk", "body": "Files"},
            {"id": "p3", "title": "Fen", "summary": "Scout", "body": "Maps",
             "level": "LEVEL-7", "tags": ["Hub", "Echo"], "date": "12345"},
            {"id": "p4", "title": "Gale", "summary": "Cook", "body": "Soup",
             "level": "LEVEL-X", "tags": ["hub", "hub"], "date": "BC 300"}]},
        {"id": "empty", "name": "Empty", "records": []},
        {"id": "sites", "name": "Sites", "records": [
            {"id": "s1", "title": "Harbor", "summary": "Dock", "body": "작은 항구",
             "level": "LEVEL-4", "tags": ["hub"], "date": "2301-2305"},
            {"id": "s2", "title": "Inlet", "summary": "Cove", "body": "Quiet",
             "level": "LEVEL-1", "tags": ["ruin", "hub"], "date": "SE 2100"},
            {"id": "s3", "title": "Jetty", "summary": "Pier", "body": "Long",
             "level": "LEVEL-4b", "tags": ["pier"], "date": "0000"},
            {"id": "s4", "title": "Keep", "summary": "Fort", "body": "Tall",
             "level": "LEVEL-5", "tags": ["fort"], "date": ""}]},
    ]
}

CATALOG_ORDER_IDS = ["w1", "w2", "w3", "p1", "p2", "p3", "p4", "s1", "s2", "s3", "s4"]


def catalog_files_rows():
    """One delivery row holding the edge catalog."""
    import datetime as dt

    return [(1, "incoming/catalog/edge.json", dt.datetime(2026, 1, 2), json.dumps(EDGE_CATALOG))]


def records_rows():
    """The edge catalog flattened: the declared record columns with catalog positions."""
    rows = []
    for cpos, cat in enumerate(EDGE_CATALOG["categories"]):
        for rpos, r in enumerate(cat["records"]):
            rows.append((
                r["id"], r.get("title"), r.get("summary"), r.get("body"), r.get("level"),
                r.get("tags"), r.get("date"), cat["id"], cat["name"], cpos, rpos,
            ))
    return rows


def categories_rows():
    return [(c["id"], c["name"], i) for i, c in enumerate(EDGE_CATALOG["categories"])]
