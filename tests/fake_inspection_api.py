"""A made-up stand-in for the paged inspection API, served from a local JSON file.

The endpoint is a path to a JSON file: {"rows": [[27 fields], ...], "fail_offsets": [...],
"short_offsets": [...], "count_status": 200}.  Nothing here is real data.
"""

from __future__ import annotations

import csv
import io
import json

from platewatch.schema import SOURCE_COLUMNS


def fetch(url: str, params: dict[str, str], headers: dict[str, str]) -> tuple[int, str]:
    with open(url) as handle:
        api = json.load(handle)
    if "$select" in params:
        if api.get("count_status", 200) != 200:
            return api["count_status"], '{"error":true}'
        return 200, json.dumps([{"count": str(len(api["rows"]))}])
    offset, limit = int(params["$offset"]), int(params["$limit"])
    if offset in api.get("fail_offsets", []):
        return 503, "<html>503</html>"
    rows = sorted(api["rows"], key=lambda r: r[0])[offset:offset + limit]
    if offset in api.get("short_offsets", []):
        rows = rows[:-1]
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerow(SOURCE_COLUMNS)
    writer.writerows(rows)
    return 200, out.getvalue()
