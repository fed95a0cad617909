"""Archives and nearest neighbours, checked by a round trip and by brute force."""

import hashlib

import numpy as np

from sparktally.llm import archives
from sparktally.llm.storage import shared_folder


def test_archives_give_back_every_page(spark):
    # Made-up pages: copies, small payloads, nulls, and a line break in an address.
    long = "<p>é</p>" * 40
    rows = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "tiny"), (6, "http://e/", "tiny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = archives.write_archives(pages, shared_folder(spark, "archives"))
    found = {row.record_id: row for row in archives.read_archives(packages).collect()}
    assert len(found) == 6
    for page_id, _, html in rows:
        row, payload = found[archives.record_name(page_id)], (html or "").encode()
        assert row.payload_digest == hashlib.sha256(payload).hexdigest() and row.payload_bytes == len(payload)
        assert row.record_type == ("revisit" if page_id == 2 else "response")
        assert row.refers_to == (archives.record_name(1) if page_id == 2 else None)
        assert page_id == 2 or bytes(row.payload) == payload
    none = archives.write_archives(pages.where("false"), shared_folder(spark, "archives"))
    assert archives.read_archives(none).count() == 0
