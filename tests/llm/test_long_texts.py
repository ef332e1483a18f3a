"""Work grows with the length of a text, not with its square, on made-up texts full of look-alikes."""

import time

import pytest

from martkit.llm import lines, warc
from martkit.llm.credentials import find_credentials
from martkit.llm.personal_data import find_personal_data

PHONE = "call (555) 010-9999, "
TEXTS = {
    "phone numbers": (find_personal_data, PHONE * 2000),
    "starts of web tokens": (find_credentials, "eyJ_" * 40_000),
    "parts of web tokens": (find_credentials, "x.eyJ0123456789" * 10_000),
    "starts of private keys": (find_credentials, "-----BEGIN PRIVATE KEY-----\nab-" * 5000),
    "user names": (find_credentials, "://a:bcdefgh" * 10_000),
    "starts of records": (lambda data: list(warc.successors(data)), b"WARC/1.1\r\nContent-Length: 1\r\n" * 5000 + b"\r\n"),
}


def seconds(find, text):
    best = []
    for _ in range(3):
        start = time.process_time()
        find(text)
        best.append(time.process_time() - start)
    return min(best)


@pytest.mark.parametrize("name", TEXTS)
def test_eight_times_the_text(name):
    find, text = TEXTS[name]
    assert seconds(find, text * 8) < 24 * seconds(find, text) + 0.02


def test_long_documents_with_repeated_lines(spark):
    body = "\n".join(f"line {i} of this long text" for i in range(30_000))
    docs = spark.createDataFrame([(1, body), (2, body), (3, "own line\n" + body + "\n")], "doc_id long, text string")
    found = {r.doc_id: r for r in lines.drop_repeated_runs(docs).collect()}
    assert [found[i].n_removed for i in (1, 2, 3)] == [0, 30_000, 30_000]
    assert (found[1].text, found[2].text, found[3].text) == (body, "", "own line\n")


def test_archives_in_many_parts(spark):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, "u" * (i % 7 * 500), f"{i} " + trap * (i % 40)) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    read = warc.read_warc(warc.write_warc(pages), part_bytes=3000).collect()
    assert sorted((r.page_id, r.url or "", r.payload.decode()) for r in read) == rows
