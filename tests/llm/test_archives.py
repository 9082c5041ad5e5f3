"""Reading web archives of other tools. All records are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from premises.llm import warc

PAGE = b"<p>quiet river</p>\n"
SHA1 = "sha1:" + base64.b32encode(hashlib.sha1(PAGE).digest()).decode()


def member(kind, block, *fields, version="1.0", content_type="application/http; msgtype=response"):
    head = [f"WARC/{version}", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:7f2c0a4e-0000-4000-8000-000000000001>", f"Content-Type:{content_type}"]
    text = "\r\n".join([*head, *fields, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(text.encode() + block + b"\r\n\r\n")


def read(data, keep=None):
    return list(warc.read_records(io.BytesIO(data).read, keep))


def test_records_of_other_tools_are_read():
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nServer:none\r\nX-Long: one\r\n  two\r\n\r\n"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n13\r\n" + PAGE + b"\r\n0\r\n\r\n"
    bare = b"HTTP/1.0 200 OK\nServer: old\n\n"
    archive = [
        member("warcinfo", b"software: some crawler\r\n", content_type="application/warc-fields"),
        member("request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n", content_type="application/http; msgtype=request"),
        member("response", http + PAGE, "WARC-Target-URI: http://example.org/", f"WARC-Payload-Digest: {SHA1}"),
        member("response", chunked, f"WARC-Payload-Digest: {SHA1}", version="1.1"),
        member("response", bare + PAGE, f"WARC-Payload-Digest: sha256:{hashlib.sha256(PAGE).hexdigest().upper()}"),
        member("response", b"HTTP/1.1 204 No Content"),
        member("revisit", http, f"WARC-Payload-Digest: {SHA1}", "WARC-Refers-To: <urn:uuid:first>"),
        member("resource", PAGE, f"WARC-Block-Digest: {SHA1}", "WARC-Payload-Digest: crc9:00", content_type="text/html"),
        member("metadata", b"", content_type="text/plain"),
    ]
    kept = []
    found = read(b"".join(archive), kept.append)
    assert [f[1] for f in found] == ["warcinfo", "request", "response", "response", "response", "response", "revisit", "resource", "metadata"]
    sha = hashlib.sha256(PAGE).hexdigest()
    assert found[2] == ("<urn:uuid:7f2c0a4e-0000-4000-8000-000000000001>", "response", "http://example.org/", len(PAGE), sha, None)
    assert [found[i][3:5] for i in (4, 7)] == [(len(PAGE), sha)] * 2 and found[5][3] == found[8][3] == 0
    assert found[6][3:] == (None, SHA1, "<urn:uuid:first>")
    assert b"".join(kept).count(PAGE) == 4


@pytest.mark.parametrize("field", [f"WARC-Payload-Digest: {SHA1}", f"WARC-Block-Digest: {SHA1}", "WARC-Payload-Digest: md5:00"])
def test_changed_bytes_are_reported(field):
    with pytest.raises(ValueError, match="digest"):
        read(member("resource", PAGE.upper(), field, content_type="text/html"))


def test_an_archive_cut_anywhere_is_reported():
    whole = member("resource", PAGE, content_type="text/html")
    for end in range(1, len(whole)):
        with pytest.raises(ValueError):
            read(whole + whole[:end])
    assert len(read(whole + whole)) == 2 and read(b"") == []


def test_paths_of_hadoop_stores_reach_the_same_place():
    assert warc.arrow_path("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert warc.arrow_path("wasbs://box@account.blob.core.windows.net/a") == "abfss://box@account.dfs.core.windows.net/a"
    assert warc.arrow_path("dbfs:/a") == "/dbfs/a" and warc.arrow_path("file:///a") == warc.arrow_path("file:/a") == "/a"
    with pytest.raises(ValueError, match="cannot be kept"):
        warc.open_folder("ftp://host/a")
