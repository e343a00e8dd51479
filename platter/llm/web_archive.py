"""Derived web-archive records: metadata and plain text for every archived response.

Both records name the response they come from (``WARC-Refers-To``) and carry its address, date and
payload digest; the metadata record also lists the response's HTTP headers, its title and its links.
Record ids are made from the response's id, so a rerun writes the same records.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.llm.common import per_text, table

#: One attribute of a tag: name, then a value in double quotes, in single quotes or without. Nothing
#: here gives back what it has matched and an open end counts as closed, so each page takes one pass.
_ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?+|'([^']*+)'?+|([^\s>"'][^\s>]*+))?+)?+"""
_ATTRIBUTES = "(?:" + re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE) + r")*+"
_BLOCKS = "p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|blockquote|pre"
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*+>|\Z)", re.S | re.I)
_BREAK = re.compile(rf"</?(?:{_BLOCKS})(?=[\s/>]|\Z){_ATTRIBUTES}[\s/]*+>?+", re.I)
_TAG = re.compile(rf"<[a-z][^\s/>]*+{_ATTRIBUTES}[\s/]*+>?+|<[!/?][^>]*+>?+", re.I)
_TITLE = re.compile(r"<title\b[^>]*+>?+(.*?)(?:</title\s*+>|\Z)", re.S | re.I)
_ANCHOR = re.compile(rf"<a(?=[\s/])({_ATTRIBUTES})", re.I)
_ONE_ATTRIBUTE = re.compile(_ATTRIBUTE)
_PAGE = pa.struct([("text", pa.string()), ("title", pa.string()), ("links", pa.list_(pa.string()))])
_END = "\r\n"


def _link(attributes: str) -> str | None:
    """The value of the first ``href``, if it has one."""
    for m in _ONE_ATTRIBUTE.finditer(attributes):
        if m[1].lower() == "href":
            return next((value for value in m.groups()[1:] if value is not None), None)
    return None


def page_content(page: str | None) -> dict:
    """Readable text, title and link targets of an HTML page."""
    page = page or ""
    body = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(body).split("\n"))
    title = _TITLE.search(page)
    links = [html.unescape(link) for m in _ANCHOR.finditer(page) if (link := _link(m[1])) is not None]
    return {
        "text": "\n".join(line for line in lines if line),
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [" ".join(link.split()) for link in links],
    }


def _record_id(*parts: Column | str) -> Column:
    """A ``urn:uuid`` made from the parts' digest."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    cut = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-8"), cut[2], F.lit("-a"), cut[3], F.lit("-"), cut[4], F.lit(">"))


def responses(pages: DataFrame, id_col: str, url_col: str, html_col: str, date: str) -> DataFrame:
    """Response records of fetched pages: record_id, target_uri, date, http_headers, payload, payload_digest.

    A null page counts as an empty one.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    return pages.select(
        F.col(id_col).alias("source_id"),
        _record_id(F.lit("response"), F.col(id_col).cast("string"), F.coalesce(url_col, F.lit(""))).alias("record_id"),
        F.col(url_col).alias("target_uri"),
        F.lit(date).alias("date"),
        F.create_map(
            F.lit("Content-Type"), F.lit("text/html; charset=utf-8"), F.lit("Content-Length"), F.octet_length(payload).cast("string")
        ).alias("http_headers"),
        payload.alias("payload"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
    )


def derived_records(responses: DataFrame) -> DataFrame:
    """One metadata and one conversion record per response, with header fields and block.

    Repeated responses give repeated records. Columns: source_id, record_id, warc_type, refers_to,
    target_uri, date, source_headers, source_digest, content_type, block, block_digest.
    """
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    page = responses.withColumn("page", per_text(page_content, _PAGE)("payload"))
    about = F.concat(
        F.array_join(F.transform(F.map_entries("http_headers"), lambda h: field("http-header", F.concat_ws(": ", h["key"], h["value"]))), ""),
        F.coalesce(field("title", F.col("page.title")), F.lit("")),
        F.array_join(F.transform("page.links", lambda link: field("outlink", link)), ""),
    )
    record = lambda kind, content_type, block: F.struct(
        F.lit(kind).alias("warc_type"), F.lit(content_type).alias("content_type"), block.alias("block")
    )
    both = F.array(
        record("metadata", "application/warc-fields", about), record("conversion", "text/plain; charset=utf-8", F.col("page.text"))
    )
    return page.withColumn("made", F.explode(both)).select(
        "source_id",
        _record_id("made.warc_type", "record_id").alias("record_id"),
        "made.warc_type",
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        F.col("http_headers").alias("source_headers"),
        F.col("payload_digest").alias("source_digest"),
        "made.content_type",
        "made.block",
        F.concat(F.lit("sha256:"), F.sha2("made.block", 256)).alias("block_digest"),
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as WARC 1.1 files, one per partition."""
    fields = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Source-Payload-Digest": "source_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in fields.items()]  # null fields are left out
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    record = F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines, length), F.lit(_END * 2), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", _END * 2).text(path)


def derive_page_records(spark: SparkSession, data_dir: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Metadata and conversion records of every row of ``pages``; ``date`` is when they were fetched."""
    return derived_records(responses(table(spark, data_dir, "pages"), "page_id", "url", "html", date))
