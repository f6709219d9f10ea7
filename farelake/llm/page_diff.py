"""Extract the main text of each web page by diffing it against the page with the nearest URL.

Pages on the same host with similar paths share a template, so their common subsequence of lines is
boilerplate. Diffing alone would keep menus and ads that vary between pages, and drop a paragraph
quoted by both articles. Explicit markup therefore takes precedence: elements marked as boilerplate
are never extracted as lines, and elements marked as article paragraphs are kept.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import read_table
from farelake.llm.html_lines import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    UNMARKED,
    Line,
    extract_text_lines,
)
from farelake.llm.line_alignment import find_lcs_indices
from farelake.storage.scratch import materialize

_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"[?&](?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dd",
    "dt",
    "td",
    "th",
    "pre",
    "blockquote",
    "article",
}

# A marked zone without the headline must exceed this fraction of the page's non-template text to be used.
MIN_ZONE_SHARE = 0.2
# A neighbour is treated as a duplicate if the diff leaves no headline and at most this fraction of the page.
MIN_UNIQUE_SHARE = 0.1


def hash_lines(lines: Sequence[Line]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]


def _is_substantial(
    subset: Collection[Line], all_lines: Collection[Line], min_share: float
) -> bool:
    is_large = sum(len(line.text) for line in subset) > min_share * sum(
        len(line.text) for line in all_lines
    )
    return is_large or any(line.tag == "h1" for line in subset)


def find_template_lines(
    lines: Sequence[Line], neighbours: Sequence[Sequence[int]]
) -> set[int]:
    """Return the indices of lines shared with the first of ``neighbours`` that is not a duplicate of this page."""
    hashes = hash_lines(lines)
    text_lines = {i: line for i, line in enumerate(lines) if not line.is_links}
    for neighbour_hashes in filter(None, neighbours):
        shared_indices = find_lcs_indices(hashes, neighbour_hashes)
        if _is_substantial(
            [text_lines[i] for i in text_lines.keys() - shared_indices],
            text_lines.values(),
            MIN_UNIQUE_SHARE,
        ):
            return shared_indices
    return set()


def _select_main_zone(content_lines: Sequence[Line]) -> int:
    """Return the most specific marked zone with substantial content, so that teasers are skipped."""
    for zone in (ARTICLE, MAIN):
        if _is_substantial(
            [line for line in content_lines if line.zone >= zone],
            content_lines,
            MIN_ZONE_SHARE,
        ):
            return zone
    return UNMARKED


def _find_content_container(
    lines: Sequence[Line], content_indices: Sequence[int], body: Line
) -> range:
    """Return the line range of the smallest element with the headline and all content blocks of ``body.kind``."""
    body_indices = [i for i in content_indices if lines[i].kind == body.kind]
    headline_indices = [
        i for i in content_indices if lines[i].tag == "h1" and i < body_indices[-1]
    ]
    if not headline_indices:
        return range(len(lines))
    start, end = min(headline_indices[-1], body_indices[0]), body_indices[-1] + 1
    depth = min(line.common_depth for line in lines[start + 1 : end])
    while start and lines[start].common_depth >= depth:
        start -= 1
    while end < len(lines) and lines[end].common_depth >= depth:
        end += 1
    return range(start, end)


def extract_main_lines(lines: Sequence[Line], shared_indices: set[int]) -> list[str]:
    """Return the article's lines, locating it from the markup or else from the non-template lines.

    The *body* is the group of blocks with the same parent and tag that has the most non-template text.
    A shared line is kept only if it is a paragraph of the body or of a marked article.
    """
    text_indices = [i for i, line in enumerate(lines) if not line.is_links]
    zone = _select_main_zone(
        [
            lines[i]
            for i in text_indices
            if i not in shared_indices or lines[i].zone == ARTICLE
        ]
    )
    content_indices = [
        i
        for i in text_indices
        if i not in shared_indices and (lines[i].zone >= zone or lines[i].tag == "h1")
    ]
    char_counts = Counter()
    for line in (lines[i] for i in content_indices):
        char_counts[line.parent, line.tag] += len(line.text)
    body = max(
        (lines[i] for i in content_indices),
        key=lambda line: char_counts[line.parent, line.tag],
        default=None,
    )

    def is_main_content(index: int, line: Line) -> bool:
        in_body = body is not None and (line.parent, line.tag) == (
            body.parent,
            body.tag,
        )
        is_prose = line.tag in _PROSE_TAGS
        is_paragraph = (
            (in_body or is_prose) if line.zone == ARTICLE else (in_body and is_prose)
        )
        if index in shared_indices:
            return is_paragraph and not line.is_links
        return (line.zone >= zone or line.tag == "h1" and zone < ARTICLE) and (
            is_paragraph or not line.is_links
        )

    candidate_indices = (
        _find_content_container(lines, content_indices, body)
        if body and zone < ARTICLE
        else range(len(lines))
    )
    return [lines[i].text for i in candidate_indices if is_main_content(i, lines[i])]


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and ``html``, adding ``host`` and ``path`` (with non-tracking query parameters)."""
    url = F.col("url").cast("string")
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.regexp_replace(
            F.regexp_extract(url, _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
        ).alias("path"),
    )


def find_neighbour_paths(paths: DataFrame) -> DataFrame:
    """Return ``neighbours`` per ``host`` and ``path``: the ``path`` and ``hashes`` of the previous and next paths.

    Paths are range-partitioned so that even a very large host is spread over many tasks. A second window
    over only the first and last path of each partition finds neighbours across partition boundaries.
    """
    partitioned = paths.repartitionByRange("host", "path").withColumn(
        "range", F.spark_partition_id()
    )
    entries = materialize(partitioned).select(
        "range", "host", "path", F.struct("path", "hashes").alias("entry")
    )
    partition_window = Window.partitionBy("range", "host").orderBy("path")
    with_neighbours = entries.withColumns(
        {
            "before": F.lag("entry").over(partition_window),
            "after": F.lead("entry").over(partition_window),
        }
    )
    host_window = Window.partitionBy("host").orderBy("path")
    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    boundary_neighbours = {
        "before": F.lag("entry").over(host_window),
        "after": F.lead("entry").over(host_window),
    }
    boundary_rows = with_neighbours.filter(is_boundary).withColumns(
        {side: F.coalesce(side, entry) for side, entry in boundary_neighbours.items()}
    )
    combined = with_neighbours.filter(~is_boundary).union(boundary_rows)
    return combined.selectExpr(
        "host", "path", "array_compact(array(before, after)) AS neighbours"
    )


def _remove_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, shared_counts = [], []
        for path, compressed, neighbours in zip(
            batch["path"].to_pylist(), batch["lines"], batch["neighbours"]
        ):
            lines = [
                Line(*fields)
                for fields in json.loads(zlib.decompress(compressed.as_py()))
            ]
            nearest_first = sorted(
                neighbours.as_py() or [],
                key=lambda page: -len(commonprefix([path, page["path"]])),
            )
            shared_indices = find_template_lines(
                lines, [page["hashes"] for page in nearest_first]
            )
            texts.append("\n".join(extract_main_lines(lines, shared_indices)))
            shared_counts.append(len(shared_indices))
        columns = [
            batch["page_id"],
            batch["url"],
            pa.array(texts, pa.string()),
            pa.array(shared_counts, pa.int64()),
        ]
        yield pa.record_batch(
            columns, names=["page_id", "url", "text", "n_shared_lines"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main ``text``, one line per block, for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``n_chars`` counts its code points, and ``n_shared_lines`` counts the lines aligned with the neighbour.
    The neighbour is the adjacent path with the longer common prefix, with ties going to the earlier path.
    Pages with the same address are represented by the smallest ``page_id``. A page with no URL, or with no
    other page on its host, is extracted using markup only. Null or empty HTML yields empty text. Duplicate
    rows and rows with a null ``page_id`` are processed normally.

    The neighbour search uses only line hashes. The lines themselves are compressed and shuffled once.
    """

    @F.arrow_udf("array<bigint>")
    def extract_line_hashes(html: pa.Array) -> pa.Array:
        return pa.array(
            [hash_lines(extract_text_lines(page.as_py())) for page in html],
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("binary")
    def extract_compressed_lines(html: pa.Array) -> pa.Array:
        serialized = (
            json.dumps(extract_text_lines(page.as_py()), ensure_ascii=False)
            for page in html
        )
        return pa.array(
            [zlib.compress(lines.encode(), 1) for lines in serialized], pa.binary()
        )

    with_url_parts = _with_host_and_path(pages)
    hashed = with_url_parts.filter("host IS NOT NULL").withColumn(
        "hashes", extract_line_hashes("html")
    )
    paths = hashed.groupBy("host", "path").agg(
        F.expr("min(struct(page_id, hashes)).hashes AS hashes")
    )
    compressed = with_url_parts.withColumn(
        "lines", extract_compressed_lines("html")
    ).drop("html")
    with_neighbours = compressed.join(
        materialize(find_neighbour_paths(paths)), ["host", "path"], "left"
    )
    extracted = with_neighbours.mapInArrow(
        _remove_boilerplate,
        "page_id bigint, url string, text string, n_shared_lines bigint",
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def html_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing menus, ads, notices, comments and markup."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
