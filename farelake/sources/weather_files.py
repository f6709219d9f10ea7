"""Read and write raw weather API responses verbatim, one file per response."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.schemas import RESPONSE_COLUMNS

# Metadata stored in the index for each response file.
INDEX_COLUMNS = {"file_name": "string", **RESPONSE_COLUMNS}

FILES_PER_FOLDER = 10_000


def write_response_files(responses: DataFrame, folder: str) -> DataFrame:
    """Return a file index that, when evaluated, writes each response body to its own file under ``folder``.

    Null bodies become empty files. Tasks write the files directly because Spark's text writer would
    append a newline. Task retries are idempotent, as they overwrite the same files.
    """
    uri = quote(re.sub("^s3a:", "s3:", folder), safe=":/@")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_names = batch["file_name"].to_pylist()
            for subfolder in {file_name.partition("/")[0] for file_name in file_names}:
                file_system.create_dir(f"{root}/{subfolder}")
            for file_name, body in zip(file_names, batch["body"].cast(pa.binary())):
                with file_system.open_output_stream(f"{root}/{file_name}") as file:
                    file.write(body.as_py() or b"")
            yield batch.drop_columns("body")

    file_name = F.expr(
        f"concat(response_id DIV {FILES_PER_FOLDER}, '/', response_id, '.json') AS file_name"
    )
    response_files = responses.select(file_name, *RESPONSE_COLUMNS, "body")
    return response_files.mapInArrow(write_batches, response_files.drop("body").schema)


def read_response_files(index: DataFrame, folder: str) -> DataFrame:
    """Join each file's contents to ``index`` as ``body``, which is null for empty files."""
    contents = index.sparkSession.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    file_name = F.substring_index("_metadata.file_path", "/", -2).alias("file_name")
    return index.join(
        contents.select(file_name, F.col("value").alias("body")).hint("merge"),
        "file_name",
        "left",
    )
