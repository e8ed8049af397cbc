"""Input signatures for detecting whether a job's inputs have changed since an earlier run."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.keys import checksum
from snapdiff.operators.counting import union_with_label


def compute_input_signature(*inputs: DataFrame) -> str:
    """Return a short hash that changes when any of ``inputs`` changes.

    A plain file scan is identified by the path, size and modification time of its files, without reading their
    contents. Any other DataFrame is identified by a checksum of its rows, which requires one full pass.
    """
    records_df = union_with_label(
        {str(index): _get_signature_records(df) for index, df in enumerate(inputs)},
        "input",
    )
    signature_parts = [
        records_df.agg(checksum(records_df.columns)).first()[0],
        *(df.schema.simpleString() for df in inputs),
    ]
    return hashlib.sha256(repr(signature_parts).encode()).hexdigest()[:16]


def _get_signature_records(df: DataFrame) -> DataFrame:
    if df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation" and (
        files := df.inputFiles()
    ):
        files_df = df.sparkSession.read.format("binaryFile").load(
            [_uri_to_escaped_path(file) for file in files]
        )
        df = files_df.select("path", "length", "modificationTime")
    # Serialize to JSON because map columns cannot be hashed. Timestamps keep full microsecond precision.
    timestamp_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return df.select(
        F.to_json(F.struct("*"), {**timestamp_options, "timeZone": "UTC"}).alias("fact")
    )


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark lists files as URIs but reads paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
