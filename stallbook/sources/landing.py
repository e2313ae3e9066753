"""Streaming reader for suppliers' CSV uploads and JSON dumps in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``unparsed`` is the corrupt record column: the raw text of records that do not match the schema.
RECORD_SCHEMA = "id bigint, source_system string, raw_data string, unparsed string"

# RFC 4180: quotes are escaped by doubling, and quoted values keep whitespace and line breaks.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    csv_line_sep: str | None = None,
) -> DataFrame:
    """Stream the records from all ``.csv`` and ``.json`` files under ``folder``.

    Each file is processed once. JSON files hold one record per line. The CSV line separator is
    auto-detected; if it is CRLF, any CRLF inside a value is normalized to LF. Set ``csv_line_sep``
    explicitly to preserve embedded CRLFs.
    """

    def build_reader(extension: str):
        return spark.readStream.schema(RECORD_SCHEMA).options(
            recursiveFileLookup="true",
            pathGlobFilter=f"*.{extension}",
            maxFilesPerTrigger=files_per_batch,
            columnNameOfCorruptRecord="unparsed",
        )

    # CSV cannot distinguish empty from null. Uploads always have the payload column, so use empty.
    csv_df = (
        build_reader("csv").options(**CSV_DIALECT).csv(folder, lineSep=csv_line_sep)
    )
    csv_df = csv_df.withColumn("raw_data", F.coalesce("raw_data", F.lit("")))
    return csv_df.unionByName(build_reader("json").json(folder))
