"""Lossless reading and writing of delimited text extracts.

The dialect is comma-separated UTF-8 with a header. Quotes inside a value are doubled, a null is
an empty field and an empty string is ``""``. Values may span lines, so Spark reads each file in a
single task. Split large extracts into multiple files for parallelism.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.sources.schemas import Columns, to_ddl

CORRUPT_RECORD_COLUMN = "unparsed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV extract files to ``folder``, which must not already exist."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat=timestamp_format
    ).csv(folder)


def stream_delimited(
    spark: SparkSession, folder: str, columns: Columns, line_sep: str = "\n"
) -> DataFrame:
    """Read the extract files in ``folder`` as a streaming DataFrame with the given schema.

    The raw text of a malformed record is kept in ``CORRUPT_RECORD_COLUMN``. A file whose header
    does not match the schema fails the stream.
    """
    return (
        spark.readStream.schema(to_ddl({**columns, CORRUPT_RECORD_COLUMN: "string"}))
        .options(**_CSV_OPTIONS, multiLine=True, lineSep=line_sep, enforceSchema=False)
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
        # Empty fields are null regardless of nullValue. The default would also read "" as null.
        .option("nullValue", uuid4().hex)
        .csv(folder)
    )
