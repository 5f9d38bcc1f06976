"""Raw tables as CSV folders: the format the marketplace extracts land in."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Writer settings that keep every value as it is: outer spaces and tabs are
# data here (a status of ' Delivered ' must survive), NULL is an empty
# unquoted field and text is quoted only where needed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quoteAll": "false",
    "escape": '"',
    "maxRecordsPerFile": "1000000",  # a file is read by one task
}


def write_csv_landing(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a raw table as a folder of CSV files with a header line.

    By default an existing folder is an error: a landing is never replaced
    unless the caller asks for it with mode="overwrite".
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path
