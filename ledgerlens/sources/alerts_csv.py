"""Alert export and import as CSV, the format the review dashboard reads.

The export keeps every alert exactly: text with commas, double quotes, line
breaks or non-ASCII letters is quoted (quotes doubled), leading and trailing
spaces are kept, null fields are written empty and read back as null while
empty text is written as ``""`` and read back as empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.codes import ALERT_COLUMNS, ALERT_DDL

# Stands for an unquoted empty field while reading; it cannot occur in a field of the export.
_NULL_MARKER = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_alerts_csv(alerts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the alerts to ``path`` as one CSV export with a header, replacing any earlier one.

    The export is a folder of part files written in parallel.  ``single_file``
    funnels all rows through one task to get one part file; use it only for
    small alert tables.
    """
    out = alerts.select(*ALERT_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an alert export back with the declared alert schema."""
    # An unquoted empty field is null and a quoted one ("") is empty text.  The reader hands an
    # unquoted empty field over as its null marker, so the marker must differ from "".
    return (spark.read.schema(ALERT_DDL)
            .options(**{**_CSV_OPTIONS, "nullValue": _NULL_MARKER, "emptyValue": "", "multiLine": "true",
                        "mode": "FAILFAST"})
            .csv(path))
