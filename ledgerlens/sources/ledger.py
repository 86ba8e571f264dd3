"""Reading the payment ledger and narrowing it to the monitored payment types.

The ledger has one row per delivered payment record: ``txn_id, step, type,
amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
newbalanceDest, isFraud, isFlaggedFraud, received_at``.  ``step`` is whole
hours since the start of the simulated month; senders and receivers share
one id space, so the ledger is also the edge list of a payment graph.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import MONITORED_TYPES, is_monitored
from ledgerlens.functions.money import clean_amount

# Columns every screening job needs.
REQUIRED_COLUMNS = ("step", "type", "amount", "nameOrig", "nameDest")

# Declared types of the known ledger columns; other columns pass through.
LEDGER_TYPES = {
    "txn_id": "bigint",
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "nameDest": "string",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "isFraud": "int",
    "isFlaggedFraud": "int",
    "received_at": "timestamp",
}


class MissingColumnsError(ValueError):
    """The ledger lacks columns that screening needs."""


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any data is read when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table is missing required columns: {', '.join(missing)}")
    return df


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored as Parquet at ``path``."""
    return spark.read.parquet(path)


# Null is written as an empty field and empty text as ``""``.
_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv(spark: SparkSession, multi_line: bool):
    # The reader hands an unquoted empty field over as its null marker, which cannot be a field itself.
    return spark.read.options(**_CSV_OPTIONS, nullValue="\u0000", emptyValue="").option("multiLine", multi_line)


def _with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """Files in which a quoted field goes on in the next line, so that some line has an odd number of quotes."""
    lines = spark.read.text(files).select("value", F.input_file_name().alias("file"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return {unquote(r["file"]) for r in lines.where(quotes % 2 == 1).select("file").distinct().collect()}


def read_ledger_csv(spark: SparkSession, path: str, required=()) -> DataFrame:
    """Ledger CSV files with headers; known columns are cast by name, others kept as text.

    Every file's columns are bound by its own header, so files with columns
    in different orders read alike; a column that a file lacks is null there.
    An empty field is null and ``""`` is empty text.  A missing path raises,
    and so does a file without one of the ``required`` columns, before any
    payment is read.  Large files are read by several tasks, except those with
    line breaks inside quoted fields.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(8) as pool:  # reads one line of each file
        headers = list(pool.map(lambda f: tuple(_csv(spark, False).csv(f).columns), files))
    broken = _with_line_breaks(spark, files) if files else set()
    alike: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, header in zip(files, headers):
        missing = [c for c in required if c not in header]
        if missing:
            raise MissingColumnsError(f"{file} is missing required columns: {', '.join(missing)}")
        if header:
            alike.setdefault((header, file in broken), []).append(file)
    parts = [_csv(spark, multi_line).schema(", ".join(f"`{c}` string" for c in header)).csv(same)
             for (header, multi_line), same in alike.items()]
    if not parts:
        raise MissingColumnsError(f"no CSV file with a header in {path}")
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return raw.select(*[F.col(f"`{c}`").try_cast(LEDGER_TYPES.get(c, "string")).alias(c) for c in raw.columns])


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write a ledger as CSV with a header, keeping text exactly (padding, line breaks and empty text included) and
    timestamps to the microsecond, so ``read_ledger_csv`` reads the same rows back."""
    (ledger.write.mode("overwrite").options(**_CSV_OPTIONS, nullValue="", emptyValue='""')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def monitored(ledger: DataFrame, types=MONITORED_TYPES) -> DataFrame:
    """Ledger rows whose type equals one of ``types`` exactly; repeated rows stay repeated."""
    return ledger.where(is_monitored("type", types))


def scoped_payments(ledger: DataFrame, *non_null: str) -> DataFrame:
    """Monitored rows with NaN amounts turned into null and ``non_null`` columns present.

    This is the input of every detection rule.
    """
    df = monitored(ledger)
    for c in non_null:
        df = df.where(F.col(c).isNotNull())
    return df.withColumn("amount", clean_amount(F.col("amount")))
