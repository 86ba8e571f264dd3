import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("ledgerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


BOUNDARY_CSV = """txn_id,step,type,amount,nameOrig,nameDest
1,1,TRANSFER,6000.00,S1,D1
2,71,CASH_OUT,4000.00,S1,D2
3,71,TRANSFER,6000.00,S2,D1
4,72,TRANSFER,6000.00,S2,D2
5,5,TRANSFER,6000.00,S3,D1
6,6,TRANSFER,6000.00,S3,D1
7,5,TRANSFER,10000.00,S4,D1
8,6,TRANSFER,9000.00,S4,D2
9,5,PAYMENT,6000.00,S5,D1
10,6,TRANSFER,6000.00,S5,D2
11,10,TRANSFER,50000.00,M1,D1
12,40,CASH_OUT,5.00,M1,D1
13,10,TRANSFER,5.00,M2,D1
14,300,TRANSFER,900000.00,M2,D1
15,10,TRANSFER,60000.00,M3,D1
16,39,TRANSFER,60000.00,M3,D1
17,1,TRANSFER,12345678.90,V1,D1
18,20,TRANSFER,100000.25,V1,D1
19,35,CASH_OUT,20000.00,V1,D1
20,100,TRANSFER,700.00,A,B
21,100,TRANSFER,11.00,B,C
22,101,TRANSFER,12.00,B,A
23,124,CASH_OUT,13.00,B,C
24,124,CASH_OUT,14.00,B,C
25,125,TRANSFER,15.00,B,C
"""


def ledger_from_rows(spark, rows):
    """A ledger DataFrame with the full ledger schema from (txn_id, step, type, amount, nameOrig, nameDest) rows."""
    full = [(t, s, ty, a, o, 0.0, 0.0, d, 0.0, 0.0, 0, 0, None) for t, s, ty, a, o, d in rows]
    return spark.createDataFrame(
        full,
        "txn_id bigint, step bigint, type string, amount double, nameOrig string, oldbalanceOrg double, "
        "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, "
        "isFlaggedFraud int, received_at timestamp")


@pytest.fixture(scope="session")
def boundary_ledger(spark):
    """A 25-row ledger, made up for the tests, whose alerts are derived by hand: one case per rule edge."""
    rows = []
    for line in BOUNDARY_CSV.strip().splitlines()[1:]:
        t, s, ty, a, o, d = line.split(",")
        rows.append((int(t), int(s), ty, float(a), o, d))
    return ledger_from_rows(spark, rows)
