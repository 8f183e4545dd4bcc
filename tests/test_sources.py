"""Readers and writers: JSON under a declared schema, CSV exports with a banner line, partition
pruning of stored layers, and partition replacement."""

import os
import tempfile

from riskloom.plans.common import load_bronze
from riskloom.sources import readers as rd
from riskloom.sources.schemas import TRANSACTION_SCHEMA


def test_json_lines_under_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-json-")
    # Made-up transactions for the test; the second has a text amount, which becomes null.
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write('{"transaction_id": "t1", "account_id": "a1", "amount": 12.5, "event_time": "2023-02-01T10:00:00Z"}\n')
        f.write('{"transaction_id": "t2", "account_id": "a2", "amount": "abc", "event_time": "2023-02-01T11:00:00Z"}\n')
    rows = {r["transaction_id"]: r for r in rd.read_json(spark, folder, TRANSACTION_SCHEMA).collect()}
    assert set(rows) == {"t1", "t2"}
    assert rows["t1"]["amount"] == 12.5 and rows["t2"]["amount"] is None


def test_credit_csv_with_banner(spark):
    from pyspark.sql import types as T
    folder = tempfile.mkdtemp(prefix="riskloom-csv-")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("limit_bal", T.DoubleType()),
                           T.StructField("is_default", T.IntegerType())])
    # A made-up export: a banner line, the header, then data rows.
    with open(os.path.join(folder, "credit.csv"), "w") as f:
        f.write("X1,X2,Y\nid,limit_bal,is_default\n1,20000,1\n2,120000,0\n")
    rows = rd.read_credit_csv(spark, folder, schema).orderBy("id").collect()
    assert [(r["id"], r["limit_bal"], r["is_default"]) for r in rows] == [(1, 20000.0, 1), (2, 120000.0, 0)]
