"""Stars delivered as CSV files; all names in them are made up for the tests."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from paysift.plans.star_files import labelled_transactions, lay_down_csv, load_star_from_csv, read_laid_down
from paysift.schemas import STAR_FILES

FILES = {
    "users_p000.csv": ["user_id,name,city,signup_date", '7,"Made ""up"", Payer ",,', "8, Second\\Payer,Kanthal,2024-02-29"],
    "banks_p000.csv": ["bank_id,bank_name", "1,Coral Coast Bank"],
    "payment_modes_p000.csv": ["mode_id,mode_name", "1,UPI"],
    "devices_p000.csv": ["device_id,device_type,os_version", "1,Web,"],
    "merchants_p000.csv": ["merchant_id,merchant_name,category", "1,Shop,"],
    "failure_reasons_p000.csv": ["reason_id,reason_text", "2,Gateway error"],
    "transactions_p000.csv": ["txn_id,user_id,bank_id,mode_id,device_id,merchant_id,amount,txn_time,status,reason_id",
                              "11,7,1,1,1,1,10.5,2025-03-03 12:00:00,SUCCESS,"],
    "transactions_p001.csv": ["txn_id,user_id,bank_id,mode_id,device_id,merchant_id,amount,txn_time,status,reason_id",
                              "12,8,1,1,1,1,0.07,2025-03-04 00:00:01,FAILED,2"],
}


def delivered(spark, **changes):
    files = FILES | {f"{name}.csv": [FILES[f"{name}.csv"][0], *lines] for name, lines in changes.items()}
    lines = [(name, i, text) for name, some in files.items() for i, text in enumerate(some, 1)]
    return spark.createDataFrame([(n, *line) for n, line in enumerate(reversed(lines))], STAR_FILES).repartition(5)


def test_files_load_whatever_their_order_and_number(spark, scratch):
    rows = load_star_from_csv(spark, delivered(spark), scratch)
    assert rows["users"] == rows["transactions"] == 2 and len(rows) == 7
    got = {r["txn_id"]: r for r in labelled_transactions(spark, scratch).collect()}
    assert (got[11]["user_name"], got[11]["city"], got[11]["reason_text"]) == ('Made "up", Payer ', None, None)
    assert (got[12]["user_name"], str(got[12]["amount"]), got[12]["reason_text"]) == (" Second\\Payer", "0.07", "Gateway error")


BAD = "12,8,1,1,1,1,{},{},FAILED,{}"
TIME = "2025-03-04 00:00:01"


@pytest.mark.parametrize("line", [BAD.format("0.075", TIME, 2), BAD.format('"1,000.00"', TIME, 2), BAD.format("1", TIME, "2,3"),
                                  BAD.format("1", TIME, "x"), BAD.format("1", "2025-02-30 00:00:01", 2)])
def test_cells_that_do_not_fit_their_type_fail(spark, scratch, line):
    lay_down_csv(delivered(spark, transactions_p001=[line]), scratch)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_laid_down(spark, scratch, "transactions").collect()


def test_a_table_may_be_empty(spark, scratch):
    rows = load_star_from_csv(spark, delivered(spark, transactions_p000=[], transactions_p001=[]), scratch)
    assert rows["transactions"] == 0 and labelled_transactions(spark, scratch).collect() == []
