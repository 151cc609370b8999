"""Streaming jobs over files landing at different times end equal to the batch results."""

import os

import pytest
from ledger_rows import GOLDEN, GOLDEN_FILES, write_landing
from ledgerlake.config import LEDGER_COLUMNS
from ledgerlake.operators.shifts import branch_day_earnings
from ledgerlake.streaming.ingest import ingest_files, raw_stream


def _land_files(root, rows, stamp, files=None):
    """Land the rows' files; files new in this call get ``stamp`` as their arrival time."""
    before = {os.path.join(d, n) for d, _, names in os.walk(root) for n in names}
    write_landing(root, rows, files)
    for dirpath, _, names in os.walk(root):
        for n in names:
            path = os.path.join(dirpath, n)
            if path not in before:
                os.utime(path, (stamp, stamp))


def _rows_of(path_suffix):
    return [r for r in GOLDEN if GOLDEN_FILES[r.split(",")[0]].endswith(path_suffix)]


def test_ingest_takes_each_file_once_across_restarts(spark, scratch):
    root, raw, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    _land_files(root, _rows_of("2024-01-07.csv"), 1_700_000_000)
    ingest_files(spark, root, raw, ckpt, relative_paths=True)
    ingest_files(spark, root, raw, ckpt, relative_paths=True)
    _land_files(root, GOLDEN, 1_700_100_000)
    ingest_files(spark, root, raw, ckpt, max_files_per_trigger=1, relative_paths=True)
    got = spark.read.parquet(raw)
    assert got.count() == len(GOLDEN)
    assert got.select("source_file").distinct().count() == 3


def test_ingest_deals_the_large_files_of_a_batch_to_different_tasks(spark, scratch):
    root, raw, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    os.makedirs(f"{root}/ledgers/east/2024")
    # Made-up lines: four files of about 400 KB among twelve of one line each.
    line = "7,receive,100.00,01011111111,Amal,100.00,2024-01-07 09:00:00,5.00,01000000001,East,1000.00,false\n"
    for day in range(1, 17):
        with open(f"{root}/ledgers/east/2024/txn_2024-01-{day:02d}.csv", "w") as fh:
            fh.write(",".join(LEDGER_COLUMNS) + "\n" + line * (4000 if day <= 4 else 1))
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    ingest_files(spark, root, raw, ckpt, max_files_per_trigger=100, relative_paths=True)
    assert spark.conf.get(key) == before
    got = spark.read.parquet(raw)
    assert got.count() == 4 * 4000 + 12
    assert got.where("day <= 4").select("_metadata.file_path").distinct().count() == 4


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Rows made up for these tests: id, type, amount, phone, name, closing, time, fee, wallet, branch, cash, cash-out.
def _row(tid, kind, amount, closing, day, fee):
    return f"{tid},{kind},{amount},01012345678,Test Person,{closing},2024-02-{day:02d} 10:00:00,{fee},01000000001,Alpha,,false"


def test_landed_files_are_not_looked_up_one_by_one(spark, scratch):
    os.makedirs(f"{scratch}/ledgers/a/2024")
    for i in range(40):  # Spark starts a job for the lookup of more than 32 paths
        with open(f"{scratch}/ledgers/a/2024/txn_{i}.csv", "w", encoding="utf-8") as f:
            f.write(",".join(LEDGER_COLUMNS) + "\n")
    spark.sparkContext.setJobGroup("file-lookup", "")
    raw_stream(spark, scratch)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("file-lookup")
