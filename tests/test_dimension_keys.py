"""Stable keys: given once, by arrival, whatever the batches."""

import os

from ledger_rows import GOLDEN
from ledgerlake.config import LEDGER_COLUMNS
from ledgerlake.streaming.dimension_keys import stable_dimension_keys


def _land(root, name, rows, stamp):
    path = f"{root}/ledgers/a/2024/{name}_2024-01-07.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(LEDGER_COLUMNS), *rows]) + "\n")
    os.utime(path, (stamp, stamp))


def test_keys_follow_arrival_and_never_change(spark, scratch):
    # The later files hold values that sort before the earlier ones, and a row without a branch.
    nameless = GOLDEN[8].replace(",West,", ",,")
    files = [("b", GOLDEN[7:8], 1_700_000_000), ("a", GOLDEN[:3], 1_700_000_000), ("c", [*GOLDEN[2:6], nameless], 1_700_100_000)]
    args = lambda name: (spark, f"{scratch}/{name}", f"{scratch}/{name}-state", f"{scratch}/{name}-ckpt")
    read = lambda df: {(r.dimension, r.surrogate_key): (tuple(r.natural_value), os.path.basename(r.first_file)[0]) for r in df.collect()}
    for name, rows, stamp in files[:2]:
        _land(f"{scratch}/steps", name, rows, stamp)
    first = read(stable_dimension_keys(*args("steps"), relative_paths=True))
    assert first[("dim_branch", 1)] == (("East",), "a") and first[("dim_branch", 2)] == (("West",), "b")
    assert first[("dim_customer", 1)][0][0] == "Amal" and first[("dim_customer", 3)][0][0] == "Dina"
    assert read(stable_dimension_keys(*args("steps"), relative_paths=True)) == first
    _land(f"{scratch}/steps", *files[2])
    second = read(stable_dimension_keys(*args("steps"), relative_paths=True))
    assert first.items() <= second.items()
    assert second[("dim_branch", 3)] == ((None,), "c") and len([k for k in second if k[0] == "dim_branch"]) == 3
    for name, rows, stamp in files:
        _land(f"{scratch}/whole", name, rows, stamp)
    assert read(stable_dimension_keys(*args("whole"), relative_paths=True)) == second
