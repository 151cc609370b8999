"""Misspelt customers against a comparison of all pairs, and planted copies of ledger lines.

Phones, names and typing errors are made up for the tests.
"""

import random
import re
from collections import Counter

import pytest

from ledgerlake.config import LEDGER_COLUMNS
from ledgerlake.operators import typos
from ledgerlake.operators.rekeyed import rekeyed
from ledgerlake.plans import stages
from ledgerlake.plans.corrections import correct_customers
from ledgerlake.sources.tables import ledger_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(written: Counter) -> dict:
    best = {}
    for (phone, name), n in written.items():
        found = []
        for (p, q), m in written.items():
            if m > n and re.fullmatch("01[0125][0-9]{8}", p) and abs(len(p) - len(phone)) + abs(len(q) - len(name)) <= 2:
                apart = edits(phone, p)
                if apart <= 2 and (apart := apart + edits(name.lower(), q.lower())) <= 2:
                    found.append((apart, -m, p.encode(), q.encode(), (p, q)))
        best[phone, name] = min(found, default=None)
    out = {}
    for who, n in written.items():
        end = who
        while best[end]:
            end = best[end][-1]
        out[who] = (n, best[who] and best[who][0], *end)
    return out


def check(rows) -> int:
    written = Counter(
        (r.customer_phone_number, r.customer_name) for r in rows.collect() if None not in (r.customer_phone_number, r.customer_name))
    found = correct_customers(rows).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert len(found) == len(written) and got == all_pairs(written)
    return sum(r.edits is not None for r in found)


def misspelt(text: str, rng: random.Random, letters: str) -> str:
    at = rng.randrange(len(text) + 1)
    return text[:at] + rng.choice(["", rng.choice(letters)]) + text[at + rng.randint(0, 1):]


@pytest.mark.parametrize("longest", [3, 12])
def test_made_up_errors(spark, longest):
    rng, rows = random.Random(longest), []
    for _ in range(40):
        phone = "010" + "".join(rng.choice("01") for _ in range(8))
        name = "".join(rng.choice("abÉم ") for _ in range(rng.randint(0, longest)))
        for n in range(rng.randint(1, 6), 0, -1):
            rows += [(phone, name)] * n
            if rng.random() < 0.6:
                phone = misspelt(phone, rng, "01")
            if rng.random() < 0.6:
                name = misspelt(name, rng, "abAم ")
    long = "so long a name " * 400
    rows += [("01000000000", long)] * 2 + [("01000000000", long[:-3] + "x"), (None, "a"), ("01000000000", None), ("", "")]
    assert check(spark.createDataFrame(rows, "customer_phone_number string, customer_name string")) > 40


def test_ledger_customers(spark, data_root):
    check(stages.standardised(spark, f"{data_root}/sf0.001"))


def test_no_rows(spark, data_root):
    assert rekeyed(ledger_lines(spark, f"{data_root}/sf0.001").limit(0)).isEmpty()
    assert correct_customers(spark.createDataFrame([], "customer_phone_number string, customer_name string")).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_typed_twice(spark, data_root, seed):
    """A hundredth of the lines comes again with another id and a wrong character in two cells."""
    rng, lines = random.Random(seed), ledger_lines(spark, f"{data_root}/sf0.01")
    schema, rows = lines.schema, [r.asDict() for r in lines.collect()]
    original = {}
    for i, row in enumerate(rng.sample(rows, len(rows) // 100)):
        copy = row | {"source_file": f"ledgers/again/2026/txn_{i % 7}.csv", "line_no": i + 2, "transaction_id": str(2_000_000_000 + i)}
        for c in rng.sample([c for c in LEDGER_COLUMNS[1:] if row[c]], 2):
            at = rng.randrange(len(row[c]))
            copy[c] = row[c][:at] + rng.choice([x for x in ("0123456789" if row[c][at].isdigit() else "abcdefgh") if x != row[c][at]]) + row[c][at + 1:]
        original[copy["source_file"], copy["line_no"]] = (row["source_file"], row["line_no"])
        rows.append(copy)
    found = rekeyed(spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)).collect()
    group = {(r.source_file, r.line_no): (r.first_file, r.first_line) for r in found}
    assert len(group) == len(found) and all(0.5 <= r.match_probability <= 1 for r in found)
    together = [c for c, o in original.items() if c in group and group[c] == group.get(o)]
    right = {line for c in together for line in (c, original[c])}
    cells = {(r["source_file"], r["line_no"]): tuple(r[c] for c in LEDGER_COLUMNS) for r in rows}
    equal = Counter((group[line], cells[line]) for line in group)
    right |= {line for line in group if equal[group[line], cells[line]] > 1}
    share = (len(together) / len(original), len(right) / len(found))
    assert min(share) >= 0.9, share


def test_customers_meet_on_few_keys(spark):
    one = spark.sql("SELECT '01012345678' AS phone, 'abcdefghijklmnop' AS name")
    assert one.select(typos._keys(typos._PARTS_ELSEWHERE, wrong=True)).count() < 130
