"""Small ledgers built by the tests, as landed lines (one row per data line of a file).

All names, phones and amounts here are made up for the tests.
"""

from __future__ import annotations

from ledgerlake.config import LEDGER_COLUMNS

HEADER = ",".join(LEDGER_COLUMNS)

# A nine-row ledger over two branches and two days that passes every fail gate.
GOLDEN = [
    "1,receive,1000.00,+201011111111,Amal,1000.00,2024-01-07 09:00:00,10.00,01000000001,East,1200000.00,false",
    "2,send,2500.00,201222222222,Basem,,07/01/2024 09:30:00,-15.00,01200000002,East,,false",
    "3,receive,189000.00,1011111111,Amal,,2024-01-07 10:00:00,1.00,01000000001,East,,true",
    "4,receive,,01011111111,Amal,500.01,2024-01-07 11:00:00,0.00,01000000001,East,,false",
    "5,external,7500.00,01222222222,Basem,-90000.00,07/01/2024 17:00:00,3.00,01200000002,East,1201999.99,false",
    "6,send,,01222222222,Basem,89000.00,2024-01-08 09:00:00,5.00,01200000002,East,1201999.99,false",
    "7,receive,106000.00,01011111111,Amal,195000.00,2024-01-08 16:00:00,0.00,01200000002,East,1291999.99,true",
    "8,receive,40.00,01533333333,Dina,40.00,08/01/2024 09:00:00,5.00,01100000003,West,1200000.00,false",
    "9,send,15.00,+201533333333,Dina,25.00,2024-01-08 12:00:00,5.00,01100000003,West,1199975.00,false",
]

# The file each golden row was landed in (split by branch and ledger day).
GOLDEN_FILES = {
    "1": "ledgers/east/2024/txn_2024-01-07.csv",
    "2": "ledgers/east/2024/txn_2024-01-07.csv",
    "3": "ledgers/east/2024/txn_2024-01-07.csv",
    "4": "ledgers/east/2024/txn_2024-01-07.csv",
    "5": "ledgers/east/2024/txn_2024-01-07.csv",
    "6": "ledgers/east/2024/txn_2024-01-08.csv",
    "7": "ledgers/east/2024/txn_2024-01-08.csv",
    "8": "ledgers/west/2024/txn_2024-01-08.csv",
    "9": "ledgers/west/2024/txn_2024-01-08.csv",
}


def split_cells(line: str) -> list:
    return [None if c == "" else c for c in line.split(",")]


def lines_df(spark, rows=GOLDEN, files=None):
    """Landed lines for the given CSV data rows; line numbers count the header as line 1."""
    files = files or GOLDEN_FILES
    out, seen = [], {}
    for text in rows:
        cells = split_cells(text)
        path = files.get(cells[0] or "", "ledgers/misc/2024/txn_2024-01-07.csv")
        seen[path] = seen.get(path, 1) + 1
        out.append([path, seen[path], *cells])
    schema = "source_file string, line_no int, " + ", ".join(f"{c} string" for c in LEDGER_COLUMNS)
    return spark.createDataFrame(out, schema)


def write_landing(root: str, rows=GOLDEN, files=None) -> None:
    """Write the rows as headered CSV files under ``root``."""
    import os

    files = files or GOLDEN_FILES
    grouped: dict[str, list[str]] = {}
    for text in rows:
        path = files.get(text.split(",")[0], "ledgers/misc/2024/txn_2024-01-07.csv")
        grouped.setdefault(path, []).append(text)
    for path, body in grouped.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(HEADER + "\n" + "".join(line + "\n" for line in body))
