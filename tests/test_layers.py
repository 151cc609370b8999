"""What may import what."""

import re
from pathlib import Path

import ledgerlake


def test_the_ledger_job_does_not_need_the_corpus_operators():
    root = Path(ledgerlake.__file__).parent
    users = [p for p in root.rglob("*.py") if root / "llm" not in p.parents and re.search(r"import.*\bllm\b|\bllm\b.*import", p.read_text(encoding="utf-8"))]
    assert users == []
