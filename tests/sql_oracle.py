"""Runs the DuckDB check SQL files kept beside the operators."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "lokerlens" / "operators"
BASE_VIEWS = ["tagged_postings", "trimmed_postings", "derived_postings", "cleaned_postings",
              "flagged_postings", "token_rows", "skill_mentions_rows"]
TABLES = ["glints_postings", "linkedin_postings", "karir_postings", "fetches"]


def compose(name: str) -> str:
    texts = {v: (SQL_DIR / f"{v}.sql").read_text() for v in BASE_VIEWS}
    sql = (SQL_DIR / f"{name}.sql").read_text()
    needed, frontier = set(), [sql]
    while frontier:
        text = frontier.pop()
        for v in BASE_VIEWS:
            if v not in needed and v != name and re.search(rf"\b{v}\b", text):
                needed.add(v)
                frontier.append(texts[v])
    ctes = [f"{v} AS (\n{texts[v]})" for v in BASE_VIEWS if v in needed]
    if not ctes:
        return sql
    body = "\n".join(line for line in sql.splitlines() if not line.startswith("--"))
    if body.lstrip().upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body.lstrip()[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def run(folder: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(compose(name)).fetchdf()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BASE_VIEWS)
