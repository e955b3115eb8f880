import datetime as dt
import os

import duckdb
import pytest

from alertlens.plans import jobs
from alertlens.plans.reference_sql import ORACLE_SQL

TABLES = ["alert_exports", "incident_pages", "blocklist_feed", "reputation_responses", "live_messages", "socs", "suffix_rules"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    expected = _duck(path).execute(ORACLE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, path).collect()
    assert _rows(got) == _rows(expected)
