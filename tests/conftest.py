import os

import duckdb
import pytest

from payerlake.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Tables of the project's own domain, registered as DuckDB views for reference SQL.
DOMAIN_TABLES = [
    "claim_lines", "billing_codes", "rate_items", "provider_refs", "edi_segments",
    "accumulators", "members", "directory_feed", "directory_entries", "patient_feed",
    "observation_feed", "coverage_resources", "events",
]


def scale_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return scale_dir("sf0.01")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DOMAIN_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
