import os
import tempfile

import duckdb
import pytest

from ludoscope.session import build_session

RAW_TABLES = ["game_catalog", "user_reviews", "user_libraries", "literal_lines",
              "sentiment_lexicon", "stop_words"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ludoscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="ludoscope-tests-")
        session.conf.set("spark.checkpoint.dir", path)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir") + "/rdd")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ludoscope-test-run-")


def duck_views(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
