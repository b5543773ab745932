import datetime as dt
import os
import tempfile

import pytest

from pickwise.functions.features import FEATURE_FIELDS, SPARK_TYPES
from pickwise.session import build_session
from pickwise.sources.tables import read_rules


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pickwise-tests-")
    s = build_session("local[4]", 8, app_name="pickwise-tests",
                      extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rules(spark, data_dir):
    return read_rules(spark, f"{data_dir}/sf0.001")


FEATURE_SCHEMA = ", ".join(f"{n} {SPARK_TYPES[t]}" for n, t in FEATURE_FIELDS) + \
    ", date_processed date, loaded_at timestamp"


def feature_rows(spark, users: list[dict], date: str = "2026-04-07"):
    """A user_features table from sparse dicts: unnamed numbers 0, flags false, text null."""
    rows = []
    for u in users:
        row = []
        for name, kind in FEATURE_FIELDS:
            if name in u:
                row.append(u[name])
            elif kind == "d":
                row.append(0.0)
            elif kind == "i":
                row.append(0)
            elif kind == "b":
                row.append(False)
            else:
                row.append(None)
        row.append(dt.date.fromisoformat(u.get("date_processed", date)))
        row.append(u.get("loaded_at", dt.datetime(2026, 4, 7, 6, 0, tzinfo=dt.timezone.utc)))
        rows.append(tuple(row))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)
