import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    session = (SparkSession.builder.master("local[*]")
               .appName("basketry-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="basketry-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir() -> Path:
    return Path(tempfile.mkdtemp(prefix="basketry-case-"))


# Edge-case raw inputs: a repeated order, a NULL user, orders without lines, an
# orphan line, an unknown product, a NULL flag, a one-item basket and hours on
# each daypart boundary.  Lines of order 4 belong to the train split.
EDGE_ORDERS = [
    (1, 10, "prior", 1, 0, 5, None),
    (1, 10, "prior", 1, 0, 5, None),
    (2, 10, " prior ", 2, 0, 6, 7.0),
    (3, 10, "test", 3, 2, 21, 30.0),
    (4, 20, "train", 1, 0, 11, None),
    (5, 30, "prior", 1, 6, 17, None),
    (6, 40, "test", 1, 3, 12, None),
    (7, None, "prior", 1, 1, 9, None),
]
EDGE_PRIOR = [(1, 100, 1, 0), (1, 102, 2, None), (2, 100, 1, 1), (2, 101, 2, 0),
              (2, 102, 3, 1), (5, 999, 1, 0), (99, 100, 1, 0)]
EDGE_TRAIN = [(4, 101, 1, 0), (4, 102, 2, 0)]
EDGE_PRODUCTS = [(100, "apple", 1, 1), (101, "pear", 1, 1), (102, 'milk "whole", 1L', 2, 2)]
EDGE_AISLES = [(1, "fruit"), (2, "dairy")]
EDGE_DEPARTMENTS = [(1, "produce"), (2, "dairy eggs")]


@pytest.fixture(scope="session")
def edge_root(spark) -> str:
    """A folder of raw Parquet inputs holding the edge-case rows."""
    from basketry.sources.raw import RAW_SCHEMAS
    root = tempfile.mkdtemp(prefix="basketry-edge-")
    tables = {"shop_orders": EDGE_ORDERS, "order_products_prior": EDGE_PRIOR,
              "order_products_train": EDGE_TRAIN, "products": EDGE_PRODUCTS,
              "aisles": EDGE_AISLES, "departments": EDGE_DEPARTMENTS}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
