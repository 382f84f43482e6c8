import math
import os
import tempfile

import pytest

from pharmalloc.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="pharmalloc-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pharmalloc-test-ck-"))
    return s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def normalize(v):
    import datetime as dt
    import decimal

    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def same_rows(a, b, rel=1e-6, abs_tol=1e-6):
    """Compare two row lists as multisets, with a float tolerance."""
    a = sorted((tuple(normalize(x) for x in r) for r in a), key=sort_key)
    b = sorted((tuple(normalize(x) for x in r) for r in b), key=sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} != {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
