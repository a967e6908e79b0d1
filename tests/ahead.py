"""Precompute the results of many small queries concurrently, before their tests run."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pytest


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable[[str], Any]
) -> Iterator[Callable[[str], Any]]:
    """Yield a result lookup for a module-scoped fixture, keyed by the `name` parameter of the selected tests using it.

    Batch queries are precomputed in a thread pool. Streaming queries run on demand in their own tests.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [
        test.callspec.params["name"]
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(compute, name)
        for name in names
        if not name.startswith("stream_")
    }
    yield lambda name: futures[name].result() if name in futures else compute(name)
    pool.shutdown(cancel_futures=True)
