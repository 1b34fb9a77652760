"""Run parametrised test cases concurrently, since small Spark jobs are mostly latency-bound."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

Outcomes = dict[str, Future]


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Outcomes:
    """Return a `run_case(name)` future for each selected case that uses the requesting fixture."""
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in case_names}
