"""Run test modules in parallel worker processes, each with its own Spark session.

Small Spark jobs are bottlenecked on single-threaded query planning, so one session leaves most cores idle. TEST_WORKERS
sets the number of processes; with 1, pytest runs as usual.
"""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from pathlib import Path

import pytest
from _pytest.runner import runtestprotocol

# Holds the pytest session so that forked workers inherit its collected tests.
_sessions: list[pytest.Session] = []


def run_in_workers(session: pytest.Session) -> bool | None:
    """Run all tests in worker processes and report the results, or return None to use pytest's default loop."""
    config = session.config
    modules = list(dict.fromkeys(item.path for item in session.items))
    num_workers = min(
        len(modules), int(os.environ.get("TEST_WORKERS", min(3, os.cpu_count() // 2)))
    )
    can_parallelize = not (
        config.option.collectonly or config.option.usepdb or session.testsfailed
    )
    if num_workers < 2 or not can_parallelize or not hasattr(os, "fork"):
        return None

    _sessions.append(session)
    config._tmp_path_factory.getbasetemp()
    with ProcessPoolExecutor(num_workers, multiprocessing.get_context("fork")) as pool:
        # The slowest modules sort last alphabetically, so submit in reverse order to start them first.
        for future in as_completed(
            [pool.submit(_run_module, module) for module in reversed(modules)]
        ):
            for report_data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=report_data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True


def _run_module(module: Path) -> list[dict]:
    session = _sessions[-1]
    config = session.config
    items = [item for item in session.items if item.path == module]
    # Pass the session as the last nextitem so that session-scoped fixtures are not torn down after the module.
    runs = (
        runtestprotocol(item, log=False, nextitem=next_item)
        for item, next_item in zip(items, [*items[1:], session])
    )
    return [
        config.hook.pytest_report_to_serializable(config=config, report=report)
        for run in runs
        for report in run
    ]
