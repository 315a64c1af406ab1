"""Run test modules in parallel pytest processes, each with its own Spark session.

Most tests plan many tiny jobs on one core, so a single session underutilises the machine. Workers read module indices
from a shared pipe and send their reports back through separate pipes. Parallel execution is disabled when
``TEST_WORKERS=1`` is set, a debugger or pytest-xdist is active, or fewer than three modules are selected.
"""

from __future__ import annotations

import os
import subprocess
import sys
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, Pipe, wait

import pytest

# Schedule the slowest modules first.
SLOWEST_MODULES = (
    "test_queries_match_sql",
    "test_streaming",
    "test_monitor_store",
    "test_choices",
    "test_estimates",
)
_PIPES_ENV_VAR = "LANEWISE_TEST_PIPES"


def run_tests(session: pytest.Session) -> bool | None:
    """Run as a worker or the coordinator, or return None to fall back to pytest's default test loop."""
    options = session.config.option
    modules = _group_tests_by_module(session)
    num_workers = int(os.environ.get("TEST_WORKERS", min(3, os.cpu_count() // 2)))
    needs_default_loop = (
        options.collectonly
        or options.usepdb
        or options.basetemp
        or hasattr(options, "numprocesses")
    )
    if _PIPES_ENV_VAR in os.environ:
        _run_worker(session, modules, *map(int, os.environ[_PIPES_ENV_VAR].split()))
    elif (
        needs_default_loop
        or session.testsfailed
        or num_workers < 2
        or len(modules) < 3
        or os.name != "posix"
    ):
        return None
    else:
        _run_coordinator(session, len(modules), num_workers)
    return True


def _group_tests_by_module(session: pytest.Session) -> list[list[pytest.Item]]:
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    return sorted(
        modules,
        key=lambda items: (*SLOWEST_MODULES, items[0].path.stem).index(
            items[0].path.stem
        ),
    )


def _run_worker(
    session: pytest.Session,
    modules: list[list[pytest.Item]],
    queue_fd: int,
    report_fd: int,
) -> None:
    config = session.config
    sender = Connection(report_fd)

    class ReportForwarder:
        def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
            sender.send(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )

    config.pluginmanager.register(ReportForwarder())
    items = (
        item
        for module_index in iter(lambda: os.read(queue_fd, 4), b"")
        for item in modules[int(module_index)]
    )
    for item, next_item in pairwise(chain(items, [None])):
        config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)


def _run_coordinator(
    session: pytest.Session, num_modules: int, num_workers: int
) -> None:
    config, (queue_read_fd, queue_write_fd), workers, num_finished = (
        session.config,
        os.pipe(),
        {},
        0,
    )
    with open(queue_write_fd, "w") as queue_writer:
        queue_writer.writelines(
            f"{module_index:4}" for module_index in range(num_modules)
        )
    for _ in range(num_workers):
        receiver, sender = Pipe(duplex=False)
        with sender:
            workers[receiver] = subprocess.Popen(
                [sys.executable, "-m", "pytest", *config.invocation_params.args],
                cwd=config.invocation_params.dir,
                env={
                    **os.environ,
                    _PIPES_ENV_VAR: f"{queue_read_fd} {sender.fileno()}",
                },
                pass_fds=(queue_read_fd, sender.fileno()),
                stdout=subprocess.DEVNULL,
            )
    try:
        while workers and not session.shouldfail:
            for receiver in wait(list(workers)):
                try:
                    report = config.hook.pytest_report_from_serializable(
                        config=config, data=receiver.recv()
                    )
                except EOFError:
                    workers.pop(receiver).wait()
                else:
                    config.hook.pytest_runtest_logreport(report=report)
                    num_finished += report.when == "teardown"
    finally:
        for worker in workers.values():
            worker.terminate()
    if session.shouldfail or num_finished < len(session.items):
        raise session.Failed(
            session.shouldfail
            or f"a worker died; {num_finished} of {len(session.items)} tests ran"
        )
