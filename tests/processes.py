"""Run test modules in parallel processes, since one session's small jobs leave most cores idle."""

import contextlib
import io
import multiprocessing
from itertools import chain, pairwise
from multiprocessing.connection import wait

import pytest


class WorkerPlugin:
    """Pytest plugin that runs modules from the `waiting` queue and sends reports to the parent."""

    def __init__(self, waiting, results):
        self.waiting = waiting
        self.results = results

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session):
        self.config = session.config
        paths = iter(self.waiting.get, None)
        items = (item for path in paths for item in session.items if item.path == path)
        for item, next_item in pairwise(chain(items, [None])):
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
        return True

    def pytest_runtest_logreport(self, report):
        serialized = self.config.hook.pytest_report_to_serializable(
            config=self.config, report=report
        )
        self.results.send(serialized)


def run_modules(session, paths, n_workers):
    """Run the modules at `paths` across `n_workers` processes and report results to `session`."""
    config = session.config
    context = multiprocessing.get_context("spawn")
    module_queue, workers = context.SimpleQueue(), {}
    for path in [*paths, *[None] * n_workers]:
        module_queue.put(path)
    for worker_id in range(n_workers):
        temp_dir = config._tmp_path_factory.getbasetemp() / f"worker-{worker_id}"
        arguments = [*config.invocation_params.args, f"--basetemp={temp_dir}"]
        receiver, sender = context.Pipe(duplex=False)
        with sender:
            workers[receiver] = context.Process(
                target=_run_worker, args=[arguments, module_queue, sender]
            )
            workers[receiver].start()
    try:
        while workers:
            for results in wait(list(workers)):
                _report_next_result(session, results, workers)
    finally:
        for worker in workers.values():
            worker.terminate()


def _run_worker(arguments, waiting, results):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        exit_code = pytest.main(arguments, plugins=[WorkerPlugin(waiting, results)])
    if exit_code not in (pytest.ExitCode.OK, pytest.ExitCode.TESTS_FAILED):
        raise SystemExit(output.getvalue())


def _report_next_result(session, results, workers):
    config = session.config
    try:
        report = config.hook.pytest_report_from_serializable(
            config=config, data=results.recv()
        )
    except EOFError:
        (worker := workers.pop(results)).join()
        if worker.exitcode:
            raise session.Failed(
                f"a test process ended with code {worker.exitcode}"
            ) from None
        return
    config.hook.pytest_runtest_logreport(report=report)
    if session.shouldfail:
        raise session.Failed(session.shouldfail)
