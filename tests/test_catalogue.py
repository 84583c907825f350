"""The report catalogue: every entry is a report over a folder of tables."""

from __future__ import annotations

import inspect

from blotter.plans.catalogue import REPORTS


def test_every_report_takes_a_session_and_a_folder():
    assert len(REPORTS) >= 80
    for name, report in REPORTS.items():
        params = list(inspect.signature(report).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "folder"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name


def test_report_names_are_plain():
    for name in REPORTS:
        assert name == name.lower() and " " not in name
